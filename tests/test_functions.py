"""Exact decimal ratios: Spark expression against Python Decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shopmarts.functions import div_half_up, growth_pct, mean_half_up


def _expected(n: Decimal, d: Decimal, places: int):
    if d <= 0:
        return None
    return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_div_half_up_matches_decimal(spark):
    rnd = random.Random(11)
    rows = [(Decimal(rnd.randrange(-10**9, 10**9)) / 100, Decimal(rnd.randrange(-10**6, 10**8)) / 100)
            for _ in range(400)]
    # Exact halves and zero or negative divisors.
    rows += [(Decimal("1.25"), Decimal("1.00")), (Decimal("-2.005"), Decimal("1")),
             (Decimal("2.01"), Decimal("2")), (Decimal("1"), Decimal("0")),
             (Decimal("5"), Decimal("-2")), (Decimal("12.34496"), Decimal("100"))]
    df = spark.createDataFrame(rows, "n decimal(18,5), d decimal(18,2)")
    out = df.select("n", "d", div_half_up(F.col("n"), F.col("d"), 2).alias("q2"),
                    div_half_up(F.col("n"), F.col("d"), 6).alias("q6")).collect()
    for r in out:
        assert r.q2 == _expected(r.n, r.d, 2), (r.n, r.d, r.q2)
        assert r.q6 == _expected(r.n, r.d, 6), (r.n, r.d, r.q6)


def test_mean_and_growth_helpers(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3, Decimal("150.00"), Decimal("100.00")),
                                (Decimal("0.00"), 0, Decimal("1.00"), Decimal("0.00"))],
                               "s decimal(18,2), n bigint, cur decimal(18,2), prior decimal(18,2)")
    rows = df.select(mean_half_up(F.col("s"), F.col("n")).alias("m"),
                     growth_pct(F.col("cur"), F.col("prior")).alias("g")).collect()
    assert rows[0].m == Decimal("3.333333") and rows[0].g == Decimal("50.00")
    assert rows[1].m is None and rows[1].g is None
