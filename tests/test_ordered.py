"""Skew-safe ordered helpers equal the plain per-key windows, hot path included."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmarts.operators import ordered


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    rows = []
    # Key 1 holds most rows; some values repeat; one key is NULL.
    for i in range(600):
        key = 1 if i < 420 else rnd.choice([2, 3, 4, None])
        rows.append((key, base + dt.timedelta(hours=rnd.randrange(5000)), rnd.choice([None, i])))
    return spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, v int")


def test_next_in_key_matches_window(spark, skewed):
    distinct = skewed.dropDuplicates(["k", "ts"])
    got = ordered.next_in_key(distinct, ["k"], "ts", "nxt")
    want = distinct.withColumn("nxt", F.lead("ts").over(Window.partitionBy("k").orderBy("ts")))
    assert _rows(got.select("k", "ts", "v", "nxt")) == _rows(want.select("k", "ts", "v", "nxt"))


def test_positions_have_no_gaps(spark, skewed):
    got = ordered.with_position(skewed, [F.col("ts"), F.col("v")], "at").orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(600))
    assert [r.ts for r in got] == sorted(r.ts for r in got)
    assert ordered.with_position(skewed.limit(0), [F.col("ts")], "at").count() == 0


def test_dense_rank_matches_window(spark, skewed):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "a", "a", "b", None]), rnd.choice([None, *map(float, range(40))])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = ordered.dense_rank_desc(df, ["g"], "x", "r")
    want = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.desc("x"))))
    assert _rows(got.select("g", "x", "r")) == _rows(want)
