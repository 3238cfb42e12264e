"""Properties: idempotent reruns, reconciling grains, error bounds, planted faults."""

import datetime as dt
import math
from decimal import Decimal as D

import pandas as pd
import pytest
from conftest import data_dir
from oracle import duckdb_rows
from pyspark.sql import functions as F

from shopmarts.operators import quality
from shopmarts.plans import jobs
from shopmarts.plans.build import CUSTOMER_HISTORY_COLUMNS
from shopmarts.plans.warehouse import Warehouse
from shopmarts.sources.raw import RawTables

SF = "sf0.001"


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir(SF))


def test_daily_weekly_monthly_revenue_agree(wh):
    d = wh.daily.agg(F.sum("total_revenue")).first()[0]
    w = wh.weekly.agg(F.sum("total_revenue")).first()[0]
    m = wh.monthly.agg(F.sum("total_revenue")).first()[0]
    assert d == w == m


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir(SF)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, jobs.marketing_attribution(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, jobs.marketing_attribution(spark, folder).collect()))
    assert a == b


@pytest.mark.parametrize("dataset", [SF, "odd"])
def test_approx_unique_customers_within_bound(spark, dataset):
    folder = data_dir(dataset)
    got = {r[0]: r[1] for r in jobs.approx_daily_unique_customers(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT order_date, count(DISTINCT customer_id) FROM (SELECT DISTINCT * FROM shop_orders)
        WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')
        GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for day, e in exact:
        assert abs(got[day] - e) <= max(2, 0.05 * e)
    got_m = {r[0]: r[1] for r in jobs.approx_monthly_unique_customers(spark, folder).collect()}
    _, exact_m = duckdb_rows(folder, """
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id)
        FROM shop_orders
        WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'returned')
        GROUP BY 1""")
    assert set(got_m) == {r[0] for r in exact_m}
    for month, e in exact_m:
        assert abs(got_m[month] - e) <= max(2, 0.05 * e)


@pytest.mark.parametrize("dataset", [SF, "odd"])
def test_approx_top_products_within_bound(spark, dataset):
    folder = data_dir(dataset)
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items)
        WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status IS NOT NULL
                           AND order_status NOT IN ('cancelled', 'returned'))
        GROUP BY 1 ORDER BY 2 DESC""")
    counts = dict(exact)
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for p, c in counts.items():
        if c > kth + 0.002 * total:
            assert p in got


def _exact_quintile(values, higher_is_better=True):
    s = pd.Series(values, dtype="float64")
    n = len(s)
    if higher_is_better:
        smaller = s.rank(method="min") - 1
    else:
        smaller = (-s).rank(method="min") - 1
    return [1 + min(4, math.floor(5 * x / n)) for x in smaller], smaller / n


def test_rfm_quantile_scores_within_bound(spark):
    folder = data_dir(SF)
    got = jobs.rfm_quantile_scores(spark, folder).toPandas().set_index("customer_id")
    wh = Warehouse(spark, folder)
    pop = (wh.customer_totals.join(wh.raw.customers.select("customer_id"), "customer_id",
                                   "left_semi").toPandas().set_index("customer_id"))
    assert set(got.index) == set(pop.index)
    n = len(pop)
    for col, out, better in [("days_since_last_order", "recency_score", False),
                             ("total_orders", "frequency_score", True),
                             ("total_order_value", "monetary_score", True)]:
        v = pop[col].astype(float)
        for cid, x in v.items():
            smaller = ((v > x).sum() if not better else (v < x).sum()) / n
            ok = {1 + min(4, math.floor(5 * p)) for p in (smaller - 0.01, smaller, smaller + 0.01)}
            ok |= {1 + min(4, math.floor(5 * min(max(smaller + d, 0), 1)))
                   for d in (-0.01, -0.005, 0.005, 0.01)}
            assert got.loc[cid, out] in ok, (col, cid)


def test_checks_catch_planted_faults(spark):
    raw = RawTables(spark, data_dir(SF))
    # Made-up faulty rows planted for the test.
    bad_orders = raw.orders.limit(3).withColumn("order_total", F.lit(D("-5.00")).cast("decimal(10,2)"))
    orders = raw.orders.unionByName(bad_orders)
    expr = quality.check_expression(orders, "shop_orders",
                                    {"order_total >= 0": F.col("order_total") >= 0}, "order_id")
    assert expr.count() >= 3
    dup = quality.check_unique(orders, "shop_orders", "order_id")
    assert dup.count() >= 3
    campaigns = raw.campaigns.withColumn("end_date", F.date_sub("start_date", 1))
    assert quality.check_campaign_dates(campaigns).count() == raw.campaigns.count()
    assert quality.check_no_future_orders(raw.orders, dt.date(2000, 1, 1)).count() == \
        raw.orders.select("order_id").distinct().count()


def test_freshness_status_thresholds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 12),), (dt.datetime(2024, 12, 30, 12),),
                                (dt.datetime(2024, 12, 28),)], "updated_at timestamp_ntz")
    tables = {f"t{i}": df.filter(F.col("updated_at") == r[0]) for i, r in enumerate(df.collect())}
    tables["empty"] = df.limit(0)
    out = {r.table_name: (r.age_hours, r.status) for r in
           quality.source_freshness(tables, "updated_at", dt.datetime(2025, 1, 1)).collect()}
    assert out["t0"] == (12.0, "pass") and out["t1"] == (36.0, "warn")
    assert out["t2"] == (96.0, "error") and out["empty"] == (None, "error")


def test_data_quality_report_has_every_rule(spark):
    rep = jobs.data_quality_report(spark, data_dir("odd"))
    rows = rep.collect()
    assert len(rows) == 45
    assert {r.status for r in rows} <= {"pass", "warn", "error"}
    lp = [r for r in rows if r.column_name == "list_price" and r.test_name == "expression"][0]
    assert lp.status in ("pass", "warn")


def test_forecast_covers_horizon(spark):
    f = jobs.daily_revenue_forecast(spark, data_dir(SF), horizon_days=30)
    rows = f.collect()
    assert len(rows) == 30 and min(r.date_key for r in rows) == dt.date(2025, 1, 1)
    assert all(r.forecast_revenue >= 0 for r in rows)


def test_scoped_expression_check(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([(1, "a", -1), (2, "b", -1), (3, "a", 5), (4, None, -2)],
                               "id bigint, kind string, v int")
    rules = {"v >= 0": F.col("v") >= 0}
    everywhere = quality.check_expression(df, "t", rules, "id")
    scoped = quality.check_expression(df, "t", rules, "id", where=F.col("kind") == "a")
    assert sorted(r.row_key for r in everywhere.collect()) == [1, 2, 4]
    assert [r.row_key for r in scoped.collect()] == [1]
