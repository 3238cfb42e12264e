"""Queries without an exact reference SQL, checked by brute force or round trips."""

import datetime as dt
import json

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shopmarts.operators import quality_report
from shopmarts.operators.forecast import daily_revenue_forecast
from shopmarts.plans import jobs
from shopmarts.plans.warehouse import Warehouse
from shopmarts.sources.raw import RawTables

SF = "sf0.001"


@pytest.mark.parametrize("cut", [dt.date(2024, 7, 1), dt.date(2024, 10, 3)])
def test_forecast_beats_same_weekday_a_year_ago(spark, cut):
    """On 90 held-out days the mean error is below that of repeating the day 52 weeks earlier."""
    daily = Warehouse(spark, data_dir("sf0.1")).daily.select("date_key", "total_revenue")
    actual = {r.date_key: float(r.total_revenue) for r in daily.collect()}
    got = daily_revenue_forecast(daily, cut, 90).collect()
    error = np.mean([abs(float(r.forecast_revenue) - actual[r.date_key]) for r in got])
    naive = np.mean([abs(actual[r.date_key - dt.timedelta(364)] - actual[r.date_key]) for r in got])
    assert len(got) == 90 and error < naive


def test_stored_failures_round_trip_to_report(spark):
    folder = data_dir("odd")
    raw = RawTables(spark, folder)
    stored = jobs.stored_check_failures(spark, folder)
    report = {(r.table_name, r.column_name, r.test_name): r.failures
              for r in jobs.data_quality_report(spark, folder).collect()}
    counts = {(r.table_name, r.column_name, r.test_name): r["count"]
              for r in stored.groupBy("table_name", "column_name", "test_name").count().collect()}
    for rule in quality_report.declared_rules():
        k = (rule.table, rule.column, rule.test)
        if rule.test in ("not_null", "expression", "relationships"):
            assert counts.get(k, 0) == report[k], k
        else:
            assert (counts.get(k, 0) > 0) == (report[k] > 0), k
    # A stored row parses back to the raw row it came from.
    sample = (stored.filter((F.col("table_name") == "order_items")
                            & (F.col("test_name") == "expression")).first())
    if sample is not None:
        row = json.loads(sample.failing_row)
        match = raw.items.filter(F.col("order_item_id") == row["order_item_id"]).first()
        assert match is not None and match.quantity == row["quantity"]


def test_analyst_views_count_their_frames(spark):
    folder = data_dir(SF)
    counts = {r.view_name: r.row_count for r in jobs.analyst_views(spark, folder).collect()}
    wh = Warehouse(spark, folder)
    assert counts["customer_analytics"] == wh.raw.customers.count()
    assert counts["product_performance"] == wh.raw.products.count()
    assert counts["orders_daily"] == (wh.end - wh.start).days
    assert spark.sql("SELECT count(*) AS n FROM fact_orders").first().n == counts["fact_orders"]


@pytest.fixture(scope="module")
def build_counts(spark):
    return {r.table_name: r.row_count
            for r in jobs.warehouse_build(spark, data_dir(SF)).collect()}


@pytest.mark.parametrize("table,job", [("customer_analytics", "customer_analytics"),
                                       ("orders_monthly", "orders_monthly"),
                                       ("marketing_attribution", "marketing_attribution"),
                                       ("fact_order_items", "fact_order_items")])
def test_warehouse_build_counts_match_jobs(spark, build_counts, table, job):
    assert build_counts[table] == getattr(jobs, job)(spark, data_dir(SF)).count()
