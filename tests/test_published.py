"""Published tables, refreshes and the checks of built tables."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shopmarts.operators import quality_report
from shopmarts.plans import checks
from shopmarts.plans.build import (
    CUSTOMER_HISTORY_COLUMNS,
    PRODUCT_HISTORY_COLUMNS,
    arrived,
)
from shopmarts.sources.published import Build, PublishedTables, publish_tables
from shopmarts.sources.raw import RawTables
from shopmarts.sources.sinks import run_folder


@pytest.fixture
def root(spark):
    return run_folder(spark, "test-warehouse")


def counts(tables):
    return {name: tables.table(name).count() for name in sorted(tables.folders)}


def test_readers_switch_to_all_tables_at_once(spark, root):
    assert PublishedTables(spark, root).folders == {}
    first = publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    build = Build(spark, root)
    build.write("a", spark.range(2))
    assert counts(PublishedTables(spark, root)) == {"a": 1, "b": 1}  # not published, as after a failure
    build.write("b", spark.range(2))
    build.publish()
    assert counts(PublishedTables(spark, root)) == {"a": 2, "b": 2}
    assert counts(first) == {"a": 1, "b": 1}  # a reader of the previous build can finish
    assert PublishedTables(spark, root).create_views() == ["a", "b"]
    assert spark.sql("SELECT count(*) AS n FROM a").first().n == 2


def test_tables_grow_or_are_replaced_alone(spark, root):
    publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(3)})
    ours, theirs = Build(spark, root, keep=True), Build(spark, root, keep=True)
    ours.write("a", spark.range(2), extend=True)
    ours.write("b", spark.range(0), extend=True)
    before = ours.base.folders
    assert counts(ours.publish()) == {"a": 5, "b": 3}
    assert PublishedTables(spark, root).folders["b"] == before["b"]
    theirs.write("a", spark.range(1), extend=True)
    with pytest.raises(RuntimeError, match="published meanwhile"):
        theirs.publish()
    assert counts(publish_tables(spark, root, {"b": spark.range(9)})) == {"a": 5, "b": 9}


def test_arrived_lines_are_filtered_at_the_scan(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    found = arrived(raw.items, raw.table("order_item_loads"), dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_item_id" in plan
    assert 0 < found.count() < raw.items.count() / 5


def test_planted_faults_are_reported_and_stored(spark, root):
    marts = {
        "orders_daily": spark.createDataFrame([(1, "-1"), (2, "5"), (3, None)], "date_key int, total_revenue string"),
        "dim_products": spark.createDataFrame([("x", 5, 3), ("x", 1, 3), (None, 1, 3)],
                                              "sku string, unit_cost int, list_price int"),
        "rfm_thresholds": spark.createDataFrame([("recency", 6)], "metric string, score int")}
    rules = [*quality_report.warehouse_rules(marts), quality_report.Rule("dim_products", "gone", "not_null"),
             quality_report.Rule("no_table", "x", "unique")]
    build = Build(spark, root)
    report = {(r.table_name, r.column_name, r.test_name): (r.failures, r.status)
              for r in checks.rule_report(build, "failures", marts, rules).collect()}
    assert len(report) == len(rules)
    assert {k: v for k, v in report.items() if v[1] != "pass"} == {
        ("orders_daily", "total_revenue", "expression"): (1, "error"),
        ("dim_products", "sku", "unique"): (1, "error"),
        ("dim_products", "list_price", "expression"): (1, "warn"),
        ("rfm_thresholds", "score", "accepted_values"): (1, "error"),
        ("dim_products", "gone", "not_null"): (None, "error"), ("no_table", "x", "unique"): (None, "error")}
    assert build.table("failures").where(F.col("table_name") == "dim_products").count() == 3
