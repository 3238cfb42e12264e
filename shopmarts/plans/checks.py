"""Running the data checks on the extracts and on the tables built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import counted_order
from shopmarts.operators import quality, quality_report
from shopmarts.operators.quality_report import Rule
from shopmarts.settings import AS_OF
from shopmarts.sources.published import Build
from shopmarts.sources.raw import RawTables

REPORT_ROW = "table_name string, column_name string, test_name string, failures bigint, status string"


def rule_report(build: Build, failures: str, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure count and status of every rule; offending rows are stored as the table ``failures``.

    A rule that cannot run, because its table or column is missing, is reported
    as an error without a count and leaves the others alone.
    """
    usable = [r for r in rules if r.table in tables and r.column in tables[r.table].columns]
    stored = build.write(failures, quality_report.failing_rows(tables, usable))
    report = quality_report.report_from_failures(build.spark, stored, usable)
    broken = [(r.table, r.column, r.test, None, "error") for r in rules if r not in usable]
    return report.union(build.spark.createDataFrame(broken, REPORT_ROW))


def revenue_marts(table) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """The marts' value columns that must not be negative; ``table`` gives a mart by name."""
    fields = {"customer_analytics": ("customer_id", ["lifetime_value", "average_order_value"]),
              "product_performance": ("product_id", ["total_revenue"]),
              "orders_daily": ("date_key", ["total_revenue"]),
              "orders_weekly": ("week_start_date", ["total_revenue"]),
              "orders_monthly": ("month_start_date", ["total_revenue"]),
              "marketing_attribution": ("campaign_id", ["total_revenue"])}
    return {name: (table(name), key, values) for name, (key, values) in fields.items()}


def run_all_checks(build: Build, raw: RawTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Store one row per check with its status as ``check_results`` (columns ``REPORT_ROW``).

    Declared rules run on the extracts and on the built tables; the checks that
    compare tables read the stored copies of this build.
    """
    extracts = {n: raw.table(n) for n in ("shop_customers", "shop_orders", "order_items", "shop_products",
                                          "campaign_metadata")}
    built = {n: build.table(n) for n in (
        "dim_customers", "dim_products", "fact_orders", "fact_order_items", "customer_analytics",
        "product_performance", "orders_daily", "orders_weekly", "orders_monthly", "marketing_attribution",
        "rfm_thresholds")}
    rules = quality_report.declared_rules() + quality_report.campaign_rules() + quality_report.warehouse_rules(built)
    report = rule_report(build, "check_failures", {**extracts, **built}, rules)

    lines, orders = build.table("stg_order_items"), build.table("stg_orders")
    compared = {
        "order_totals": quality.check_order_totals(raw.orders, lines),
        "customer_ltv": quality.check_customer_ltv(built["customer_analytics"], orders.filter(counted_order())),
        "no_negative_revenue": quality.check_no_negative_revenue(revenue_marts(built.get)),
        "no_future_orders": quality.check_no_future_orders(raw.orders, as_of),
        "daily_totals": quality.check_daily_totals(built["orders_daily"], built["fact_orders"]),
        "ytd_monotonic": quality.check_ytd_monotonic(built["orders_daily"])}
    about = {"order_totals": "shop_orders", "customer_ltv": "customer_analytics", "no_negative_revenue": "marts",
             "no_future_orders": "shop_orders", "daily_totals": "orders_daily", "ytd_monotonic": "orders_daily"}
    for name, rows in compared.items():
        count = rows.agg(F.count(F.lit(1)).alias("failures"))
        report = report.union(count.select(F.lit(about[name]), F.lit(None).cast("string"), F.lit(name), "failures",
                                           quality.rule_status(F.col("failures"))))
    business = quality.check_business_rules(lines, built["product_performance"], built["marketing_attribution"])
    report = report.union(business.select(F.lit("business rules"), F.lit(None).cast("string"), "rule", "failures",
                                          "status"))
    return build.write("check_results", report)
