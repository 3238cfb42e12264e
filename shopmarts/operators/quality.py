"""Data-quality checks: each returns the offending rows (empty means pass).

Row rules (not-null, value rules) on one table are evaluated in a single
scan: every row emits the names of the rules it breaks, and one aggregate
counts them per rule and key.  Key rules (unique, relationships) aggregate
before they join, so a hot key is counted map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import counted_order, money
from shopmarts.operators.staging import distinct_items, distinct_orders, order_line_totals


def _failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules that are false for the row (NULL passes)."""
    flags = [F.when(~pred, F.lit(name)) for name, pred in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def check_not_null(df: DataFrame, table: str, columns: Sequence[str], row_key: str) -> DataFrame:
    """Per column and row key: stored rows holding NULL in a NOT NULL column."""
    rules = {c: F.col(c).isNotNull() for c in columns}
    return (df.select(F.col(row_key).cast("bigint").alias("row_key"),
                      F.explode(_failed_rules(rules)).alias("column_name"))
            .groupBy("column_name", "row_key").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_key", "n_rows"))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values stored in two or more rows, as text, with their row counts."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "n_rows"))


def check_accepted_values(df: DataFrame, table: str, column: str,
                          values: Sequence) -> DataFrame:
    """Values outside ``values`` (exact match; NULL passes) with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "n_rows"))


def check_relationships(child: DataFrame, table: str, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Non-NULL foreign-key values without a parent row, with the child rows holding them.

    The child is counted per value first, so each value meets the parent
    keys once however many rows carry it.
    """
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(field).alias("value"))
    return (counts.join(parents, "value", "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("value").cast("bigint").alias("value"), "n_rows"))


def check_expression(df: DataFrame, table: str, rules: Mapping[str, Column],
                     row_key: str, where: Column | None = None) -> DataFrame:
    """Per rule and row key: stored rows for which the rule is false (NULL passes).

    ``where`` limits the check to the rows it selects (a scoped rule).
    """
    if where is not None:
        df = df.filter(where)
    return (df.select(F.col(row_key).cast("bigint").alias("row_key"),
                      F.explode(_failed_rules(rules)).alias("rule"))
            .groupBy("rule", "row_key").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key", "n_rows"))


def check_order_totals(orders: DataFrame, items: DataFrame, tolerance="0.01") -> DataFrame:
    """Orders whose header total differs from their distinct lines' sum by more than
    ``tolerance``; an order without lines is compared with 0."""
    lines = order_line_totals(items)
    joined = distinct_orders(orders.select("order_id", "order_total")).join(lines, "order_id",
                                                                             "left")
    line_sum = money(F.coalesce(F.col("line_items_total"), F.lit(0)))
    diff = money(F.col("order_total") - line_sum)
    return (joined.select("order_id", "order_total", line_sum.alias("line_items_total"),
                          diff.alias("difference"))
            .filter(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(18,2)")))


def check_customer_ltv(mart: DataFrame, counted: DataFrame, tolerance="0.01") -> DataFrame:
    """Customers whose mart lifetime value differs from their counted orders' value.

    ``counted`` is the counted orders at their staged totals.  A full outer
    join over both sides, so buyers missing from the mart and mart customers
    without orders are both compared (a missing side is 0).
    """
    orders_side = (counted.groupBy("customer_id")
                   .agg(money(F.sum("order_total")).alias("_orders")))
    mart_side = mart.select("customer_id", F.col("lifetime_value").alias("_mart"))
    joined = mart_side.join(orders_side, "customer_id", "full_outer")
    m = money(F.coalesce(F.col("_mart"), F.lit(0)))
    o = money(F.coalesce(F.col("_orders"), F.lit(0)))
    return (joined.select("customer_id", m.alias("mart_lifetime_value"),
                          o.alias("orders_lifetime_value"), money(m - o).alias("difference"))
            .filter(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(18,2)")))


def check_no_negative_revenue(marts: Mapping[str, tuple[DataFrame, str, Sequence[str]]]
                              ) -> DataFrame:
    """Negative figures in the marts as (model_name, record_id, field_name, field_value).

    ``marts`` maps a model name to (frame, key column, checked fields).
    Dates in keys are written ``yyyy-MM-dd``.
    """
    parts = []
    for model, (frame, key, fields) in marts.items():
        for field in fields:
            parts.append(frame.filter(F.col(field) < 0).select(
                F.lit(model).alias("model_name"), F.col(key).cast("string").alias("record_id"),
                F.lit(field).alias("field_name"),
                F.col(field).cast("decimal(18,6)").alias("field_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_no_future_orders(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct orders dated after ``as_of`` with the days they lie in the future."""
    future = orders.filter(F.col("order_date") > F.lit(as_of))
    return (distinct_orders(future.select("order_id", "customer_id", "order_date"))
            .select("order_id", "customer_id", "order_date",
                    F.datediff(F.col("order_date"), F.lit(as_of)).alias("days_in_future")))


def check_campaign_dates(campaigns: DataFrame) -> DataFrame:
    """Campaigns that end before they start (an open end passes)."""
    return (campaigns.filter(F.col("end_date") < F.col("start_date"))
            .select("campaign_id", "campaign_name", "start_date", "end_date",
                    F.datediff(F.col("end_date"), F.col("start_date"))
                    .alias("campaign_duration_days")))


def check_daily_totals(daily: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Days on which the daily mart's revenue differs from the counted fact orders'."""
    fact = (fact_orders.filter(counted_order()).groupBy("date_key")
            .agg(money(F.sum("order_total")).alias("_fact")))
    joined = daily.select("date_key", F.col("total_revenue").alias("_daily")).join(
        fact, "date_key", "full_outer")
    d = money(F.coalesce(F.col("_daily"), F.lit(0)))
    f = money(F.coalesce(F.col("_fact"), F.lit(0)))
    return (joined.select("date_key", d.alias("daily_revenue"), f.alias("fact_revenue"),
                          money(d - f).alias("difference"))
            .filter(F.col("difference") != 0))


def check_ytd_monotonic(daily: DataFrame) -> DataFrame:
    """Days whose year-to-date revenue is below the previous day's, within a year."""
    prev = F.lag("cumulative_revenue_ytd").over(
        Window.partitionBy(F.year("date_key")).orderBy("date_key"))
    return (daily.select("date_key", "cumulative_revenue_ytd", prev.alias("previous_cumulative"))
            .filter(F.col("cumulative_revenue_ytd") < F.col("previous_cumulative")))


def rule_status(failures: Column, warn_only: Column | bool = False) -> Column:
    warn = warn_only if isinstance(warn_only, Column) else F.lit(warn_only)
    return (F.when(failures == 0, "pass").when(warn, "warn").otherwise("error"))


def check_business_rules(items: DataFrame, product_mart: DataFrame,
                         campaign_mart: DataFrame) -> DataFrame:
    """Violation counts of the documented business rules, with a status each.

    Tied category ranks only warn, as dense ranks may tie legitimately.
    """
    gross = F.col("quantity") * F.col("unit_price")
    line_rules = (distinct_items(items.select("order_item_id", "quantity", "unit_price", "discount", "line_total"))
                  .agg(F.count_if(F.col("line_total") != gross - F.col("discount")).alias("a"),
                       F.count_if(F.col("discount") > gross).alias("b")))
    lines = line_rules.select(
        F.inline(F.array(
            F.struct(F.lit("line_total = quantity x unit_price - discount").alias("rule"),
                     F.col("a").alias("failures")),
            F.struct(F.lit("discount <= quantity x unit_price").alias("rule"),
                     F.col("b").alias("failures")))))
    profit = product_mart.agg(
        F.count_if(F.col("total_profit") > F.col("total_revenue")).alias("failures")
    ).select(F.lit("total_profit <= total_revenue").alias("rule"), "failures")
    campaigns = campaign_mart.agg(
        F.count_if(F.col("total_orders") < F.col("customers_acquired")).alias("failures")
    ).select(F.lit("total_orders >= customers_acquired").alias("rule"), "failures")
    ties = (product_mart.groupBy("category", "category_rank").count()
            .agg(F.count_if(F.col("count") > 1).alias("failures"))
            .select(F.lit("category_rank unique within category").alias("rule"), "failures"))
    out = lines.unionByName(profit).unionByName(campaigns).unionByName(ties)
    return out.select("rule", F.col("failures").cast("bigint").alias("failures"),
                      rule_status(F.col("failures"),
                                  F.col("rule") == "category_rank unique within category")
                      .alias("status"))


def source_freshness(tables: Mapping[str, DataFrame], loaded_at: str, as_of_ts: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age in hours of each table's newest ``loaded_at`` with pass / warn / error.

    A table without rows has no age and is an error.
    """
    parts = []
    for name, frame in tables.items():
        parts.append(frame.agg(F.max(loaded_at).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"),
                            F.lit(as_of_ts).cast("timestamp_ntz")) / F.lit(3_600_000_000.0))
    out = out.withColumn("age_hours", age.cast("double"))
    status = (F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), "error")
              .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    return out.select("table_name", "max_loaded_at", "age_hours", status.alias("status"))


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored row count of each table, repeats and NULL-holding rows included."""
    parts = [frame.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, frame in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
