"""Marts: customers, products, daily/weekly/monthly revenue and campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import (
    day_name,
    div_half_up,
    growth_pct,
    mean_half_up,
    money,
    month_name,
    month_start,
    week_start,
)
from shopmarts.operators.ordered import dense_rank_desc
from shopmarts.operators.rfm import add_rfm_scores
from shopmarts.settings import ACTIVE_WINDOW_DAYS


def customer_analytics(customers: DataFrame, totals: DataFrame, bands: DataFrame,
                       active_days: int = ACTIVE_WINDOW_DAYS) -> DataFrame:
    """Every customer with lifetime measures, RFM scores and recent activity.

    ``totals`` is :func:`shopmarts.operators.aggregates.customer_order_totals`
    (already one row per customer, so the join never meets a hot key).
    """
    joined = customers.join(totals, "customer_id", "left").select(
        "customer_id", F.col("name").alias("customer_name"), "email",
        F.col("segment").alias("customer_segment"), "signup_date",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        money(F.coalesce(F.col("total_order_value"), F.lit(0))).alias("lifetime_value"),
        "average_order_value", "first_order_date", "last_order_date",
        "days_since_last_order")
    scored = add_rfm_scores(joined, bands, "days_since_last_order", "total_orders",
                            "lifetime_value")
    return scored.select(
        "customer_id", "customer_name", "email", "customer_segment", "signup_date",
        "total_orders", "lifetime_value", "average_order_value", "first_order_date",
        "last_order_date", "days_since_last_order", "recency_score", "frequency_score",
        "monetary_score", "rfm_score",
        F.coalesce(F.col("days_since_last_order") <= active_days, F.lit(False)).alias("is_active"))


PRODUCT_PERFORMANCE_COLUMNS = [
    "product_id", "product_name", "sku", "category", "subcategory", "is_active",
    "total_units_sold", "total_orders", "total_revenue", "total_profit", "average_unit_price",
    "profit_margin_pct", "category_rank"]


def product_sales(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Every catalogue product with zero-filled sales and realised margin.

    ``totals`` is :func:`shopmarts.operators.aggregates.product_sales_totals`.
    """
    joined = products.join(totals.drop("total_profit"), "product_id", "left")
    zero = F.lit(0)
    revenue = money(F.coalesce(F.col("total_revenue"), zero))
    profit = money(F.coalesce(F.col("total_revenue"), zero)
                   - F.coalesce(F.col("total_units_sold"), zero) * F.col("unit_cost"))
    base = joined.select(
        "product_id", "product_name", "sku", "category", "subcategory", "is_active",
        F.coalesce(F.col("total_units_sold"), zero).cast("bigint").alias("total_units_sold"),
        F.coalesce(F.col("total_orders"), zero).cast("bigint").alias("total_orders"),
        revenue.alias("total_revenue"), profit.alias("total_profit"), "average_unit_price")
    return base.withColumn(
        "profit_margin_pct",
        div_half_up(F.col("total_profit") * 100, F.col("total_revenue"), 2).cast("decimal(18,2)"))


def product_performance(sales: DataFrame) -> DataFrame:
    """Product sales with each product's revenue rank within its category.

    ``sales`` is :func:`product_sales`, stored before, as it is read twice.
    The dense rank runs on the distinct revenues of each category
    (:func:`shopmarts.operators.ordered.dense_rank_desc`).
    """
    return dense_rank_desc(sales, ["category"], "total_revenue", "category_rank") \
        .select(*PRODUCT_PERFORMANCE_COLUMNS)


DAILY_COLUMNS = ["date_key", "day_of_week_name", "month_name", "year", "is_weekend",
                 "total_orders", "total_revenue", "total_units", "unique_customers",
                 "average_order_value", "cumulative_revenue_ytd", "yoy_growth_pct"]


def orders_daily(spine: DataFrame, totals: DataFrame) -> DataFrame:
    """Every calendar day with zero-filled totals, year-to-date revenue and growth.

    ``spine`` is :func:`shopmarts.operators.star.date_spine`; its length is
    fixed by the calendar, so the unpartitioned ``lag`` runs over a few
    thousand rows however large the order tables grow.  Growth compares
    with the row 365 days earlier.
    """
    zero = F.lit(0)
    days = spine.join(totals, "date_key", "left").select(
        "date_key", day_name(F.col("date_key")).alias("day_of_week_name"),
        month_name(F.col("date_key")).alias("month_name"),
        F.year("date_key").alias("year"),
        F.weekday("date_key").isin(5, 6).alias("is_weekend"),
        F.coalesce(F.col("total_orders"), zero).cast("bigint").alias("total_orders"),
        money(F.coalesce(F.col("total_revenue"), zero)).alias("total_revenue"),
        F.coalesce(F.col("total_units"), zero).cast("bigint").alias("total_units"),
        F.coalesce(F.col("unique_customers"), zero).cast("bigint").alias("unique_customers"),
        "average_order_value")
    ytd = Window.partitionBy("year").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    series = Window.orderBy("date_key")
    return days.select(
        *days.columns,
        money(F.sum("total_revenue").over(ytd)).alias("cumulative_revenue_ytd"),
        growth_pct(F.col("total_revenue"), F.lag("total_revenue", 365).over(series))
        .alias("yoy_growth_pct"))


def _rollup(daily: DataFrame, period_start, period: str) -> DataFrame:
    return (daily.groupBy(period_start.alias(period))
            .agg(F.sum("total_orders").cast("bigint").alias("total_orders"),
                 money(F.sum("total_revenue")).alias("total_revenue"),
                 F.sum("total_units").cast("bigint").alias("total_units"),
                 F.sum("unique_customers").cast("bigint").alias("unique_customers"),
                 F.count(F.lit(1)).alias("_days")))


def orders_weekly(daily: DataFrame) -> DataFrame:
    """Monday-start weeks of the daily series with week-over-week growth.

    ``year`` is the Monday's calendar year and ``week_number`` its ISO week;
    ``unique_customers`` adds daily counts (customer-days).
    """
    weeks = _rollup(daily, week_start(F.col("date_key")), "week_start_date")
    order = Window.orderBy("week_start_date")
    return weeks.select(
        "week_start_date", F.date_add("week_start_date", 6).alias("week_end_date"),
        F.weekofyear("week_start_date").alias("week_number"),
        F.year("week_start_date").alias("year"),
        "total_orders", "total_revenue", "total_units", "unique_customers",
        mean_half_up(F.col("total_revenue"), F.col("_days")).alias("average_daily_revenue"),
        growth_pct(F.col("total_revenue"), F.lag("total_revenue", 1).over(order))
        .alias("wow_growth_pct"))


def orders_monthly(daily: DataFrame) -> DataFrame:
    """Calendar months of the daily series with month-over-month growth."""
    months = _rollup(daily, month_start(F.col("date_key")), "month_start_date")
    order = Window.orderBy("month_start_date")
    m = F.col("month_start_date")
    return months.select(
        "month_start_date", F.month(m).alias("month"), month_name(m).alias("month_name"),
        F.quarter(m).alias("quarter"), F.year(m).alias("year"),
        "total_orders", "total_revenue", "total_units", "unique_customers",
        mean_half_up(F.col("total_revenue"), F.col("_days")).alias("average_daily_revenue"),
        growth_pct(F.col("total_revenue"), F.lag("total_revenue", 1).over(order))
        .alias("mom_growth_pct"))


def first_touch(fact_orders: DataFrame) -> DataFrame:
    """Each customer's campaign of their earliest campaign-tagged order.

    Same-day ties go to the lowest campaign id.  The minimum of
    ``(order_date, campaign_id)`` is an ordinary aggregate with a map-side
    partial, so a customer with millions of orders never lands whole in
    one task.
    """
    tagged = fact_orders.filter(F.col("campaign_id").isNotNull())
    first = tagged.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "campaign_id")).alias("_t"))
    return first.select("customer_id", F.col("_t.campaign_id").alias("campaign_id"),
                        F.col("_t.order_date").alias("touch_date"))


def last_touch(fact_orders: DataFrame) -> DataFrame:
    """Each customer's campaign of their latest campaign-tagged order (ties: lowest id)."""
    tagged = fact_orders.filter(F.col("campaign_id").isNotNull())
    last = tagged.groupBy("customer_id").agg(
        F.max(F.struct(F.col("order_date"), (-F.col("campaign_id").cast("bigint")).alias("neg")))
        .alias("_t"))
    return last.select("customer_id", (-F.col("_t.neg")).cast("int").alias("campaign_id"),
                       F.col("_t.order_date").alias("touch_date"))


def marketing_attribution(campaigns: DataFrame, fact_orders: DataFrame,
                          customer_values: DataFrame, as_of: dt.date) -> DataFrame:
    """Per campaign: first-touch customers, their orders, revenue, LTV, CPA and ROI.

    ``fact_orders`` carries ``customer_id``; ``customer_values`` is
    ``(customer_id, lifetime_value)`` for every known customer; orders of
    others are left out.  Orders are
    reduced to one row per customer before they meet the touches, and to
    one row per campaign before they meet the campaign lookup.
    """
    per_customer = fact_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), money(F.sum("order_total")).alias("revenue"))
    acquired = (first_touch(fact_orders).select("customer_id", "campaign_id")
                .join(per_customer, "customer_id", "inner")
                .join(customer_values.select("customer_id", "lifetime_value"), "customer_id"))
    per_campaign = acquired.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("customers_acquired"),
        F.sum("n_orders").cast("bigint").alias("total_orders"),
        money(F.sum("revenue")).alias("total_revenue"),
        F.sum(F.col("lifetime_value") * F.col("n_orders")).alias("_ltv_weighted"),
        F.sum(F.when(F.col("lifetime_value").isNotNull(), F.col("n_orders"))).alias("_ltv_weight"))
    zero = F.lit(0)
    joined = campaigns.join(per_campaign, "campaign_id", "left")
    budget = F.col("budget")
    revenue = money(F.coalesce(F.col("total_revenue"), zero))
    customers = F.coalesce(F.col("customers_acquired"), zero).cast("bigint")
    roi = (F.when((budget > 0) & (revenue > 0),
                  div_half_up((revenue - budget) * 100, budget, 2))
           .when((budget > 0) & (revenue == 0), F.lit(-100)))
    return joined.select(
        "campaign_id", "campaign_name", "channel",
        F.col("start_date").alias("campaign_start_date"),
        F.col("end_date").alias("campaign_end_date"),
        budget.alias("campaign_budget"),
        customers.alias("customers_acquired"),
        F.coalesce(F.col("total_orders"), zero).cast("bigint").alias("total_orders"),
        revenue.alias("total_revenue"),
        mean_half_up(F.col("_ltv_weighted"), F.col("_ltv_weight")).alias("average_customer_ltv"),
        div_half_up(budget, customers, 2).cast("decimal(18,2)").alias("cost_per_acquisition"),
        roi.cast("decimal(18,2)").alias("return_on_investment_pct"),
        (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(as_of))).alias("is_active"))
