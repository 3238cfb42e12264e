"""Analyst reports over the marts: top-k lists, classifications and rollups.

Top-k reports use ``orderBy(...).limit(n)``, which Spark runs as a
distributed top-k (each partition keeps its best ``n``), and rank only the
``n`` survivors.  A tie-break key makes every list deterministic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import (
    counted_order,
    day_name,
    div_half_up,
    growth_pct,
    iso_day_of_week,
    mean_half_up,
    money,
    month_start,
    week_start,
)
from shopmarts.operators.aggregates import counted_lines
from shopmarts.operators.marts import first_touch, last_touch
from shopmarts.operators.rfm import rfm_segment
from shopmarts.operators.star import date_spine


def _numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """Number the (already limited) rows 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers_by_ltv(mart: DataFrame, n: int = 10, min_value=0) -> DataFrame:
    """The ``n`` customers with the highest lifetime value strictly above ``min_value``."""
    order = (F.col("lifetime_value").desc(), F.col("customer_id").asc())
    top = mart.filter(F.col("lifetime_value") > F.lit(min_value)).orderBy(*order).limit(n)
    return _numbered(top, "ltv_rank", *order).select(
        "ltv_rank", "customer_id", "customer_name", "email", "customer_segment",
        "total_orders", "lifetime_value", "average_order_value", "rfm_score",
        "days_since_last_order", "is_active")


def classify_product(revenue, margin, revenue_floor=10000, margin_floor=30):
    return (F.when((revenue >= revenue_floor) & (margin >= margin_floor), "Star Product")
            .when((revenue >= revenue_floor) & (margin < margin_floor), "Volume Driver")
            .when((revenue < revenue_floor) & (margin >= margin_floor), "Niche Product")
            .when((revenue < revenue_floor) & (margin < margin_floor), "Low Performer")
            .otherwise("Unclassified"))


def basket_affinity(counted: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """How often two product categories are in one counted order, and the lift over chance.

    Each order is reduced to its distinct categories, and orders with the same
    ones to a single counted row, before categories are paired; so the pairs
    do not grow with the orders' lines.  Lines of unknown products are ignored.
    """
    held = (items.select("order_id", "product_id").distinct()
            .join(products.select("product_id", "category"), "product_id")
            .join(counted.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    single = held.select("n", F.explode("categories").alias("category")).groupBy("category").agg(
        F.sum("n").alias("orders"))
    total = held.agg(F.sum("n").alias("total"))
    pairs = (held.select("n", "categories", F.explode("categories").alias("category_a"))
             .select("n", "category_a", F.explode("categories").alias("category_b"))
             .filter("category_a < category_b").groupBy("category_a", "category_b")
             .agg(F.sum("n").alias("orders_both")))
    return (pairs.join(single.toDF("category_a", "orders_a"), "category_a")
            .join(single.toDF("category_b", "orders_b"), "category_b")
            .select("category_a", "category_b", "orders_a", "orders_b", "orders_both",
                    (F.col("orders_both").cast("double") * total.scalar()
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def product_sales_trends(mart: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` top-revenue products, classed by revenue and realised margin."""
    top = (mart.filter(F.col("total_revenue") > 0)
           .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()).limit(n))
    return top.select(
        "product_id", "product_name", "sku", "category", "subcategory", "total_units_sold",
        "total_revenue", "total_profit", "total_orders", "average_unit_price",
        "profit_margin_pct", "category_rank", "is_active",
        classify_product(F.col("total_revenue"), F.col("profit_margin_pct"))
        .alias("performance_classification"))


def classify_roi(roi):
    return (F.when(roi.isNull(), "No Conversions")
            .when(roi >= 200, "Highly Profitable")
            .when(roi >= 100, "Profitable")
            .when(roi >= 0, "Break-Even to Modest")
            .when(roi >= -50, "Loss-Making")
            .otherwise("Severe Loss"))


def campaign_roi_analysis(mart: DataFrame) -> DataFrame:
    """Every campaign with an ROI class and its LTV-to-acquisition-cost ratio."""
    ltv, cpa = F.col("average_customer_ltv"), F.col("cost_per_acquisition")
    return mart.select(
        "campaign_id", "campaign_name", "channel", "campaign_start_date", "campaign_end_date",
        "is_active", "campaign_budget", "customers_acquired", "total_orders", "total_revenue",
        "average_customer_ltv", "cost_per_acquisition", "return_on_investment_pct",
        classify_roi(F.col("return_on_investment_pct")).alias("roi_classification"),
        F.when(ltv.isNotNull(), div_half_up(ltv, cpa, 2)).cast("decimal(18,2)")
        .alias("ltv_to_cac_ratio"))


def customer_order_span(orders: DataFrame) -> DataFrame:
    """Whole elapsed 24-hour days between each buyer's first and last counted order.

    Minimum and maximum ignore repeated headers, so no deduplication is needed.
    """
    counted = orders.filter(counted_order())
    spans = counted.groupBy("customer_id").agg(F.min("created_at").alias("first_order_at"),
                                               F.max("created_at").alias("last_order_at"))
    return spans.select("customer_id", "first_order_at", "last_order_at",
                        F.timestamp_diff("DAY", F.col("first_order_at"), F.col("last_order_at"))
                        .cast("bigint").alias("order_span_days"))


def revenue_with_tax(staged: DataFrame, rate: str | Decimal = "0") -> DataFrame:
    """Staged orders with ``order_total x (1 + rate)``, exact and unrounded."""
    factor = F.lit(Decimal(1) + Decimal(str(rate))).cast("decimal(9,4)")
    return staged.select("order_id", "order_total",
                         (F.col("order_total") * factor).cast("decimal(24,6)")
                         .alias("order_total_with_tax"))


def at_risk_customers(mart: DataFrame, min_value=1000) -> DataFrame:
    """Customers stored as exactly ``at-risk`` whose lifetime value exceeds ``min_value``."""
    return (mart.filter((F.col("customer_segment") == "at-risk")
                        & (F.col("lifetime_value") > F.lit(min_value)))
            .select("customer_id", "customer_name", "email", "customer_segment",
                    "lifetime_value", "total_orders", "days_since_last_order", "rfm_score"))


def customer_month_pivot(staged: DataFrame) -> DataFrame:
    """Per customer, staged revenue of all orders by month of year (month_01..month_12)."""
    month = F.month("order_date")
    sums = [money(F.coalesce(F.sum(F.when(month == m, F.col("order_total"))), F.lit(0)))
            .alias(f"month_{m:02d}") for m in range(1, 13)]
    return staged.groupBy("customer_id").agg(*sums)


def top_active_products(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top-revenue active products with their rank among all products.

    ``overall_rank`` (gaps after ties) is one plus the number of products
    with strictly higher revenue.  Only the ``n`` survivors need it, so the
    ``n`` rows are broadcast against the catalogue and counted, instead of
    sorting the whole catalogue in one task for a global window.
    """
    top = (mart.filter(F.col("is_active"))
           .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()).limit(n))
    probes = top.select(F.col("product_id").alias("_pid"), F.col("total_revenue").alias("_rev"))
    higher = (mart.select("total_revenue")
              .join(F.broadcast(probes), F.col("total_revenue") > F.col("_rev"), "inner")
              .groupBy("_pid").agg(F.count(F.lit(1)).alias("_higher")))
    return (top.join(higher, top["product_id"] == higher["_pid"], "left")
            .select("product_id", "product_name", "category", "total_revenue",
                    "total_units_sold", "profit_margin_pct",
                    (F.coalesce(F.col("_higher"), F.lit(0)) + 1).cast("int").alias("overall_rank")))


def category_products(mart: DataFrame, category: str = "Kitchen & Dining") -> DataFrame:
    """One category's products (exact match), unsold ones included."""
    return (mart.filter(F.col("category") == F.lit(category))
            .select("product_id", "product_name", "subcategory", "total_revenue",
                    "total_units_sold", "profit_margin_pct", "category_rank"))


def low_volume_products(mart: DataFrame, max_rank: int = 5, max_units: int = 100) -> DataFrame:
    """Products ranked ``<= max_rank`` in their category that sold ``< max_units`` units."""
    return (mart.filter((F.col("category_rank") <= max_rank)
                        & (F.col("total_units_sold") < max_units))
            .select("product_id", "product_name", "category", "category_rank",
                    "total_units_sold", "total_revenue"))


def recent_daily_trend(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily series from ``as_of - days`` onwards (no upper bound)."""
    return (daily.filter(F.col("date_key") >= F.date_sub(F.lit(as_of), days))
            .select("date_key", "total_orders", "total_revenue", "unique_customers",
                    "average_order_value", "yoy_growth_pct"))


def monthly_trend_from_year(monthly: DataFrame, from_year: int = 2024) -> DataFrame:
    """Monthly series from ``from_year`` onwards."""
    return (monthly.filter(F.col("year") >= from_year)
            .select("month_start_date", "year", "month", "total_orders", "total_revenue",
                    "average_daily_revenue", "mom_growth_pct"))


def monthly_yoy_summary(daily: DataFrame) -> DataFrame:
    """Per year and month: revenue and the plain mean of the daily growth rates."""
    return (daily.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month"))
            .agg(money(F.sum("total_revenue")).alias("total_revenue"),
                 F.sum("yoy_growth_pct").alias("_g"), F.count("yoy_growth_pct").alias("_n"))
            .select("year", "month", "total_revenue",
                    mean_half_up(F.col("_g"), F.col("_n")).alias("avg_yoy_growth_pct")))


def _period_metrics(counted: DataFrame, start: dt.date, end: dt.date, period_start,
                    period: str) -> DataFrame:
    """Counted orders of the calendar per period with truly distinct customers.

    ``counted`` is the counted orders at their staged totals.  Periods come
    from the calendar spine, so empty periods appear with zeros.
    """
    spark = counted.sparkSession
    counted = counted.filter((F.col("order_date") >= F.lit(start))
                             & (F.col("order_date") < F.lit(end)))
    per = (counted.groupBy(period_start(F.col("order_date")).alias(period))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                money(F.sum("order_total")).alias("total_revenue"),
                F.count_distinct("customer_id").alias("unique_customers")))
    periods = (date_spine(spark, start, end)
               .select(period_start(F.col("date_key")).alias(period)).distinct())
    zero = F.lit(0)
    return (F.broadcast(periods).join(per, period, "left")
            .select(period,
                    F.coalesce(F.col("total_orders"), zero).cast("bigint").alias("total_orders"),
                    money(F.coalesce(F.col("total_revenue"), zero)).alias("total_revenue"),
                    F.coalesce(F.col("unique_customers"), zero).cast("bigint")
                    .alias("unique_customers"),
                    mean_half_up(F.col("total_revenue"), F.col("total_orders"))
                    .alias("average_order_value")))


def weekly_period_metrics(counted: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per Monday-start week: orders, revenue, distinct customers, mean order value."""
    return _period_metrics(counted, start, end, week_start, "week_start_date")


def monthly_period_metrics(counted: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per month: as the weekly metrics, plus growth against the same month a year earlier."""
    months = _period_metrics(counted, start, end, month_start, "month_start_date")
    prior = months.select(F.add_months("month_start_date", 12).alias("month_start_date"),
                          F.col("total_revenue").alias("_prior"))
    return (months.join(prior, "month_start_date", "left")
            .select("month_start_date", "total_orders", "total_revenue", "unique_customers",
                    "average_order_value",
                    growth_pct(F.col("total_revenue"), F.col("_prior")).alias("yoy_growth_pct")))


def top_campaigns(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-ROI campaigns among those that acquired customers."""
    order = (F.col("return_on_investment_pct").desc_nulls_last(), F.col("campaign_id").asc())
    top = mart.filter(F.col("customers_acquired") > 0).orderBy(*order).limit(n)
    return _numbered(top, "roi_rank", *order).select(
        "roi_rank", "campaign_id", "campaign_name", "channel", "customers_acquired",
        "total_revenue", "return_on_investment_pct")


def channel_performance(mart: DataFrame) -> DataFrame:
    """Per channel (exact text): campaigns, budget, customers, revenue, mean ROI."""
    return (mart.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("campaign_count"),
                 money(F.sum("campaign_budget")).alias("total_budget"),
                 F.sum("customers_acquired").cast("bigint").alias("customers_acquired"),
                 money(F.sum("total_revenue")).alias("total_revenue"),
                 F.sum("return_on_investment_pct").alias("_roi"),
                 F.count("return_on_investment_pct").alias("_n"))
            .select("channel", "campaign_count", "total_budget", "customers_acquired",
                    "total_revenue",
                    div_half_up(F.col("_roi"), F.col("_n"), 2).cast("decimal(18,2)")
                    .alias("avg_roi_pct")))


def rfm_segment_summary(mart: DataFrame) -> DataFrame:
    """Size, value, mean score and mean recency of each derived RFM segment."""
    seg = mart.withColumn("rfm_segment", rfm_segment(F.col("rfm_score"), F.col("total_orders"),
                                                     F.col("days_since_last_order")))
    return (seg.groupBy("rfm_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money(F.sum("lifetime_value")).alias("total_lifetime_value"),
                 F.sum("rfm_score").alias("_s"),
                 F.sum("days_since_last_order").alias("_d"),
                 F.count("days_since_last_order").alias("_dn"))
            .select("rfm_segment", "customers", "total_lifetime_value",
                    mean_half_up(F.col("_s"), F.col("customers")).alias("avg_rfm_score"),
                    mean_half_up(F.col("_d"), F.col("_dn")).alias("avg_days_since_last_order")))


def category_monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Fact-line revenue and profit of counted orders per category and month.

    Lines are summed per product and month first; only then does one row
    per product and month meet the catalogue for its category and cost
    (profit = revenue - units x cost), so a hot product never skews a join.
    """
    known_counted = (orders.filter(counted_order())
                     .select("order_id", "customer_id", "order_date")
                     .dropDuplicates(["order_id"])
                     .join(customers.select("customer_id"), "customer_id", "left_semi")
                     .select("order_id", "order_date"))
    lines = (items.dropDuplicates(["order_item_id"])
             .join(known_counted, "order_id", "inner")
             .groupBy("product_id", month_start(F.col("order_date")).alias("month_start_date"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                  F.sum("line_total").alias("revenue")))
    per_product = lines.join(products.select("product_id", "category", "unit_cost"),
                             "product_id", "inner")
    return (per_product.groupBy("category", "month_start_date")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 money(F.sum("revenue")).alias("revenue"),
                 money(F.sum(F.col("revenue") - F.col("units") * F.col("unit_cost")))
                 .alias("profit")))


def day_of_week_seasonality(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per ISO weekday and its ratio to the overall daily mean."""
    per = (daily.groupBy(iso_day_of_week(F.col("date_key")).alias("day_of_week"))
           .agg(F.min(day_name(F.col("date_key"))).alias("day_of_week_name"),
                F.count(F.lit(1)).alias("days"), F.sum("total_revenue").alias("_rev")))
    everything = Window.partitionBy()
    total_rev = F.sum("_rev").over(everything)
    total_days = F.sum("days").over(everything)
    return per.select(
        "day_of_week", "day_of_week_name", "days",
        mean_half_up(F.col("_rev"), F.col("days")).alias("avg_daily_revenue"),
        div_half_up(F.col("_rev") * total_days, F.col("days") * total_rev, 4)
        .cast("decimal(18,4)").alias("seasonality_index"))


def acquired_customer_profile(touches: DataFrame, mart: DataFrame) -> DataFrame:
    """Per campaign and derived RFM segment: acquired customers and their lifetime value."""
    seg = mart.select("customer_id", "lifetime_value",
                      rfm_segment(F.col("rfm_score"), F.col("total_orders"),
                                  F.col("days_since_last_order")).alias("rfm_segment"))
    return (touches.select("customer_id", "campaign_id").join(seg, "customer_id", "inner")
            .groupBy("campaign_id", "rfm_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money(F.sum("lifetime_value")).alias("total_lifetime_value")))


def approx_unique_customers(orders: DataFrame, period_start, period: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per period.

    The sketch ignores repeats, so replayed order rows need no
    deduplication shuffle; sketches merge map-side, so a hot period costs
    one small sketch per partition.
    """
    return (orders.filter(counted_order())
            .groupBy(period_start(F.col("order_date")).alias(period))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint")
                 .alias("unique_customers_approx")))


def top_products_by_lines(items: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most counted lines and their line counts.

    Counts are exact (a partial aggregate per product), which is within any
    error bound; the final top-k is a distributed ``limit``.
    """
    return (counted_lines(items.select("order_item_id", "order_id", "product_id"), orders)
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_approx"))
            .orderBy(F.col("lines_approx").desc(), F.col("product_id").asc()).limit(k))


def product_category_coverage(product_mart: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category text as stored: does it match the category lookup exactly, and how
    many products and how much counted revenue carry it.

    Products join the lookup by name; a trailing blank or a different case
    (``'kitchen & dining '``) or an unlisted category (``'Seasonal'``) shows
    up as ``in_lookup = false``, which is what breaks category rollups.
    Products are reduced to one row per category text before the lookup.
    """
    per_category = (product_mart.groupBy("category")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.count_if(F.col("is_active")).alias("active_products"),
                         money(F.sum("total_revenue")).alias("total_revenue")))
    lookup = categories.select(F.col("category_name").alias("category"), "category_id")
    return (per_category.join(lookup, "category", "left")
            .select("category", F.col("category_id").isNotNull().alias("in_lookup"),
                    "category_id", "products", "active_products", "total_revenue"))


def customer_signup_cohorts(customers: DataFrame, counted: DataFrame) -> DataFrame:
    """Retention and revenue of signup-month cohorts by months since signup.

    ``counted`` is the counted orders at their staged totals.  Orders are
    first reduced to one row per customer and order month, so the guest
    account contributes one row per month before meeting the customer
    master; orders dated before the signup month are left out.  Per cohort
    and offset: buying customers, their revenue, the cohort's running
    revenue, and retention as a percentage of the cohort.
    """
    cohort = customers.select("customer_id",
                              month_start(F.col("signup_date")).alias("cohort_month"))
    per_month = (counted.groupBy("customer_id",
                                 month_start(F.col("order_date")).alias("order_month"))
                 .agg(money(F.sum("order_total")).alias("revenue")))
    offsets = (per_month.join(cohort, "customer_id", "inner")
               .withColumn("months_since_signup",
                           F.months_between("order_month", "cohort_month").cast("int"))
               .filter(F.col("months_since_signup") >= 0))
    cells = offsets.groupBy("cohort_month", "months_since_signup").agg(
        F.count(F.lit(1)).alias("active_customers"), money(F.sum("revenue")).alias("revenue"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    running = (Window.partitionBy("cohort_month").orderBy("months_since_signup")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cells.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since_signup", "cohort_size", "active_customers",
                    "revenue", money(F.sum("revenue").over(running)).alias("cumulative_revenue"),
                    div_half_up(F.col("active_customers") * 100, F.col("cohort_size"), 2)
                    .cast("decimal(18,2)").alias("retention_pct")))


def repeat_purchase_rate(counted: DataFrame, until: dt.date, within_days: int = 90) -> DataFrame:
    """Per month of buyers' first counted order: new buyers and the share who bought
    again within ``within_days`` of that first order (a same-day second order counts).

    ``is_complete`` tells whether the window of every buyer of the month was
    over before ``until``, the day after the last orders; a month still open
    shows too low a share.  Orders are counted per buyer and day first, so a
    buyer has no more rows than the calendar has days.
    """
    days = counted.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    window_orders = (days.withColumn("first_date", first).groupBy("customer_id", "first_date")
                     .agg(F.sum(F.when(F.col("order_date") <= F.date_add("first_date", within_days),
                                       F.col("n"))).alias("_n")))
    month_over = F.date_add(F.last_day("first_order_month"), within_days) < F.lit(until)
    return (window_orders.groupBy(month_start(F.col("first_date")).alias("first_order_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count_if(F.col("_n") >= 2).alias("repeat_customers"))
            .select("first_order_month", "new_customers", "repeat_customers",
                    div_half_up(F.col("repeat_customers") * 100, F.col("new_customers"), 2)
                    .cast("decimal(18,2)").alias("repeat_rate_pct"),
                    month_over.alias("is_complete")))


def campaign_touch_overlap(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (first-touch, last-touch) campaign pair: customers and their fact-order revenue.

    Shows how often the two attribution rules credit different campaigns.
    Both touch tables and the revenue are one row per customer, so the
    joins never meet a hot key; the result is one row per campaign pair.
    """
    first = first_touch(fact_orders).select("customer_id",
                                            F.col("campaign_id").alias("first_touch_campaign_id"))
    last = last_touch(fact_orders).select("customer_id",
                                          F.col("campaign_id").alias("last_touch_campaign_id"))
    revenue = fact_orders.groupBy("customer_id").agg(money(F.sum("order_total")).alias("_rev"))
    pairs = (first.join(last, "customer_id").join(revenue, "customer_id")
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return (pairs.groupBy("first_touch_campaign_id", "last_touch_campaign_id")
            .agg(F.count(F.lit(1)).alias("customers"), money(F.sum("_rev")).alias("revenue")))


def price_version_sales(versions: DataFrame, costed_lines: DataFrame) -> DataFrame:
    """Counted sales per product version: lines, units and revenue sold while each
    catalogue version (price, cost) was valid; versions without sales show zeros.

    ``costed_lines`` are lines carrying the ``valid_from`` of the version valid
    on their order date (an as-of join); they are aggregated to one row per
    version before meeting the history.
    """
    sales = (costed_lines.filter(F.col("v_valid_from").isNotNull())
             .groupBy("product_id", F.col("v_valid_from").alias("valid_from"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                  money(F.sum("line_total")).alias("revenue")))
    zero = F.lit(0)
    return (versions.join(sales, ["product_id", "valid_from"], "left")
            .select("product_id", "valid_from", "valid_to", "list_price", "unit_cost",
                    F.coalesce(F.col("lines"), zero).cast("bigint").alias("lines"),
                    F.coalesce(F.col("units"), zero).cast("bigint").alias("units"),
                    money(F.coalesce(F.col("revenue"), zero)).alias("revenue")))


def customer_reactivations(counted: DataFrame, gap_days: int = 180) -> DataFrame:
    """Returns of lapsed buyers per month: a counted order more than ``gap_days`` days
    after the buyer's previous counted order day.

    Per month of the returning day: distinct returning customers, returns,
    and the revenue of the returning days' orders.  Orders are combined to
    buyer days first, so a buyer has no more rows than the calendar has days.
    """
    days = (counted.groupBy("customer_id", "order_date")
            .agg(money(F.sum("order_total")).alias("day_revenue")))
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    valued = (days.withColumn("previous_day", previous)
              .filter(F.datediff("order_date", "previous_day") > gap_days))
    return (valued.groupBy(month_start(F.col("order_date")).alias("return_month"))
            .agg(F.count_distinct("customer_id").alias("returning_customers"),
                 F.count(F.lit(1)).alias("returns"),
                 money(F.sum("day_revenue")).alias("returning_revenue")))
