"""Jobs: one function per published table or report, ``(spark, folder) -> DataFrame``.

``folder`` holds the raw extracts (``<table>.parquet``).  Jobs that publish
a table replace it in the warehouse of that folder
(:func:`shopmarts.sources.published.warehouse_root`) and return the stored
table, so readers and the caller see the same rows.
Parameters default to the business defaults in :mod:`shopmarts.settings`.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import counted_order, money, month_start
from shopmarts.operators import (
    attribution,
    forecast,
    fulfilment,
    history,
    identities,
    inventory,
    marts,
    profile,
    quality,
    quality_report,
    quarantine,
    reorder,
    reports,
    repurchase,
    rfm,
    sales_analysis,
    staging,
    star,
)
from shopmarts.plans import build, checks
from shopmarts.plans.warehouse import Warehouse
from shopmarts.settings import (
    AS_OF,
    CALENDAR_END,
    CALENDAR_START,
    CAMPAIGN_CHANNELS,
    CUSTOMER_SEGMENTS,
    ORDER_STATUSES,
    PLANNING_DATE,
)
from shopmarts.sources.published import Build, PublishedTables, publish_tables, warehouse_root
from shopmarts.sources.raw import RawTables
from shopmarts.sources.schemas import ROW_KEYS
from shopmarts.sources.sinks import run_folder, stored_step, table_sink

CUSTOMER_MART_COLUMNS = [
    "customer_id", "customer_name", "email", "customer_segment", "signup_date", "total_orders",
    "lifetime_value", "average_order_value", "first_order_date", "last_order_date",
    "days_since_last_order", "recency_score", "frequency_score", "monetary_score", "rfm_score",
    "is_active"]


def _published(spark: SparkSession, folder: str, name: str, df: DataFrame, columns: list[str] | None = None,
               **others: DataFrame) -> DataFrame:
    """Replace the table ``name`` (and ``others``) for all readers and return what they now find."""
    tables = publish_tables(spark, warehouse_root(spark, folder), {**others, name: df})
    return tables.table(name).select(*columns or df.columns)


# --- staging and aggregates -------------------------------------------------

def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers under warehouse names, values untouched."""
    return staging.stage_customers(RawTables(spark, folder).customers)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products with their list-price margin."""
    return staging.stage_products(RawTables(spark, folder).products)


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order headers with totals recomputed from their lines."""
    raw = RawTables(spark, folder)
    return staging.stage_orders(raw.orders, raw.items)


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with profit at the current unit cost."""
    raw = RawTables(spark, folder)
    return staging.stage_order_items(raw.items, raw.products)


def customer_order_totals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Counted-order measures per buying customer."""
    return Warehouse(spark, folder, as_of=as_of).customer_totals


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counted-line measures per sold product."""
    return Warehouse(spark, folder).product_totals


def daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counted-order measures per order date."""
    return Warehouse(spark, folder).daily_totals


# --- star schema ------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, published with a refresh stamp."""
    raw = RawTables(spark, folder)
    dim = star.dim_customers(raw.customers, raw.orders)
    return _published(spark, folder, "dim_customers", dim)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension, published with a refresh stamp."""
    dim = star.dim_products(RawTables(spark, folder).products)
    return _published(spark, folder, "dim_products", dim)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact over the calendar, published with a refresh stamp."""
    wh = Warehouse(spark, folder)
    return _published(spark, folder, "fact_orders", build.by_date(wh.fact_orders.select(*build.FACT_ORDER_COLUMNS)))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact rebuilt in full, replacing any previous contents."""
    wh = Warehouse(spark, folder)
    return _published(spark, folder, "fact_order_items", build.by_date(wh.fact_items), star.FACT_ORDER_ITEM_COLUMNS)


# --- marts ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Band scores of every customer."""
    wh = Warehouse(spark, folder, as_of=as_of)
    return rfm.rfm_scores(wh.raw.customers, wh.customer_totals, wh.raw.rfm_bands)


def customer_analytics(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer mart; publishes the customer dimension and the mart."""
    wh = Warehouse(spark, folder, as_of=as_of)
    return _published(spark, folder, "customer_analytics", wh.customer_mart, CUSTOMER_MART_COLUMNS,
                      dim_customers=star.dim_customers(wh.raw.customers, wh.raw.orders))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product mart; publishes the product dimension and the mart."""
    wh = Warehouse(spark, folder)
    return _published(spark, folder, "product_performance", wh.product_mart, marts.PRODUCT_PERFORMANCE_COLUMNS,
                      dim_products=star.dim_products(wh.raw.products))


def orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue series; publishes the calendar dimension and the series."""
    wh = Warehouse(spark, folder)
    return _published(spark, folder, "orders_daily", wh.daily, marts.DAILY_COLUMNS, dim_date=star.dim_date(wh.spine))


def orders_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rollup of the daily series, published."""
    return _published(spark, folder, "orders_weekly", Warehouse(spark, folder).weekly)


def orders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rollup of the daily series, published."""
    return _published(spark, folder, "orders_monthly", Warehouse(spark, folder).monthly)


def first_touch(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch campaign per customer."""
    return Warehouse(spark, folder).touches


def last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Last-touch campaign per customer."""
    wh = Warehouse(spark, folder)
    return wh.of_known_customers(marts.last_touch(wh.dated_orders))


def marketing_attribution(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Campaign mart, published."""
    return _published(spark, folder, "marketing_attribution", Warehouse(spark, folder, as_of=as_of).campaign_mart)


# --- reports ----------------------------------------------------------------

def top_customers_by_ltv(spark: SparkSession, folder: str, n: int = 10, min_value=0) -> DataFrame:
    """Highest lifetime values above a floor."""
    return reports.top_customers_by_ltv(Warehouse(spark, folder).customer_mart, n, min_value)


def product_sales_trends(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Top sellers classed by revenue and margin."""
    return reports.product_sales_trends(Warehouse(spark, folder).product_mart, n)


def campaign_roi_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """ROI class and LTV/CAC ratio per campaign."""
    return reports.campaign_roi_analysis(Warehouse(spark, folder).campaign_mart)


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed whole days between first and last counted order."""
    return reports.customer_order_span(RawTables(spark, folder).orders)


def revenue_with_tax(spark: SparkSession, folder: str, rate: str | Decimal = "0") -> DataFrame:
    """Staged orders with a tax-inclusive amount."""
    raw = RawTables(spark, folder)
    staged = staging.staged_orders(raw.orders.select("order_id", "order_total"), raw.items)
    return reports.revenue_with_tax(staged, rate)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Derived behavioural segment per customer."""
    return rfm.rfm_segments(Warehouse(spark, folder).customer_mart)


def at_risk_customers(spark: SparkSession, folder: str, min_value=1000) -> DataFrame:
    """Valuable customers stored as at-risk."""
    return reports.at_risk_customers(Warehouse(spark, folder).customer_mart, min_value)


def customer_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue per customer by month of year."""
    raw = RawTables(spark, folder)
    headers = raw.orders.select("order_id", "customer_id", "order_date", "order_total")
    return reports.customer_month_pivot(staging.staged_orders(headers, raw.items))


def top_active_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top active products with their overall revenue rank."""
    return reports.top_active_products(Warehouse(spark, folder).product_sales, n)


def category_products(spark: SparkSession, folder: str,
                      category: str = "Kitchen & Dining") -> DataFrame:
    """One category's products."""
    return reports.category_products(Warehouse(spark, folder).product_mart, category)


def low_volume_products(spark: SparkSession, folder: str, max_rank: int = 5,
                        max_units: int = 100) -> DataFrame:
    """High-rank, low-volume products."""
    return reports.low_volume_products(Warehouse(spark, folder).product_mart, max_rank, max_units)


def recent_daily_trend(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       days: int = 30) -> DataFrame:
    """The last days of the daily series."""
    return reports.recent_daily_trend(Warehouse(spark, folder).daily, as_of, days)


def monthly_trend_from_year(spark: SparkSession, folder: str, from_year: int = 2024) -> DataFrame:
    """The monthly series from a year on."""
    return reports.monthly_trend_from_year(Warehouse(spark, folder).monthly, from_year)


def monthly_yoy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with mean daily year-over-year growth."""
    return reports.monthly_yoy_summary(Warehouse(spark, folder).daily)


def weekly_period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly metrics with truly distinct customers."""
    wh = Warehouse(spark, folder)
    return reports.weekly_period_metrics(wh.counted, wh.start, wh.end)


def monthly_period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly metrics with distinct customers and year-over-year growth."""
    wh = Warehouse(spark, folder)
    return reports.monthly_period_metrics(wh.counted, wh.start, wh.end)


def top_campaigns(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Best-ROI campaigns that acquired customers."""
    return reports.top_campaigns(Warehouse(spark, folder).campaign_mart, n)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign spend and results per channel."""
    return reports.channel_performance(Warehouse(spark, folder).campaign_mart)


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size and value of each derived segment."""
    return reports.rfm_segment_summary(Warehouse(spark, folder).customer_mart)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Fact-line revenue and profit per category and month."""
    raw = RawTables(spark, folder)
    return reports.category_monthly_revenue(raw.items, raw.orders, raw.products, raw.customers)


def product_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts of the catalogue checked against the category lookup."""
    wh = Warehouse(spark, folder)
    return reports.product_category_coverage(wh.product_sales, wh.raw.categories)


def customer_signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Signup-month cohorts: buyers, revenue and retention by months since signup."""
    wh = Warehouse(spark, folder)
    return reports.customer_signup_cohorts(wh.raw.customers, wh.counted)


def repeat_purchase_rate(spark: SparkSession, folder: str, within_days: int = 90) -> DataFrame:
    """Share of new buyers who buy again within a number of days, per first-order month."""
    wh = Warehouse(spark, folder)
    return reports.repeat_purchase_rate(wh.counted, wh.end, within_days)


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product categories bought together, with the lift over independent purchase."""
    wh = Warehouse(spark, folder)
    return reports.basket_affinity(wh.counted, wh.raw.items, wh.raw.products)


def campaign_touch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue per first-touch / last-touch campaign pair."""
    wh = Warehouse(spark, folder)
    return reports.campaign_touch_overlap(wh.dated_orders, wh.raw.customers)


def price_version_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Counted sales per product catalogue version (price and cost in force)."""
    raw = RawTables(spark, folder)
    versions = product_history(spark, folder)
    counted = raw.orders.filter(counted_order()).select("order_id", "order_date")
    lines = (staging.distinct_items(raw.items.select("order_item_id", "order_id", "product_id", "quantity",
                                                     "line_total"))
             .drop("order_item_id")
             .join(staging.distinct_orders(counted), "order_id", "inner"))
    costed = history.as_of_join(lines, versions, "product_id",
                                F.col("order_date").cast("timestamp_ntz"), [], prefix="v_",
                                how="inner")
    return reports.price_version_sales(versions, costed)


def customer_reactivations(spark: SparkSession, folder: str, gap_days: int = 180) -> DataFrame:
    """Lapsed buyers returning after a long gap, per month, with the revenue they brought."""
    return reports.customer_reactivations(Warehouse(spark, folder).counted, gap_days)


def day_of_week_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday revenue relative to the daily mean."""
    return reports.day_of_week_seasonality(Warehouse(spark, folder).daily)


def acquired_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Acquired customers per campaign and derived segment."""
    wh = Warehouse(spark, folder)
    return reports.acquired_customer_profile(wh.touches, wh.customer_mart)


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return reports.approx_unique_customers(RawTables(spark, folder).orders,
                                           lambda d: d, "date_key")


def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return reports.approx_unique_customers(RawTables(spark, folder).orders, month_start,
                                           "month_start_date")


def approx_top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Most frequently ordered products with their line counts."""
    raw = RawTables(spark, folder)
    return reports.top_products_by_lines(raw.items, raw.orders, k)


def rfm_quantile_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Quintile RFM scores of buying customers from approximate percentiles."""
    wh = Warehouse(spark, folder, as_of=as_of)
    population = (wh.customer_totals.join(wh.raw.customers.select("customer_id"), "customer_id",
                                          "left_semi")
                  .select("customer_id", "days_since_last_order", "total_orders",
                          "total_order_value"))
    scored = rfm.quantile_scores(population, "days_since_last_order", "recency_score",
                                 higher_is_better=False)
    scored = rfm.quantile_scores(scored, "total_orders", "frequency_score")
    scored = rfm.quantile_scores(scored, "total_order_value", "monetary_score")
    return scored.select("customer_id", "recency_score", "frequency_score", "monetary_score")


def daily_revenue_forecast(spark: SparkSession, folder: str, horizon_days: int = 90) -> DataFrame:
    """Trend x weekday-season forecast of daily revenue after the calendar."""
    wh = Warehouse(spark, folder)
    return forecast.daily_revenue_forecast(wh.daily, wh.end, horizon_days)


# --- order handling ---------------------------------------------------------

def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status."""
    return fulfilment.status_durations(RawTables(spark, folder).table("order_status_history"))


def fulfilment_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to shipment and to delivery per product category."""
    raw = RawTables(spark, folder)
    return fulfilment.cycle_times(raw.orders, raw.table("order_status_history"), raw.items,
                                  raw.products)


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units and revenue per product, next to its category's return rate."""
    raw = RawTables(spark, folder)
    return fulfilment.product_returns(raw.products, raw.orders, raw.items)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Stock turnover per product and year, with the slowest products of each category."""
    raw = RawTables(spark, folder)
    return inventory.inventory_turnover(raw.table("stock_counts"), raw.products, raw.orders, raw.items)


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue as first reported, and its restatement by late orders and lines."""
    raw = RawTables(spark, folder)
    return inventory.monthly_revenue_restatement(raw.orders, raw.items, raw.table("order_item_loads"))


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes and distributions of every column of the four core extracts."""
    return profile.profile_tables(_core_tables(RawTables(spark, folder)))


# --- history ----------------------------------------------------------------

def _continued(spark: SparkSession, folder: str, name: str, master: DataFrame, changes: DataFrame,
               key: str, columns: list[str]) -> DataFrame:
    """Continue the published history ``name`` with the change rows it hasn't seen."""
    run = Build(spark, warehouse_root(spark, folder), keep=True)
    if build.continue_snapshot(run, name, master, changes, key, columns):
        run.publish()
    return run.table(name).select(*columns, history.VALID_FROM, history.VALID_TO)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer history under its source column names."""
    raw = RawTables(spark, folder)
    return _continued(spark, folder, "customer_snapshot", raw.customers, raw.customer_updates,
                      "customer_id", build.CUSTOMER_HISTORY_COLUMNS)


def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 customer history from the master and the change feed."""
    h = customer_history(spark, folder)
    return h.select("customer_id", "email", F.col("name").alias("customer_name"), "signup_date",
                    F.col("segment").alias("customer_segment"), "state", "country",
                    "updated_at", "valid_from", "valid_to")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored product history under its source column names."""
    raw = RawTables(spark, folder)
    return _continued(spark, folder, "product_snapshot", raw.products, raw.product_updates,
                      "product_id", build.PRODUCT_HISTORY_COLUMNS)


def product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 product history from the catalogue and the change feed."""
    return product_history(spark, folder)


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each account, from the addresses accounts share."""
    raw = RawTables(spark, folder)
    return identities.customer_identities(raw.customers, raw.customer_updates)


def _segments_at_order(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    versions = customer_history(spark, folder)
    orders = wh.staged.select("order_id", "customer_id", "order_date", "order_status",
                              "order_total")
    return history.as_of_join(orders, versions, "customer_id",
                              F.col("order_date").cast("timestamp_ntz"), ["segment"],
                              prefix="v_", how="inner")


def customer_segment_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the customer's segment as it stood on the order date."""
    return _segments_at_order(spark, folder).select(
        "order_id", "customer_id", "order_date", "order_status",
        F.col("v_segment").alias("segment_at_order"),
        F.col("v_valid_from").alias("version_valid_from"))


def segment_revenue_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Counted-order revenue by segment at order time and year."""
    rows = _segments_at_order(spark, folder).filter(counted_order())
    return (rows.groupBy(F.col("v_segment").alias("segment_at_order"),
                         F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"), money(F.sum("order_total")).alias("revenue")))


def product_cost_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's profit at the product cost valid on the order date."""
    raw = RawTables(spark, folder)
    versions = product_history(spark, folder)
    orders = staging.distinct_orders(raw.orders.select("order_id", "order_date"))
    lines = (staging.distinct_items(raw.items.select("order_item_id", "order_id", "product_id", "quantity",
                                                     "line_total"))
             .join(orders, "order_id", "inner"))
    costed = history.as_of_join(lines, versions, "product_id",
                                F.col("order_date").cast("timestamp_ntz"), ["unit_cost"],
                                prefix="v_", how="left")
    return costed.select(
        "order_item_id", "order_id", "product_id", "order_date", "quantity", "line_total",
        F.col("v_unit_cost").alias("unit_cost_at_sale"),
        money(F.col("line_total") - F.col("quantity") * F.col("v_unit_cost"))
        .alias("line_profit_at_sale"))


# --- planning and analysis --------------------------------------------------

def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign revenue if the first, the last or all touches before an order earn the credit."""
    return attribution.multi_touch_attribution(Warehouse(spark, folder).fact_orders)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers, units and revenue by every subset of month, category, segment and channel."""
    raw = RawTables(spark, folder)
    return sales_analysis.sales_cube(raw.orders, raw.items, raw.products, raw.customers, raw.campaigns)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue change per category by assortment, volume, mix and price."""
    raw = RawTables(spark, folder)
    return sales_analysis.revenue_change_drivers(raw.orders, raw.items, raw.products)


def repurchase_scores(spark: SparkSession, folder: str, as_of: dt.date = PLANNING_DATE) -> DataFrame:
    """How likely each customer is to order again within 90 days of ``as_of``.

    Trains on cut-off dates half a year and more before ``as_of``.  Publishes the
    model as ``repurchase_model`` and, as ``repurchase_model_quality``, how well it
    ranks customers in the latest complete period, which it did not learn from.
    """
    raw = RawTables(spark, folder)
    headers = raw.orders.filter(counted_order()).select("order_id", "customer_id", "order_date", "created_at")
    known = headers.filter((F.col("order_date") < F.lit(as_of)) & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")))
    periods = [as_of - dt.timedelta(days=repurchase.HORIZON_DAYS * k) for k in range(6)]
    # An order counts at several cut-off dates, so each task gets few orders.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    examples = repurchase.customers_at(staging.distinct_orders(known, parts).join(
        raw.customers.select("customer_id"), "customer_id", "left_semi"), periods)
    examples = stored_step(examples, "repurchase_examples")
    run = Build(spark, warehouse_root(spark, folder), keep=True)
    model = run.write("repurchase_model", repurchase.train_repurchase_model(
        examples.filter(F.col("cut") < F.lit(periods[1]))))
    score = repurchase.repurchase_score(model)
    test = examples.filter(F.col("cut") == F.lit(periods[1])).withColumn("score", score)
    run.write("repurchase_model_quality", spark.createDataFrame(
        [(periods[1], repurchase.ranking_quality(test, "score"), repurchase.ranking_quality(test, "order_count"))],
        "tested_from date, quality double, quality_of_order_count double"))
    run.publish()
    return examples.filter(F.col("cut") == F.lit(as_of)).select("customer_id", score.alias("score"))


def reorder_plan(spark: SparkSession, folder: str, as_of: dt.date = PLANNING_DATE) -> DataFrame:
    """Units of each active product to reorder for the 90 days from ``as_of`` on.

    The forecast is fitted to the same season a year ago and to the spring before
    ``as_of``; its error in the latest complete period, next to that of the plain
    yearly pace, is published as ``reorder_forecast_quality``.
    """
    raw = RawTables(spark, folder)
    headers = raw.orders.filter(counted_order() & (F.col("order_date") < F.lit(as_of))
                                & (F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")))
    lines = (staging.distinct_items(raw.items.select("order_item_id", "order_id", "product_id", "quantity"))
             .join(staging.distinct_orders(headers.select("order_id", "order_date", "created_at")), "order_id"))
    latest, *earlier = [as_of - dt.timedelta(days=d) for d in (reorder.HORIZON_DAYS, 2 * reorder.HORIZON_DAYS, 365)]
    demand = stored_step(reorder.demand_at(lines, raw.products.filter("is_active"), [as_of, latest, *earlier]),
                         "product_demand")
    choice = reorder.best_choice(demand.filter(F.col("cut").isin(*earlier)))
    publish_tables(spark, warehouse_root(spark, folder), {"reorder_forecast_quality": demand.filter(
        F.col("cut") == F.lit(latest)).agg(
            F.lit(latest).alias("tested_from"), F.lit(choice[0]).alias("trust_in_latest_pace"),
            F.lit(choice[1]).alias("factor"), reorder.total_error(*choice).alias("total_error"),
            reorder.total_error(0.0, 1.0).alias("total_error_of_yearly_pace"))})
    return reorder.reorder_plan(demand.filter(F.col("cut") == F.lit(as_of)), raw.table("stock_counts"), as_of, choice)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows held back from the warehouse and the rules they break.

    Publishes ``accepted_<table>`` and ``held_back_<table>`` (all columns and the
    broken rules) for customers, products, orders and lines, and both facts built
    from accepted rows only, as ``accepted_fact_orders`` and ``accepted_fact_order_items``.
    """
    raw = RawTables(spark, folder)
    run = Build(spark, warehouse_root(spark, folder), keep=True)
    accepted, reasons = {}, []
    for name in ("shop_customers", "shop_products", "shop_orders", "order_items"):
        key = ROW_KEYS[name]
        judged = stored_step(quarantine.with_broken_rules(
            raw.table(name), key, quarantine.quarantine_rules(name, key), accepted), "judged_rows")
        accepted[name] = run.write(f"accepted_{name}", judged.filter(F.size("broken_rules") == 0).drop("broken_rules"))
        held_back = run.write(f"held_back_{name}", judged.filter(F.size("broken_rules") > 0))
        reasons.append(held_back.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                                        F.inline("broken_rules")))
    customers, products, orders, items = accepted.values()
    facts = star.fact_orders(staging.staged_orders(orders, items), customers, CALENDAR_START, CALENDAR_END)
    run.write("accepted_fact_orders", build.by_date(facts.select(*build.FACT_ORDER_COLUMNS)))
    run.write("accepted_fact_order_items", build.by_date(star.fact_line_rows(items, orders, products, None)))
    run.publish()
    return quality_report._union(reasons)


# --- checks -----------------------------------------------------------------

def _core_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {"shop_customers": raw.customers, "shop_orders": raw.orders,
            "order_items": raw.items, "shop_products": raw.products}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in columns the source declares NOT NULL."""
    raw = RawTables(spark, folder)
    parts = []
    for table, df in _core_tables(raw).items():
        cols = [c for c in df.columns if (table, c) not in quality_report.NULLABLE]
        parts.append(quality.check_not_null(df, table, cols, ROW_KEYS[table]))
    return quality_report._union(parts)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in columns declared unique."""
    raw = RawTables(spark, folder)
    t = _core_tables(raw)
    pairs = [("shop_customers", "customer_id"), ("shop_orders", "order_id"),
             ("order_items", "order_item_id"), ("shop_products", "product_id"),
             ("shop_products", "sku")]
    return quality_report._union([quality.check_unique(t[a], a, b) for a, b in pairs])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Segment, status and channel values outside their lists."""
    raw = RawTables(spark, folder)
    return quality_report._union([
        quality.check_accepted_values(raw.customers, "shop_customers", "segment",
                                      CUSTOMER_SEGMENTS),
        quality.check_accepted_values(raw.orders, "shop_orders", "order_status", ORDER_STATUSES),
        quality.check_accepted_values(raw.campaigns, "campaign_metadata", "channel",
                                      CAMPAIGN_CHANNELS)])


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys without a parent."""
    raw = RawTables(spark, folder)
    return quality_report._union([
        quality.check_relationships(raw.orders, "shop_orders", "customer_id", raw.customers,
                                    "customer_id"),
        quality.check_relationships(raw.items, "order_items", "order_id", raw.orders, "order_id"),
        quality.check_relationships(raw.items, "order_items", "product_id", raw.products,
                                    "product_id")])


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the declared value rules."""
    raw = RawTables(spark, folder)
    c = F.col
    return quality_report._union([
        quality.check_expression(raw.orders, "shop_orders",
                                 {"order_total >= 0": c("order_total") >= 0}, "order_id"),
        quality.check_expression(raw.products, "shop_products",
                                 {"unit_cost >= 0": c("unit_cost") >= 0,
                                  "list_price >= unit_cost": c("list_price") >= c("unit_cost")},
                                 "product_id"),
        quality.check_expression(raw.items, "order_items",
                                 {"quantity > 0": c("quantity") > 0,
                                  "unit_price >= 0": c("unit_price") >= 0,
                                  "discount >= 0": c("discount") >= 0,
                                  "line_total >= 0": c("line_total") >= 0}, "order_item_id")])


def check_order_totals(spark: SparkSession, folder: str, tolerance="0.01") -> DataFrame:
    """Raw headers disagreeing with their lines."""
    raw = RawTables(spark, folder)
    return quality.check_order_totals(raw.orders, raw.items, tolerance)


def check_customer_ltv(spark: SparkSession, folder: str, tolerance="0.01") -> DataFrame:
    """Mart lifetime values disagreeing with counted orders."""
    wh = Warehouse(spark, folder)
    return quality.check_customer_ltv(wh.customer_mart, wh.counted, tolerance)


def check_no_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Negative revenue and value figures in the six marts."""
    wh = Warehouse(spark, folder)
    marts_of = {"customer_analytics": wh.customer_mart, "product_performance": wh.product_sales,
                "orders_daily": wh.daily, "orders_weekly": wh.weekly, "orders_monthly": wh.monthly,
                "marketing_attribution": wh.campaign_mart}
    return quality.check_no_negative_revenue(checks.revenue_marts(marts_of.get))


def check_no_future_orders(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders dated after the reference date."""
    return quality.check_no_future_orders(RawTables(spark, folder).orders, as_of)


def check_campaign_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns ending before they start."""
    return quality.check_campaign_dates(RawTables(spark, folder).campaigns)


def check_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart against counted fact orders, day by day."""
    wh = Warehouse(spark, folder)
    return quality.check_daily_totals(wh.daily, wh.fact_orders)


def check_ytd_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Days where year-to-date revenue falls."""
    return quality.check_ytd_monotonic(Warehouse(spark, folder).daily)


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the business rules."""
    wh = Warehouse(spark, folder)
    return quality.check_business_rules(wh.raw.items, wh.product_mart, wh.campaign_mart)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared rule's failure count and status; offending rows are stored."""
    raw = RawTables(spark, folder)
    tables = _core_tables(raw)
    rules = quality_report.declared_rules()
    out = run_folder(spark, "data_quality_report")
    failures = quality_report.store_failures(quality_report.failing_rows(tables, rules),
                                             f"{out}/failures")
    report = quality_report.report_from_failures(spark, failures, rules)
    return table_sink(report, f"{out}/report").select(
        "table_name", "column_name", "test_name", "failures", "status")


def stored_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Offending raw rows of every failing rule, stored for later queries."""
    raw = RawTables(spark, folder)
    tables = _core_tables(raw)
    tables["campaign_metadata"] = raw.campaigns
    rules = quality_report.declared_rules() + quality_report.campaign_rules()
    out = run_folder(spark, "stored_check_failures")
    stored = quality_report.store_failures(quality_report.failing_rows(tables, rules),
                                           f"{out}/failures")
    return stored.select("table_name", "column_name", "test_name", "failing_row")


def source_freshness(spark: SparkSession, folder: str,
                     as_of_ts: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Age of each raw table's newest row."""
    raw = RawTables(spark, folder)
    return quality.source_freshness({"shop_customers": raw.customers, "shop_orders": raw.orders,
                                     "shop_products": raw.products}, "updated_at", as_of_ts)


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row count of each raw table."""
    raw = RawTables(spark, folder)
    names = ["shop_customers", "customer_updates", "shop_products", "product_updates",
             "shop_orders", "order_items"]
    return quality.source_row_counts({n: raw.table(n) for n in names})


# --- whole build ------------------------------------------------------------

def published_warehouse(spark: SparkSession, folder: str) -> PublishedTables:
    """The warehouse built from ``folder``; it is built first if readers lack any of its tables."""
    tables = PublishedTables(spark, warehouse_root(spark, folder))
    if not {*build.READER_TABLES, "rfm_thresholds"} <= set(tables.folders):
        run = Build(spark, tables.root, keep=True)
        build.build_warehouse(run, RawTables(spark, folder))
        tables = run.publish()
    return tables


def analyst_views(spark: SparkSession, folder: str) -> DataFrame:
    """Make the published dimensions, facts and marts SQL views; returns each view's row count."""
    published_warehouse(spark, folder).create_views()
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}"
                                        for n in build.READER_TABLES))


def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule that the built dimensions, facts, marts and lookups break; offending rows are stored."""
    tables = published_warehouse(spark, folder)
    checked = {name: tables.table(name) for name in [*build.READER_TABLES, "rfm_thresholds"]}
    run = Build(spark, tables.root, keep=True)
    report = checks.rule_report(run, "warehouse_check_failures", checked, quality_report.warehouse_rules(checked))
    run.publish()
    return report.filter("failures is null or failures > 0")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Full build: lookups, staging, dimensions, facts, marts, snapshots and every check.

    Readers switch to all tables at once when the checks have run.  Their
    results are the table ``check_results``, with a status for each check.
    Returns one row per published table with its row count.
    """
    raw = RawTables(spark, folder)
    run = Build(spark, warehouse_root(spark, folder), keep=True)
    build.build_warehouse(run, raw)
    build.continue_snapshot(run, "customer_snapshot", raw.customers, raw.customer_updates, "customer_id",
                            build.CUSTOMER_HISTORY_COLUMNS)
    build.continue_snapshot(run, "product_snapshot", raw.products, raw.product_updates, "product_id",
                            build.PRODUCT_HISTORY_COLUMNS)
    checks.run_all_checks(run, raw)
    tables = run.publish()
    return quality_report._union([
        tables.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in sorted(tables.folders)])
