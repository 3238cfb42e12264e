"""A warehouse build context: raw tables plus the derived frames jobs share.

Derived frames are built once per context and reused, so a job that needs
staged orders for three marts plans them once; Spark then reuses the
identical exchanges inside the single physical plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import counted_order
from shopmarts.operators import aggregates, marts, staging, star
from shopmarts.settings import AS_OF, CALENDAR_END, CALENDAR_START
from shopmarts.sources.raw import RawTables
from shopmarts.sources.sinks import stored_step


class Warehouse:
    """Lazily derived tables over one folder of raw extracts."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END):
        self.spark = spark
        self.raw = RawTables(spark, folder)
        self.as_of = as_of
        self.start = calendar_start
        self.end = calendar_end

    @cached_property
    def staged(self) -> DataFrame:
        """Distinct orders valued at their staged total, with units."""
        return staging.staged_orders(self.raw.orders, self.raw.items)

    @cached_property
    def counted(self) -> DataFrame:
        """Staged counted orders; the status filter reaches the order scan."""
        headers = (self.raw.orders.filter(counted_order())
                   .select("order_id", "customer_id", "order_date", "order_total"))
        return staging.staged_orders(headers, self.raw.items)

    @cached_property
    def customer_totals(self) -> DataFrame:
        return aggregates.customer_order_totals(self.counted, self.as_of)

    @cached_property
    def customer_mart(self) -> DataFrame:
        return marts.customer_analytics(self.raw.customers, self.customer_totals,
                                        self.raw.rfm_bands)

    @cached_property
    def product_totals(self) -> DataFrame:
        return aggregates.product_sales_totals(self.raw.items, self.raw.orders, self.raw.products)

    @cached_property
    def product_sales(self) -> DataFrame:
        """Sales per catalogue product, without the rank in its category."""
        return marts.product_sales(self.raw.products, self.product_totals)

    @cached_property
    def product_mart(self) -> DataFrame:
        """Product sales are stored once; ranking them reads that copy, not the order lines."""
        return marts.product_performance(stored_step(self.product_sales, "product_sales"))

    @cached_property
    def spine(self) -> DataFrame:
        return F.broadcast(star.date_spine(self.spark, self.start, self.end))

    @cached_property
    def daily_totals(self) -> DataFrame:
        return aggregates.daily_order_totals(self.counted)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.orders_daily(self.spine, self.daily_totals)

    @cached_property
    def weekly(self) -> DataFrame:
        return marts.orders_weekly(self.daily)

    @cached_property
    def monthly(self) -> DataFrame:
        return marts.orders_monthly(self.daily)

    @cached_property
    def dated_orders(self) -> DataFrame:
        """Orders in the calendar, unknown customers' included.

        Reports per customer aggregate these first and drop unknown customers
        afterwards, so that a customer with very many orders is combined
        before any shuffle.
        """
        in_calendar = ((F.col("order_date") >= F.lit(self.start))
                       & (F.col("order_date") < F.lit(self.end)))
        headers = self.raw.orders.filter(in_calendar).drop("updated_at")
        return staging.staged_orders(headers, self.raw.items)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """Order fact including ``customer_id`` (dropped when published)."""
        return star.fact_orders(self.dated_orders, self.raw.customers, self.start, self.end)

    def of_known_customers(self, per_customer: DataFrame) -> DataFrame:
        return per_customer.join(self.raw.customers.select("customer_id"), "customer_id", "left_semi")

    @cached_property
    def touches(self) -> DataFrame:
        return self.of_known_customers(marts.first_touch(self.dated_orders))

    @cached_property
    def campaign_mart(self) -> DataFrame:
        return marts.marketing_attribution(
            self.raw.campaigns, self.dated_orders,
            self.customer_mart.select("customer_id", "lifetime_value"), self.as_of)

    @cached_property
    def fact_items(self) -> DataFrame:
        return star.fact_order_items(self.raw.items, self.raw.orders, self.raw.products,
                                     self.raw.customers)
