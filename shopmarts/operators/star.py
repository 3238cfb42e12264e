"""Star schema: calendar, customer and product dimensions, order and line facts.

Surrogate keys are the MD5 of the natural key's text, so facts compute their
dimension keys from their own ids instead of joining the dimension for them.
A join remains only where it filters (unknown customers, products, orders).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions import (
    counted_order,
    day_name,
    iso_day_of_week,
    month_name,
    surrogate_key,
)
from shopmarts.operators.staging import distinct_items, distinct_orders, line_profit, list_margin_pct


def surrogate_keys(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Add ``name``: the MD5 surrogate key of ``cols`` (see :func:`surrogate_key`)."""
    return df.withColumn(name, surrogate_key(*cols))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row (``date_key``) per day of the half-open range ``[start, end)``.

    Its size is fixed by the two dates, never by the data, which makes it
    safe to broadcast.
    """
    days = (end - start).days
    return spark.range(0, max(days, 0), 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes per day; ISO weekday and week, unpadded English names."""
    d = F.col("date_key")
    dow = iso_day_of_week(d)
    return spine.select(
        d,
        dow.alias("day_of_week"),
        day_name(d).alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with ``customer_key`` and ``is_active`` (ever had a counted order)."""
    buyers = (orders.filter(counted_order())
              .groupBy("customer_id").agg(F.lit(True).alias("_buyer")))
    return (customers.join(buyers, "customer_id", "left")
            .select(surrogate_key("customer_id").alias("customer_key"), "customer_id",
                    F.col("name").alias("customer_name"), "email",
                    F.col("segment").alias("customer_segment"), "state", "country",
                    "signup_date",
                    F.coalesce(F.col("_buyer"), F.lit(False)).alias("is_active")))


def dim_products(products: DataFrame) -> DataFrame:
    """Every catalogue product with ``product_key`` and its list margin."""
    return products.select(
        surrogate_key("product_id").alias("product_key"), "product_id", "product_name", "sku",
        "category", "subcategory", "unit_cost", "list_price",
        list_margin_pct().alias("profit_margin_pct"), "is_active",
        F.col("updated_at").alias("source_updated_at"))


def known_customer_orders(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer is in the master.

    A left-semi join: adaptive execution splits the guest account's skewed
    partition, or broadcasts the customer keys when they are small enough.
    """
    return staged.join(customers.select("customer_id"), "customer_id", "left_semi")


def fact_orders(staged: DataFrame, customers: DataFrame,
                start: dt.date, end: dt.date) -> DataFrame:
    """Orders of any status with a known customer and a date in ``[start, end)``.

    The calendar is dense, so "date in the calendar" is a range predicate
    that Spark pushes into the Parquet scan of the order headers.
    """
    in_calendar = staged.filter((F.col("order_date") >= F.lit(start))
                                & (F.col("order_date") < F.lit(end)))
    return (known_customer_orders(in_calendar, customers)
            .select("order_id", surrogate_key("customer_id").alias("customer_key"),
                    F.col("order_date").alias("date_key"), "order_date", "order_status",
                    "order_total", "campaign_id", "created_at", "customer_id"))


FACT_ORDER_ITEM_COLUMNS = ["order_item_id", "order_id", "product_key", "customer_key",
                           "order_date", "quantity", "unit_price", "discount", "line_total",
                           "line_profit"]


def fact_line_rows(lines: DataFrame, orders: DataFrame, products: DataFrame,
                   customers: DataFrame | None) -> DataFrame:
    """Turn order lines into fact rows (inner joins drop unknown orders,
    products and customers).

    ``lines`` must already hold one row per ``order_item_id``.  The customer
    filter runs at order grain before the orders meet the (larger) lines.
    With ``customers`` None, ``orders`` is taken as already distinct orders
    of known customers.
    """
    known_orders = orders.select("order_id", "customer_id", "order_date")
    if customers is not None:
        known_orders = known_customer_orders(distinct_orders(known_orders), customers)
    costs = products.select("product_id", "unit_cost")
    return (lines.join(known_orders, "order_id", "inner")
            .join(costs, "product_id", "inner")
            .select("order_item_id", "order_id",
                    surrogate_key("product_id").alias("product_key"),
                    surrogate_key("customer_id").alias("customer_key"),
                    "order_date", "quantity", "unit_price", "discount", "line_total",
                    line_profit().alias("line_profit")))


def fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Every distinct line of any status whose order, product and customer are known."""
    return fact_line_rows(distinct_items(items), orders, products, customers)
