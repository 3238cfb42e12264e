"""Aggregations over counted orders: per customer, per product and per day.

All three are plain ``groupBy`` aggregations, which Spark splits into a
map-side partial and a final aggregate, so hot keys (the guest account, the
gift-wrap product, a peak day) are combined before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import counted_order, div_half_up, mean_half_up, money
from shopmarts.operators.staging import distinct_items


def customer_order_totals(counted: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with a counted order: dates, recency, count, total and mean value.

    ``counted`` is the counted orders, one row each, valued at their staged
    total (:func:`shopmarts.operators.staging.staged_orders` of headers
    filtered by :func:`shopmarts.functions.counted_order`).  Customers need
    not be known to the customer master.
    """
    return (counted
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("total_orders"),
                 money(F.sum("order_total")).alias("total_order_value"))
            .select("customer_id", "first_order_date", "last_order_date",
                    F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
                    "total_orders", "total_order_value",
                    mean_half_up(F.col("total_order_value"), F.col("total_orders"))
                    .alias("average_order_value")))


def counted_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order lines whose order is counted.

    A semi-join never multiplies rows, so repeated headers need no
    deduplication here.
    """
    counted = orders.filter(counted_order()).select("order_id")
    return distinct_items(items).join(counted, "order_id", "left_semi")


def product_sales_totals(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product on counted lines: units, orders, revenue, profit and weighted price.

    Profit is ``revenue - units x unit_cost``: the cost is constant per
    product, so lines are aggregated first and only one row per product
    meets the catalogue, which keeps a hot product out of any join.
    """
    items = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
    return line_sales_totals(distinct_items(items), orders.filter(counted_order()), products)


def line_sales_totals(lines: DataFrame, counted: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`product_sales_totals` of distinct order lines, given the counted orders.

    An order counts for a product at its first line with it.  Lines are sorted
    by order for that, so a task holds one total for each product, not one for
    each product of each order.  A semi-join never multiplies rows, so repeated
    headers need no deduplication here.
    """
    in_order = Window.partitionBy("order_id", "product_id").orderBy("order_item_id")
    per_product = (lines
                   .select("order_id", "product_id", "quantity", "unit_price", "line_total",
                           (F.row_number().over(in_order) == 1).alias("_first"))
                   .join(counted.select("order_id"), "order_id", "left_semi")
                   .groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"),
                        F.count_if("_first").alias("total_orders"),
                        money(F.sum("line_total")).alias("total_revenue"),
                        F.sum(F.col("quantity") * F.col("unit_price")).alias("_qty_price")))
    costs = products.select("product_id", "unit_cost")
    return (per_product.join(costs, "product_id", "left")
            .select("product_id", "total_units_sold", "total_orders", "total_revenue",
                    money(F.col("total_revenue") - F.col("total_units_sold") * F.col("unit_cost"))
                    .alias("total_profit"),
                    div_half_up(F.col("_qty_price"), F.col("total_units_sold"), 6)
                    .cast("decimal(18,6)").alias("average_unit_price")))


def stored_sales_totals(lines: DataFrame, counted: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`line_sales_totals` of stored lines, which don't lie together by order.

    One shuffle by order serves both the search for first lines and the join
    with orders; left alone, Spark would shuffle the lines for each of them.
    """
    lines = lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
    return line_sales_totals(lines.repartition("order_id"), counted, products)


def daily_order_totals(counted: DataFrame) -> DataFrame:
    """Per order date with a counted order: orders, revenue, units, customers, mean.

    ``counted`` holds the counted orders, one row each with their staged
    total and units, so headers are never multiplied by their lines.
    """
    return (counted
            .groupBy(F.col("order_date").alias("date_key"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 money(F.sum("order_total")).alias("total_revenue"),
                 F.sum("total_units").cast("bigint").alias("total_units"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .withColumn("average_order_value",
                        mean_half_up(F.col("total_revenue"), F.col("total_orders"))))
