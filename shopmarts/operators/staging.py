"""Staging: rename, deduplicate and enrich the raw extracts.

Replayed extracts repeat whole rows, and rows sharing a key are identical.
Nearly all rows are different, so they are not compared where they are read:
that would hold each file's rows in memory and drop next to none.  They are
shuffled by ``order_id`` and sorted, which puts copies side by side and serves
the joins and sums per order that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import div_half_up, money


def _without_copies(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """One row for each combination of ``keys``, shuffled by the first of them and sorted by all."""
    copies = Window.partitionBy(*keys).orderBy(keys[0])
    shuffled = df.repartition(parts, keys[0]) if parts else df.repartition(keys[0])
    return (shuffled.withColumn("_copy", F.row_number().over(copies))
            .filter(F.col("_copy") == 1).drop("_copy"))


def distinct_orders(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per ``order_id`` (repeated header rows collapse).

    Spark joins small shuffle partitions to larger ones.  ``parts`` keeps that
    many apart, for a next step that needs much memory for each order.
    """
    return _without_copies(orders, ["order_id"], parts)


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per ``order_item_id`` (repeated line rows collapse).

    Whole rows are compared, so select the columns that are needed,
    ``order_item_id`` among them, first.  With ``order_id`` among them, all lines
    of an order come together.
    """
    first = [c for c in ("order_id", "product_id", "order_item_id") if c in items.columns]
    return _without_copies(items, [*first, *[c for c in items.columns if c not in first]])


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id``: the sum of its distinct lines' totals and quantities.

    Distinct lines lie together by order, so the sums need no further shuffle.
    """
    return line_totals(distinct_items(items.select("order_item_id", "order_id", "line_total", "quantity")))


def line_totals(lines: DataFrame) -> DataFrame:
    """:func:`order_line_totals` of lines that are distinct already."""
    return (lines.groupBy("order_id")
            .agg(money(F.sum("line_total")).alias("line_items_total"),
                 F.sum("quantity").cast("bigint").alias("line_units")))


def staged_orders(orders: DataFrame, items: DataFrame, where=None) -> DataFrame:
    """Distinct order headers valued at their staged total, with their units.

    ``order_total`` becomes the sum of the order's distinct line totals; the
    header amount survives only for an order without lines.  ``total_units``
    is the lines' quantity sum, 0 without lines.  Lines of unknown orders
    drop out in the left join.  The headers keep whatever columns ``orders``
    has (it needs ``order_id`` and ``order_total``).

    ``where`` filters the headers before deduplication.  Copies of a header
    are identical, so this equals filtering afterwards, but only a filter
    below the deduplicating aggregate reaches the Parquet scan.
    """
    if where is not None:
        orders = orders.filter(where)
    return value_orders(orders, order_line_totals(items))


def value_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`staged_orders` from ``lines``, the totals per order (:func:`line_totals`)."""
    cols = orders.columns
    staged = money(F.coalesce(F.col("line_items_total"), F.col("order_total")))
    return (distinct_orders(orders)
            .join(lines, "order_id", "left")
            .select(*[staged.alias(c) if c == "order_total" else F.col(c) for c in cols],
                    F.coalesce(F.col("line_units"), F.lit(0)).cast("bigint").alias("total_units")))


def stage_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Staged order headers under warehouse column names."""
    return staged_orders(orders, items).select(
        "order_id", "customer_id", "order_date", "order_status", "order_total",
        "campaign_id", "created_at", F.col("updated_at").alias("source_updated_at"))


def stage_customers(customers: DataFrame) -> DataFrame:
    """Raw customers under warehouse column names; values are not touched."""
    return customers.select(
        "customer_id", "email", F.col("name").alias("customer_name"), "signup_date",
        F.col("segment").alias("customer_segment"), "state", "country",
        F.col("updated_at").alias("source_updated_at"))


def list_margin_pct(list_price: str = "list_price", unit_cost: str = "unit_cost"):
    """100 x (list - cost) / list to 2 places; 0, not NULL, when list <= 0."""
    lp, uc = F.col(list_price), F.col(unit_cost)
    return F.coalesce(div_half_up((lp - uc) * 100, lp, 2), F.lit(0)).cast("decimal(18,2)")


def stage_products(products: DataFrame) -> DataFrame:
    """Raw products with their list-price margin."""
    return products.select(
        "product_id", "product_name", "sku", "category", "subcategory", "unit_cost",
        "list_price", "is_active", list_margin_pct().alias("profit_margin_pct"),
        F.col("updated_at").alias("source_updated_at"))


def line_profit(line_total: str = "line_total", quantity: str = "quantity",
                unit_cost: str = "unit_cost"):
    """line_total - quantity x unit_cost as ``decimal(18,2)``."""
    return money(F.col(line_total) - F.col(quantity) * F.col(unit_cost))


def stage_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with profit at the product's current unit cost.

    ``discount`` is an amount and stays NULL when missing; ``line_total`` is
    kept as delivered.  An unknown product leaves ``line_profit`` NULL.
    """
    costs = products.select("product_id", "unit_cost")
    return (distinct_items(items)
            .join(costs, "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "discount", "line_total", line_profit().alias("line_profit")))
