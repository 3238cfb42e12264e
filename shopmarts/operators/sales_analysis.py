"""Sales over several dimensions, and what drives a year's change in revenue."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import counted_order, mean_half_up, money, month_start
from shopmarts.operators.aggregates import counted_lines
from shopmarts.operators.staging import distinct_items, distinct_orders
from shopmarts.sources.sinks import stored_step

DIMENSIONS = ["month_start_date", "category", "segment", "channel"]


def _levels(df: DataFrame, free: Sequence[str]) -> list[Callable[[Column], Column]]:
    """For each way to keep or drop the ``free`` dimensions: a cell's dimensions, the dropped ones NULL."""

    def level(dropped: set[str]) -> Callable[[Column], Column]:
        return lambda cell: F.struct(
            F.lit(",".join(d for d in DIMENSIONS if d not in dropped)).alias("grouped_by"),
            *[(F.lit(None).cast(df.schema[d].dataType) if d in dropped else cell[d]).alias(d) for d in DIMENSIONS])

    return [level({d for d, keep in zip(free, kept) if not keep}) for kept in product([True, False], repeat=len(free))]


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame,
               campaigns: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue of counted order lines for every subset of the dimensions.

    ``grouped_by`` names the subset; the other dimensions are NULL.  Only the
    buyers have to be counted anew for each subset.  An order has one month,
    segment and channel, so the rest adds up from the finest cells: per order
    and category, with one row of each order marked for totals over categories.
    A customer has one segment, so buyers add up over segments.
    """
    headers = distinct_orders(orders.filter(counted_order()).select(
        "order_id", "customer_id", month_start(F.col("order_date")).alias("month_start_date"), "campaign_id"))
    headers = (headers.join(customers.select("customer_id", "segment"), "customer_id", "left")
               .join(campaigns.select("campaign_id", "channel"), "campaign_id", "left").drop("campaign_id"))
    lines = distinct_items(items.select("order_item_id", "order_id", "product_id", "quantity", "line_total"))
    baskets = (lines.join(products.select("product_id", "category"), "product_id", "left")
               .groupBy("order_id", "category")
               .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
               .groupBy("order_id").agg(F.collect_list(F.struct("category", "units", "revenue")).alias("parts")))
    parts = (headers.join(baskets, "order_id").select(
        "customer_id", "month_start_date", "segment", "channel", F.posexplode("parts").alias("at", "part"))
        .select("customer_id", *[F.col("part.category") if d == "category" else F.col(d) for d in DIMENSIONS],
                (F.col("at") == 0).cast("bigint").alias("whole_orders"), "part.units", "part.revenue"))
    cells = stored_step(parts.groupBy("customer_id", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("whole_orders").alias("whole_orders"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")), "sales_cells")

    by_category = F.col("level.grouped_by").contains("category")
    finest = cells.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("orders", "whole_orders", "units", "revenue")])
    levels = F.array(*[level(F.struct(*DIMENSIONS)) for level in _levels(finest, DIMENSIONS)])
    sums = finest.select(F.explode(levels).alias("level"), "orders", "whole_orders", "units", "revenue").select(
        "level.*", F.when(by_category, F.col("orders")).otherwise(F.col("whole_orders")).alias("orders"),
        F.lit(0).cast("bigint").alias("customers"), "units", "revenue")
    # A customer's cells meet in one row, few however many orders they have, and only they are shuffled.
    own = cells.groupBy("customer_id").agg(F.collect_list(F.struct(*DIMENSIONS)).alias("cells"))
    seen = [F.array_distinct(F.transform("cells", level))
            for level in _levels(cells, [d for d in DIMENSIONS if d != "segment"])]
    buyers = (own.select(F.explode(F.array(*seen)).alias("seen")).select(F.explode("seen").alias("level"))
              .groupBy("level").agg(F.count(F.lit(1)).alias("customers")))
    without_segment = F.struct(
        F.array_join(F.array_remove(F.split("level.grouped_by", ","), "segment"), ",").alias("grouped_by"),
        *[(F.lit(None).cast("string") if d == "segment" else F.col(f"level.{d}")).alias(d) for d in DIMENSIONS])
    buyers = buyers.select(F.explode(F.array("level", without_segment)).alias("level"), "customers").select(
        "level.*", F.lit(0).cast("bigint").alias("orders"), "customers", F.lit(0).cast("bigint").alias("units"),
        F.lit(0).cast(finest.schema["revenue"].dataType).alias("revenue"))
    return sums.unionByName(buyers).groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), F.sum("units").alias("units"),
        money(F.sum("revenue")).alias("revenue"))


def revenue_change_drivers(orders: DataFrame, items: DataFrame, products: DataFrame,
                           years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Each category's change in yearly revenue, split into assortment, volume, mix and price.

    Products with units sold in both years are comparable; the change of all
    others is the assortment effect.  If a comparable product had kept its
    revenue per unit, its revenue would have changed with its units: these
    quantity effects are the volume effect (all units of the category growing
    alike) plus the mix effect.  What remains is price.
    """
    dated = distinct_orders(orders.filter(counted_order()).select("order_id", F.year("order_date").alias("year")))
    sold = (counted_lines(items.select("order_item_id", "order_id", "product_id", "quantity", "line_total"), orders)
            .join(dated, "order_id").groupBy("product_id", "year")
            .agg(F.sum("quantity").alias("units"), money(F.sum("line_total")).alias("revenue")))

    def seen_from(year: Column, now: bool) -> Column:
        zero, no_money = F.lit(0).cast("bigint"), money(F.lit(0))
        return F.struct(year.alias("year"), (F.col("units") if now else zero).alias("units"),
                        (F.col("revenue") if now else no_money).alias("revenue"),
                        (zero if now else F.col("units")).alias("units_before"),
                        (no_money if now else F.col("revenue")).alias("revenue_before"))

    both = (sold.select("product_id", F.inline(F.array(seen_from(F.col("year"), True),
                                                       seen_from(F.col("year") + 1, False))))
            .where(F.col("year").isin(*years)).groupBy("product_id", "year")
            .agg(*[F.sum(c).alias(c) for c in ("units", "units_before")],
                 *[money(F.sum(c)).alias(c) for c in ("revenue", "revenue_before")]))

    def quantity_effect(revenue: Column, before: Column, now: Column) -> Column:
        return mean_half_up(money(revenue) * (now - before).cast("decimal(18,0)"), before, 2)

    same = (F.col("units") > 0) & (F.col("units_before") > 0)
    per = both.join(products.select("product_id", "category"), "product_id").select(
        "year", "category", "revenue", "revenue_before", same.alias("same"),
        *[F.when(same, F.col(c)).alias(f"same_{c}") for c in ("units", "units_before", "revenue", "revenue_before")],
        F.when(same, quantity_effect(F.col("revenue_before"), F.col("units_before"), F.col("units"))).alias("quantity"))
    change = F.col("revenue") - F.col("revenue_before")
    totals = per.groupBy("year", "category").agg(
        money(F.sum("revenue")).alias("revenue"), money(F.sum("revenue_before")).alias("previous_revenue"),
        F.sum(F.when(~F.col("same"), change)).alias("assortment"), F.sum(F.when(F.col("same"), change)).alias("change"),
        F.sum("quantity").alias("quantity"), F.sum("same_units").alias("units"),
        F.sum("same_units_before").alias("units_before"), F.sum("same_revenue_before").alias("revenue_before"))
    totals = totals.withColumn("volume", quantity_effect(F.col("revenue_before"), F.col("units_before"), F.col("units")))

    def effect(value: Column, name: str) -> Column:
        return money(F.coalesce(value, F.lit(0))).alias(name)

    return totals.select(
        "year", "category", "revenue", "previous_revenue", effect(F.col("assortment"), "assortment_effect"),
        effect(F.col("volume"), "volume_effect"), effect(F.col("quantity") - F.col("volume"), "mix_effect"),
        effect(F.col("change") - F.col("quantity"), "price_effect"))
