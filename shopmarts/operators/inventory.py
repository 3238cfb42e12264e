"""Stock turnover and revenue restatement: measures that combine two time axes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import counted_order, div_half_up, mean_half_up, money, month_start
from shopmarts.operators.aggregates import counted_lines
from shopmarts.operators.ordered import dense_rank_desc
from shopmarts.operators.staging import distinct_items, distinct_orders
from shopmarts.sources.sinks import stored_step


def inventory_turnover(stock: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """How often each product's stock turned over per calendar year, and the slowest of each category.

    Stock is a level: it is averaged over the counts of a year (NULL counts left
    out) and added up over products.  Sales are the units of counted orders dated
    in the year.  ``turnover`` needs a positive average stock; the category's
    figure weighs units and stock by unit cost.  ``slow_rank`` is 1 for the
    lowest turnover of the year and category.
    """
    levels = (stock.filter("units_on_hand is not null").dropDuplicates(["product_id", "count_date"])
              .groupBy("product_id", F.year("count_date").alias("year"))
              .agg(F.sum("units_on_hand").alias("units"), F.count(F.lit(1)).alias("counts")))
    years = distinct_orders(orders.filter(counted_order()).select("order_id", F.year("order_date").alias("year")))
    sold = (counted_lines(items.select("order_item_id", "order_id", "product_id", "quantity"), orders)
            .join(years, "order_id").groupBy("product_id", "year").agg(F.sum("quantity").alias("sold")))
    units_sold = F.coalesce("sold", F.lit(0)).cast("bigint")
    per = (levels.join(products.select("product_id", "category", "unit_cost"), "product_id")
           .join(sold, ["product_id", "year"], "left").select(
               "product_id", "year", "category", "unit_cost", units_sold.alias("units_sold"), "units", "counts",
               mean_half_up(F.col("units"), F.col("counts")).alias("average_stock"),
               F.when(F.col("units") > 0, div_half_up(units_sold * F.col("counts"), F.col("units"), 4))
               .cast("decimal(18,4)").alias("turnover")))
    per = stored_step(per, "inventory")
    cost = F.col("unit_cost").cast("double")
    stock_value = F.sum(F.col("units") / F.col("counts") * cost)
    of_category = per.groupBy("year", "category").agg(
        F.when(stock_value > 0, F.sum(F.col("units_sold") * cost) / stock_value).alias("category_turnover"))
    ranked = dense_rank_desc(per.filter("turnover is not null").select(
        "product_id", "year", "category", (-F.col("turnover")).alias("slowness")),
        ["year", "category"], "slowness", "slow_rank")
    return (per.join(of_category.withColumnRenamed("category", "_c"),
                     (per["year"] == of_category["year"]) & F.col("category").eqNullSafe(F.col("_c")))
            .drop(of_category["year"], "_c")
            .join(ranked.select("product_id", "year", "slow_rank"), ["product_id", "year"], "left")
            .select("product_id", "year", "category", "units_sold", "average_stock", "turnover",
                    "category_turnover", "slow_rank"))


def monthly_revenue_restatement(orders: DataFrame, items: DataFrame, loads: DataFrame) -> DataFrame:
    """Each month's revenue as known when the month closed, and what arrived later.

    A month of order dates closes at midnight after the first day of the next
    month.  A line was known then if both its order and the line itself had
    arrived; one without a load time counts as late.
    """
    headers = distinct_orders(orders.filter(counted_order()).select("order_id", "order_date", "created_at"))
    lines = distinct_items(items.select("order_item_id", "order_id", "line_total"))
    closes = F.date_add(F.last_day("order_date"), 2).cast("timestamp_ntz")
    known = F.coalesce((F.col("created_at") < closes) & (F.col("loaded_at") < closes), F.lit(False))
    dated = (lines.join(headers, "order_id").join(loads, "order_item_id", "left")
             .select("order_id", "line_total", month_start(F.col("order_date")).alias("month_start_date"),
                     known.alias("known")))
    value = F.coalesce("line_total", F.lit(0))
    per_order = dated.groupBy("month_start_date", "order_id").agg(
        F.sum(F.when(F.col("known"), value).otherwise(0)).alias("at_close"),
        F.sum(F.when(~F.col("known"), value).otherwise(0)).alias("late"),
        F.count_if(~F.col("known")).alias("late_lines"))
    months = per_order.groupBy("month_start_date").agg(
        money(F.sum("at_close")).alias("revenue_at_close"), F.count_if(F.col("late_lines") > 0).alias("late_orders"),
        F.sum("late_lines").cast("bigint").alias("late_lines"), money(F.sum("late")).alias("late_revenue"))
    return months.select(
        "*", money(F.col("revenue_at_close") + F.col("late_revenue")).alias("restated_revenue"),
        div_half_up(F.col("late_revenue") * 100, F.col("revenue_at_close"), 2).cast("decimal(18,2)")
        .alias("restatement_pct"))
