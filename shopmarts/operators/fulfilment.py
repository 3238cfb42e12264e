"""Order handling: time spent per status, shipping and delivery times, returned goods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import div_half_up, money
from shopmarts.operators.staging import distinct_items, distinct_orders


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds between two timestamps without time zone, exact to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def mean_hours(seconds: Column) -> Column:
    return F.sum(seconds).cast("double") / F.count(seconds) / 3600


def status_durations(history: DataFrame) -> DataFrame:
    """Finished and open stays per order status, with their mean and longest length in hours.

    Consecutive rows of an order with one status form a single stay, which ends
    when the order enters another status.  An order's last stay is still open.
    An order has few status changes, so the window over one order stays small.
    """
    changes = history.dropDuplicates(["order_id", "changed_at"])
    order = Window.partitionBy("order_id").orderBy("changed_at")
    entered = (changes.withColumn("first", F.row_number().over(order) == 1)
               .withColumn("before", F.lag("order_status").over(order))
               .where(F.col("first") | ~F.col("order_status").eqNullSafe(F.col("before"))))
    stays = entered.select("order_status", seconds_between(
        F.col("changed_at"), F.lead("changed_at").over(order)).alias("seconds"))
    return stays.groupBy("order_status").agg(
        F.count("seconds").alias("finished_stays"),
        (F.count(F.lit(1)) - F.count("seconds")).alias("open_stays"),
        F.when(F.count("seconds") > 0, mean_hours(F.col("seconds"))).alias("average_hours"),
        (F.max("seconds").cast("double") / 3600).alias("longest_hours"))


def cycle_times(orders: DataFrame, history: DataFrame, items: DataFrame,
                products: DataFrame) -> DataFrame:
    """Mean hours from order to shipment and from shipment to delivery per product category.

    The first shipped and first delivered change of an order count.  A time
    that lacks an end or would be negative is left out.  An order counts once
    for each category it has a line of.
    """
    def earliest(status: str) -> Column:
        return F.min(F.when(F.col("order_status") == status, F.col("changed_at"))).alias(status)

    reached = (history.where(F.col("order_status").isin("shipped", "delivered"))
               .groupBy("order_id").agg(earliest("shipped"), earliest("delivered")))

    def time(start: str, end: str) -> Column:
        return F.when(F.col(end) >= F.col(start), seconds_between(F.col(start), F.col(end)))

    timed = (distinct_orders(orders.select("order_id", "created_at")).join(reached, "order_id")
             .select("order_id", time("created_at", "shipped").alias("to_ship"),
                     time("shipped", "delivered").alias("to_deliver"))
             .where("to_ship is not null or to_deliver is not null"))
    categories = (items.select("order_id", "product_id").distinct()
                  .join(products.select("product_id", "category"), "product_id")
                  .select("order_id", "category").distinct())
    return timed.join(categories, "order_id").groupBy("category").agg(
        F.count("to_ship").alias("orders_shipped"),
        F.when(F.count("to_ship") > 0, mean_hours(F.col("to_ship"))).alias("average_hours_to_ship"),
        F.count("to_deliver").alias("orders_delivered"),
        F.when(F.count("to_deliver") > 0, mean_hours(F.col("to_deliver")))
        .alias("average_hours_to_deliver"))


def product_returns(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units received and returned per product, with its return rate and its category's.

    Orders with status ``returned`` or ``delivered`` have reached the customer.
    """
    received = distinct_orders(orders.where(F.col("order_status").isin("returned", "delivered"))
                               .select("order_id", "order_status"))
    back = F.col("order_status") == "returned"
    sold = (distinct_items(items.select("order_item_id", "order_id", "product_id", "quantity", "line_total"))
            .join(received, "order_id").groupBy("product_id")
            .agg(F.sum("quantity").alias("units_received"),
                 F.sum(F.when(back, F.col("quantity"))).alias("units_returned"),
                 F.sum(F.when(back, F.col("line_total"))).alias("revenue_returned")))
    per_product = products.select("product_id", "category").join(sold, "product_id", "left").select(
        "product_id", "category", F.coalesce("units_received", F.lit(0)).alias("units_received"),
        F.coalesce("units_returned", F.lit(0)).alias("units_returned"),
        money(F.coalesce("revenue_returned", F.lit(0))).alias("revenue_returned"))

    def rate(returned: Column, of: Column) -> Column:
        return money(div_half_up(returned * 100, of, 2))

    rates = per_product.groupBy(F.col("category").alias("of_category")).agg(
        rate(F.sum("units_returned"), F.sum("units_received")).alias("category_return_rate_pct"))
    return (per_product.join(rates, F.col("category").eqNullSafe(F.col("of_category")))
            .select("product_id", "category", "units_received", "units_returned", "revenue_returned",
                    rate(F.col("units_returned"), F.col("units_received")).alias("return_rate_pct"),
                    "category_return_rate_pct"))
