"""Campaign credit under several attribution rules at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import money
from shopmarts.sources.sinks import stored_step


def multi_touch_attribution(fact_orders: DataFrame) -> DataFrame:
    """Revenue per campaign if the first, the last or all touches before an order earn it.

    A touch is an order with a campaign; it counts for its own order and all
    later ones of the customer.  Orders of one day see each other's touches, and
    the lowest campaign id stands for a day.  The row without a campaign holds
    the orders that no touch precedes.

    Orders are first added up per customer and day, so a customer has at most
    one row per calendar day in the windows below, however many orders they
    placed.  A touch earns its share of every later order; these shares are
    summed backwards over the days instead of pairing orders with touches.
    """
    days = fact_orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), money(F.sum("order_total")).alias("value"),
        F.count("campaign_id").alias("touches"), F.min("campaign_id").alias("campaign_id"))
    order = Window.partitionBy("customer_id").orderBy("order_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = (days.withColumn("touches", F.sum("touches").over(so_far))
            .withColumn("share", F.when(F.col("touches") > 0, F.col("value").cast("double") / F.col("touches")))
            .select("customer_id", "order_date", "orders", "value", "touches",
                    F.first("campaign_id", ignorenulls=True).over(so_far).alias("first_campaign"),
                    F.last("campaign_id", ignorenulls=True).over(so_far).alias("last_campaign"),
                    F.sum("orders").over(from_now).alias("later_orders"),
                    F.sum("share").over(from_now).alias("later_shares")))
    days = stored_step(days, "touch_days")

    nothing, no_share, untouched = money(F.lit(0)), F.lit(0.0), F.col("touches") == 0

    def credit(campaign: str, first, last, orders=F.lit(0), shared=no_share):
        return F.struct(F.col(campaign).alias("campaign_id"), orders.cast("bigint").alias("orders"),
                        first.alias("first"), last.alias("last"), shared.alias("shared"))

    single = days.select(F.inline(F.array(
        credit("first_campaign", F.col("value"), nothing, F.when(untouched, F.col("orders")).otherwise(0),
               F.when(untouched, F.col("value").cast("double")).otherwise(no_share)),
        credit("last_campaign", nothing, F.col("value")))))
    touches = (fact_orders.where("campaign_id is not null").groupBy("customer_id", "order_date", "campaign_id")
               .agg(F.count(F.lit(1)).alias("times")))
    # A campaign's earliest touch of a customer precedes the most orders.
    shared = (touches.join(days.select("customer_id", "order_date", "later_orders", "later_shares"),
                           ["customer_id", "order_date"])
              .groupBy("customer_id", "campaign_id")
              .agg(F.max("later_orders").alias("orders"), F.sum(F.col("times") * F.col("later_shares")).alias("shared"))
              .select("campaign_id", "orders", nothing.alias("first"), nothing.alias("last"), "shared"))
    return single.unionByName(shared).groupBy("campaign_id").agg(
        F.sum("orders").alias("orders"), money(F.sum("first")).alias("first_touch_revenue"),
        money(F.sum("last")).alias("last_touch_revenue"), F.sum("shared").alias("shared_revenue"))
