"""Daily counted-order totals maintained continuously from a stream of order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmarts.functions import counted_order, mean_half_up, money
from shopmarts.operators.staging import order_line_totals
from shopmarts.streaming.partitions import start_with_state_partitions
from shopmarts.streaming.static import prepared

_BATCH = "batch_id"


def start_orders_daily_stream(orders: DataFrame, items: DataFrame, sink_path: str,
                              checkpoint: str, trigger: dict | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Maintain per-day totals of counted orders as headers arrive.

    ``orders`` is a streaming DataFrame of raw order headers; ``items`` is
    the static line table that values each order at its staged total; its
    per-order totals are prepared once, not re-aggregated per micro-batch.
    Replayed headers are dropped by a checkpointed ``dropDuplicates`` on
    ``order_id`` with no watermark, so a late or repeated order is never
    lost or double counted.  The per-day aggregate keeps the day's distinct
    customers in its state to count them exactly.  Each micro-batch emits
    only the days it changed (update mode) and writes them under its own
    batch folder, overwriting on a retry, so the sink is idempotent;
    :func:`read_daily_totals` reads the latest row of each day.
    """
    lines = prepared(order_line_totals(items), f"{checkpoint}_static/line_totals", "order_id")
    counted = orders.filter(counted_order()).dropDuplicates(["order_id"])
    staged = counted.join(lines, "order_id", "left").select(
        F.col("order_date").alias("date_key"), "customer_id",
        F.coalesce(F.col("line_items_total"), F.col("order_total")).alias("order_total"),
        F.coalesce(F.col("line_units"), F.lit(0)).alias("units"))
    per_day = staged.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("order_total")).alias("total_revenue"),
        F.sum("units").cast("bigint").alias("total_units"),
        F.collect_set("customer_id").alias("_customers"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A retried micro-batch replaces only its own folder from the failed attempt.
        (batch.select("date_key", "total_orders", "total_revenue", "total_units",
                      F.size("_customers").cast("bigint").alias("unique_customers"))
         .write.mode("overwrite").parquet(f"{sink_path}/{_BATCH}={batch_id}"))

    writer = (per_day.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_state_partitions(orders.sparkSession, writer.start, state_partitions)


def read_daily_totals(spark, sink_path: str) -> DataFrame:
    """Current per-day totals: the latest emitted row of each day."""
    updates = spark.read.parquet(sink_path)
    latest = Window.partitionBy("date_key").orderBy(F.col(_BATCH).desc())
    current = (updates.withColumn("_rn", F.row_number().over(latest))
               .filter(F.col("_rn") == 1))
    return current.select("date_key", "total_orders", "total_revenue", "total_units",
                          "unique_customers",
                          mean_half_up(F.col("total_revenue"), F.col("total_orders"))
                          .alias("average_order_value"))
