"""RFM scoring: fixed bands, derived segments and approximate quintiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import div_half_up

RFM_METRICS = ("recency", "frequency", "monetary")


def score_against_bands(df: DataFrame, value: Column, metric: str, bands: DataFrame,
                        out: str) -> DataFrame:
    """Add ``out``: the score of the ``metric`` band with ``min <= value <= max``.

    A value in no band (a gap between whole-number edges, a negative value)
    or a NULL value scores 1.  Rows repeating a (metric, score) pair are
    copies, so a metric has one row per score.  The lookup is written by hand
    and has a few rows whatever the data: the range join broadcasts them and
    tests each row against those bands, never shuffling the customers.  Bands must not overlap
    within a metric.
    """
    lo, hi = f"_{out}_lo", f"_{out}_hi"
    b = (bands.filter(F.col("metric") == F.lit(metric))
         .dropDuplicates(["score"])
         .select(F.col("min_value").alias(lo), F.col("max_value").alias(hi),
                 F.col("score").alias(f"_{out}")))
    tagged = df.withColumn(f"_{out}_v", value)
    joined = tagged.join(F.broadcast(b), (F.col(f"_{out}_v") >= F.col(lo))
                         & (F.col(f"_{out}_v") <= F.col(hi)), "left")
    return (joined.withColumn(out, F.coalesce(F.col(f"_{out}"), F.lit(1)).cast("int"))
            .drop(lo, hi, f"_{out}", f"_{out}_v"))


def add_rfm_scores(df: DataFrame, bands: DataFrame, recency: str, frequency: str,
                   monetary: str) -> DataFrame:
    """Add the three band scores and ``rfm_score`` (their mean to 1 place)."""
    scored = score_against_bands(df, F.col(recency), "recency", bands, "recency_score")
    scored = score_against_bands(scored, F.col(frequency), "frequency", bands, "frequency_score")
    scored = score_against_bands(scored, F.col(monetary), "monetary", bands, "monetary_score")
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    return scored.withColumn("rfm_score", div_half_up(total, F.lit(3), 1).cast("decimal(3,1)"))


def rfm_scores(customers: DataFrame, totals: DataFrame, bands: DataFrame) -> DataFrame:
    """Every customer's recency, frequency and monetary values and their scores.

    ``totals`` is :func:`shopmarts.operators.aggregates.customer_order_totals`.
    Customers without counted orders have no recency, frequency 0 and
    monetary 0.
    """
    base = (customers.select("customer_id")
            .join(totals.select("customer_id", "days_since_last_order", "total_orders",
                                "total_order_value"), "customer_id", "left")
            .select("customer_id",
                    F.col("days_since_last_order").alias("recency_days"),
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("frequency"),
                    F.coalesce(F.col("total_order_value"), F.lit(0)).cast("decimal(18,2)")
                    .alias("monetary")))
    return add_rfm_scores(base, bands, "recency_days", "frequency", "monetary")


def rfm_segment(score: Column, total_orders: Column, days_idle: Column,
                idle_days: int = 90) -> Column:
    """Behavioural segment, first matching rule wins.

    vip: score >= 4.5; active: >= 3.5; at-risk: >= 2.5 and idle over
    ``idle_days``; new: exactly one order; dormant: score < 2.5; else other.
    A NULL idle time never counts as idle.
    """
    return (F.when(score >= 4.5, "vip")
            .when(score >= 3.5, "active")
            .when((score >= 2.5) & F.coalesce(days_idle > idle_days, F.lit(False)), "at-risk")
            .when(total_orders == 1, "new")
            .when(score < 2.5, "dormant")
            .otherwise("other"))


def rfm_segments(mart: DataFrame) -> DataFrame:
    """Derived segment for every customer of the customer mart."""
    return mart.select("customer_id", "rfm_score", "total_orders", "days_since_last_order",
                       rfm_segment(F.col("rfm_score"), F.col("total_orders"),
                                   F.col("days_since_last_order")).alias("rfm_segment"))


def quantile_scores(population: DataFrame, value: str, out: str, higher_is_better: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """Add ``out``: the value's quintile score 1..5 from approximate percentiles.

    The exact score is ``1 + min(4, floor(5p))`` with ``p`` the share of the
    population holding a strictly smaller value (strictly larger when lower
    values are better).  ``p >= j/5`` holds exactly when the value exceeds
    the ``j/5`` percentile, so the four cut points come from one mergeable
    ``percentile_approx`` aggregate (rank error ``1/accuracy``) that Spark
    evaluates once as a scalar subquery; no global sort or window is needed.
    """
    v = F.col(value) if higher_is_better else -F.col(value)
    cuts = population.agg(
        F.percentile_approx(v, [0.2, 0.4, 0.6, 0.8], accuracy).alias("cuts")).scalar()
    above = [F.when(v > cuts.getItem(i), 1).otherwise(0) for i in range(4)]
    return population.withColumn(out, (F.lit(1) + above[0] + above[1] + above[2] + above[3])
                                 .cast("int"))
