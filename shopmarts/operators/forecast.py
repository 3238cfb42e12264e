"""Daily revenue forecast beyond the calendar for demand planning.

A seasonal-trend model small enough to read, fitted to the whole daily series:
each ISO weekday gets a multiplicative index (its mean revenue over the
overall mean), so does each month of the year after a first trend is taken
out, and the de-seasonalised revenue gets a least-squares linear trend.  Each
future day is trend x weekday index x month index.
The fit uses a handful of sums over the calendar-sized series, evaluated
as scalar subqueries; no row of the order tables reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import day_name, iso_day_of_week
from shopmarts.operators.star import date_spine


def _line(points: DataFrame) -> tuple[Column, Column]:
    """Slope and intercept of the least-squares line through ``t``, ``z``."""
    fit = points.agg(F.struct(F.regr_slope("z", "t").alias("slope"),
                              F.regr_intercept("z", "t").alias("intercept"))).scalar()
    return fit.getField("slope"), fit.getField("intercept")


def daily_revenue_forecast(daily: DataFrame, calendar_end: dt.date,
                           horizon_days: int = 90) -> DataFrame:
    """Forecast ``horizon_days`` days from ``calendar_end`` on from all days before it.

    Returns ``date_key``, ``day_of_week_name``, ``seasonal_index``,
    ``trend_revenue`` and ``forecast_revenue`` (never below 0).
    """
    hist = (daily.filter(F.col("date_key") < F.lit(calendar_end))
            .select("date_key", F.col("total_revenue").cast("double").alias("y"),
                    F.datediff(F.col("date_key"), F.lit(calendar_end)).cast("double").alias("t"),
                    iso_day_of_week(F.col("date_key")).alias("dow"),
                    F.month("date_key").alias("month")))
    overall = hist.agg(F.avg("y")).scalar()
    index = (hist.groupBy("dow").agg(F.avg("y").alias("_m"))
             .select("dow", F.when(overall > 0, F.col("_m") / overall).otherwise(F.lit(1.0))
                     .alias("seasonal_index")))
    deseason = (hist.join(F.broadcast(index), "dow")
                .select("t", "month", F.when(F.col("seasonal_index") > 0,
                                    F.col("y") / F.col("seasonal_index"))
                        .otherwise(F.col("y")).alias("z")))
    slope, intercept = _line(deseason)
    level = intercept + slope * F.col("t")
    months = (deseason.groupBy("month").agg(F.avg(F.when(level > 0, F.col("z") / level)).alias("_m"))
              .select("month", F.when(F.col("_m") > 0, F.col("_m")).otherwise(F.lit(1.0))
                      .alias("month_index")))
    slope, intercept = _line(deseason.join(F.broadcast(months), "month")
                             .select("t", (F.col("z") / F.col("month_index")).alias("z")))
    spark = daily.sparkSession
    future = date_spine(spark, calendar_end, calendar_end + dt.timedelta(days=horizon_days))
    t = F.datediff(F.col("date_key"), F.lit(calendar_end)).cast("double")
    trend = F.coalesce(intercept + slope * t, F.lit(0.0))
    out = (future.withColumn("dow", iso_day_of_week(F.col("date_key")))
           .join(F.broadcast(index), "dow", "left")
           .withColumn("month", F.month("date_key")).join(F.broadcast(months), "month", "left")
           .withColumn("seasonal_index", F.coalesce(F.col("seasonal_index"), F.lit(1.0))
                       * F.coalesce(F.col("month_index"), F.lit(1.0))))
    return out.select(
        "date_key", day_name(F.col("date_key")).alias("day_of_week_name"),
        F.round(F.col("seasonal_index"), 4).cast("decimal(18,4)").alias("seasonal_index"),
        F.round(trend, 2).cast("decimal(18,2)").alias("trend_revenue"),
        F.round(F.greatest(trend * F.col("seasonal_index"), F.lit(0.0)), 2)
        .cast("decimal(18,2)").alias("forecast_revenue"))
