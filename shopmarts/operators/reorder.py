"""How many units of each product to reorder, from expected demand and stock on hand.

Demand is forecast from the sales pace of the past year and of the latest 90 days.
How far to trust the latter, and how much to hold back, is chosen where the total
absolute error was lowest at earlier dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
YEAR_DAYS = 365
#: Trust in the latest pace and factor on the result, the plain yearly pace among them.
CHOICES = [(trust / 10, factor / 20) for trust in range(0, 11, 2) for factor in range(12, 27)]


def demand_at(lines: DataFrame, products: DataFrame, cuts: Sequence[dt.date],
              horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units of each product at each cut-off date: sold in the year and the ``horizon`` before, and after it.

    ``lines`` has the distinct lines of counted orders with ``product_id``,
    ``quantity``, ``order_date`` and ``created_at`` of the order.  The past counts
    only orders known at the cut-off.  Products without sales have zeros.
    """
    cut, date = F.col("cut"), F.col("order_date")
    known = (date < cut) & (F.col("created_at") < cut.cast("timestamp_ntz"))

    def units(which: Column) -> Column:
        return F.sum(F.when(which, F.col("quantity")).otherwise(0))

    each = F.explode(F.array(*[F.lit(c) for c in cuts])).alias("cut")
    sold = (lines.select("product_id", "quantity", "order_date", "created_at", each)
            .where((date >= F.date_sub(cut, YEAR_DAYS)) & (date < F.date_add(cut, horizon)))
            .groupBy("product_id", "cut").agg(units(known).alias("year_units"),
                                              units(known & (date >= F.date_sub(cut, horizon))).alias("recent_units"),
                                              units(date >= cut).alias("next_units")))
    zeros = {c: 0 for c in ("year_units", "recent_units", "next_units")}
    return products.select("product_id", each).join(sold, ["product_id", "cut"], "left").fillna(zeros)


def expected_units(trust: float, factor: float, horizon: int = HORIZON_DAYS) -> Column:
    """Forecast of :func:`demand_at`'s ``next_units``, at least 0."""
    pace = F.col("year_units") * (horizon / YEAR_DAYS) * (1 - trust) + F.col("recent_units") * trust
    return F.greatest(pace * factor, F.lit(0.0))


def total_error(trust: float, factor: float) -> Column:
    return F.sum(F.abs(expected_units(trust, factor) - F.col("next_units")))


def best_choice(past: DataFrame) -> tuple[float, float]:
    """The pair of ``CHOICES`` with the lowest total error on ``past``, all tried in one pass."""
    errors = past.agg(F.array(*[total_error(*c) for c in CHOICES]).alias("errors")).first().errors
    found = [(e, i) for i, e in enumerate(errors) if e is not None]
    return CHOICES[min(found)[1]] if found else (0.0, 1.0)


def reorder_plan(demand: DataFrame, stock: DataFrame, as_of: dt.date, choice: tuple[float, float]) -> DataFrame:
    """Expected units per product with a stock count before ``as_of``, and the units missing to cover them."""
    counts = (stock.where((F.col("count_date") < F.lit(as_of)) & F.col("units_on_hand").isNotNull())
              .groupBy("product_id").agg(F.max_by("units_on_hand", "count_date").alias("units_on_hand")))
    missing = F.ceil(F.col("expected_units") - F.col("units_on_hand"))
    return (demand.select("product_id", expected_units(*choice).alias("expected_units")).join(counts, "product_id")
            .select("product_id", "units_on_hand", "expected_units",
                    F.greatest(missing, F.lit(0)).cast("bigint").alias("reorder_units")))
