"""Column expressions shared by the operators."""

from shopmarts.functions.expressions import (
    counted_order,
    day_name,
    div_half_up,
    growth_pct,
    iso_day_of_week,
    mean_half_up,
    money,
    month_name,
    month_start,
    surrogate_key,
    week_start,
)

__all__ = [
    "counted_order",
    "day_name",
    "div_half_up",
    "growth_pct",
    "iso_day_of_week",
    "mean_half_up",
    "money",
    "month_name",
    "month_start",
    "surrogate_key",
    "week_start",
]
