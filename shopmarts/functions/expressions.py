"""Column expressions: status rules, keys, exact decimal ratios and calendar labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmarts.settings import EXCLUDED_STATUSES

MONEY = "decimal(18,2)"
MEAN = "decimal(18,6)"

# Operands are widened to this type before a division.  Spark then divides
# at 16 decimal places (rounding half up) and the final `round` applies the
# requested scale, so the result equals exact half-away-from-zero rounding
# for every value a money or count column can hold.
_DIV_OPERAND = "decimal(22,6)"


def counted_order(status: Column | str = "order_status",
                  excluded: Iterable[str] = EXCLUDED_STATUSES) -> Column:
    """True for an order that counts towards revenue.

    The status must be present and must not equal an excluded status exactly;
    case and blanks matter, so ``'Cancelled'`` still counts.
    """
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & ~status.isin(*excluded)


NULL_KEY_TEXT = "_null_"


def surrogate_key(*cols: Column | str, null_text: str = NULL_KEY_TEXT) -> Column:
    """Lowercase hexadecimal MD5 of the key columns' text joined by ``-``.

    A NULL part is written as ``null_text`` so that it still occupies its
    position (``concat_ws`` alone would skip it).  For one non-NULL column
    this is the MD5 of the value's text, e.g. of an id's decimal digits.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def money(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast(MONEY)


def div_half_up(num: Column, den: Column, places: int, when_positive: bool = True) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    NULL unless ``den > 0`` (or ``den != 0`` when ``when_positive`` is false),
    which also keeps ANSI mode from raising on a zero divisor.
    """
    q = F.round(num.cast(_DIV_OPERAND) / den.cast(_DIV_OPERAND), places)
    guard = den > 0 if when_positive else den != 0
    return F.when(guard, q)


def mean_half_up(total: Column, count: Column, places: int = 6) -> Column:
    """Mean from a sum and a count, rounded half away from zero; NULL for no rows.

    The whole part and the remainder are divided separately, so the sum may
    use all 38 digits of a decimal.
    """
    rest = total % count
    whole = F.round((total - rest) / count, 0).cast("decimal(32,0)")
    mean = whole + F.round(rest.cast(_DIV_OPERAND) / count.cast(_DIV_OPERAND), places)
    return F.when(count > 0, mean).cast(f"decimal(18,{places})")


def growth_pct(current: Column, prior: Column) -> Column:
    """100 x (current - prior) / prior to 2 places; NULL unless prior > 0."""
    return div_half_up((current - prior) * 100, prior, 2).cast(MONEY)


def iso_day_of_week(d: Column) -> Column:
    """ISO weekday number, Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def day_name(d: Column) -> Column:
    """Unpadded English weekday name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Unpadded English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def week_start(d: Column) -> Column:
    """Monday of the date's week."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
