"""A profile of raw tables that shows faulty deliveries before anything is built on them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Log2 of a sketch's size; the standard error of a distinct count is below 1 %.
SKETCH_BITS = 14


def _column_profile(name: str, is_text: bool) -> Column:
    """The figures of one column as a struct of mergeable aggregates."""
    c = F.col(name)
    sketched = c if is_text else c.cast("string")
    blank = F.count_if(~c.rlike(r"(?U)\S")) if is_text else F.lit(0)
    return F.struct(
        F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c.isNull()).alias("null_rows"), blank.cast("bigint").alias("blank_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketched, F.lit(SKETCH_BITS))), F.lit(0))
        .cast("bigint").alias("distinct_values"),
        F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value"))


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and range of every column, from one scan.

    Every stored row counts.  Distinct values are estimated by a sketch per
    column, which each task fills for its rows and Spark merges, so no value is
    shuffled.  A table without rows has a row per column, too.
    """
    figures = [_column_profile(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields]
    return df.agg(F.array(*figures).alias("p")).select(F.lit(table).alias("table_name"), F.inline("p"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of several tables."""
    return reduce(DataFrame.union, [table_profile(df, name) for name, df in tables.items()])
