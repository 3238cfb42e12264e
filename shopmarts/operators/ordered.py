"""Ranks and neighbours within a key, however many rows the key has.

A window partitioned by a key puts all of that key's rows in one task.  Here the
rows are sorted into ranges of equal size instead, whatever keys they hold, and
numbered throughout: each range counts its rows, and a range starts after all
those before it.  Rank and neighbour of a row then follow from its number, by
joins that no key can overload.  The same steps serve every table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.sources.sinks import stored_step


def with_position(df: DataFrame, order: Sequence[Column], name: str, step: str = "ordered") -> DataFrame:
    """Store ``df`` in the global ``order`` and number its rows from 0 without gaps.

    Rows are dealt out by ranges of the order (equal leading values may be
    split, so give it a unique last column) and counted within each range;
    only one count per range is gathered to find where each one starts.
    """
    laid = stored_step(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_mark", F.monotonically_increasing_id()), step) \
        .withColumn("_part", F.shiftright("_mark", 33))
    counts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (laid.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_mark").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_start", "_mark"))


def next_in_key(df: DataFrame, keys: Sequence[str], order_col: str, out: str) -> DataFrame:
    """Add ``out``: the next ``order_col`` value of the same key (NULL for the last row).

    Values must be distinct within a key.
    """
    placed = with_position(df, [F.col(c) for c in [*keys, order_col]], "_at")
    following = placed.select((F.col("_at") - 1).alias("_at"), F.col(order_col).alias(out),
                              *[F.col(k).alias(f"_next_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_next_{k}"))
    return (placed.join(following, "_at", "left").withColumn(out, F.when(same, F.col(out)))
            .drop("_at", *[f"_next_{k}" for k in keys]))


def dense_rank_desc(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: dense rank of ``value`` within ``keys``, highest first (ties share).

    Only the distinct pairs of key and value are sorted and numbered.  ``df``
    is read twice, so store it first if it is costly to compute.
    """
    pairs = with_position(df.select(*keys, value).distinct(),
                          [*[F.col(k) for k in keys], F.col(value).desc()], "_at")
    names = {c: f"_rank_{c}" for c in [*keys, value]}
    first = pairs.groupBy(*keys).agg(F.min("_at").alias("_first")).select(
        *[F.col(k).alias(f"_first_{k}") for k in keys], "_first")
    of_key = [F.col(k).eqNullSafe(F.col(f"_first_{k}")) for k in keys]
    ranks = pairs.join(first, of_key).select(
        *[F.col(c).alias(n) for c, n in names.items()],
        (F.col("_at") - F.col("_first") + 1).cast("int").alias(out))
    return df.join(ranks, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()], "left").drop(*names.values())
