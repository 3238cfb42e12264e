"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.sinks import stored_step


def _stored(df: DataFrame) -> DataFrame:
    return stored_step(df, "graph")


def _on_smallest(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` with ``m``, the smallest ``b`` of each ``a``.

    The smallest ones are stored first: Spark splits the links of a node that
    has very many of them only if neither side is aggregated in the same stage.
    """
    return links.join(_stored(links.groupBy("a").agg(F.min("b").alias("m"))), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label`` (the component's smallest node) from links ``a``, ``b``.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest of them, until only stars are left; that takes a number
    of rounds that grows with the logarithm of the graph, not with the
    longest path.  A round that changes no link ends the search; rounds are
    compared by the number of links and the combined bits of their hashes,
    which don't depend on the order of rows.  Nodes without a link to another
    are not returned.
    """
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                                F.bit_xor(F.xxhash64("b", "a"))).first())
        if not state[0] or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _stored(_on_smallest(both).where("b > a")
                        .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = _on_smallest(large).select(F.explode(F.array(
            F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = _stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
