"""Balanced label propagation: shards of even size that keep linked documents together.

Documents that share a key (the same text, host, author ...) are linked.  They
start in shards drawn by hash.  In each round every key names the shard that
holds most of its documents, and the others ask to move there; as many are let
in as leave or as the quota has room for.  At the end documents still apart
join their key's shard.  What exceeds an even share, unlinked documents first,
fills the gaps in other shards, so a key is split only where its shard has more
linked documents than fit.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import hash_share, stored
from shopmarts.operators.ordered import with_position

ROUNDS = 4
#: How far a shard may exceed the mean while documents move; filling the gaps evens that out.
SLACK = 0.25
#: Keys with more documents than this share of a shard are placed first, the largest ones foremost.
KEY_SHARE = 0.25


def pick(values: list[float], index: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col(index) + 1)


def counts(df: DataFrame, column: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    return [found.get(k, 0) for k in range(shards)]


def majority(state: DataFrame, turn: int) -> DataFrame:
    """Each link's size and the shard ``to`` that holds most of it.

    Equal shards are drawn by hash: a pair's two nearly always tie, and a fixed
    choice would crowd some shards until they turn documents away.
    """
    draw = F.xxhash64("link", "shard", F.lit(turn)).alias("draw")
    return (state.groupBy("link", "shard").agg(F.count("*").alias("n"))
            .groupBy("link").agg(F.max(F.struct("n", draw, "shard")).alias("m"), F.sum("n").alias("size"))
            .select("link", F.col("m.shard").alias("to"), "size"))


def place_large(links: DataFrame, total: int, shards: int) -> list[tuple[int, int, int]]:
    """``key``, ``part`` and shard of the largest keys, each in the emptiest shard.

    Only a key that exceeds a whole shard has several parts.  There are at most
    ``shards / KEY_SHARE`` such keys, whatever the number of documents.
    """
    even, held, placed = total / shards, [0.0] * shards, []
    for key, n in sorted(links.where(F.col("n") > KEY_SHARE * even).select("key", "n").collect(),
                         key=lambda r: (-r.n, r.key)):
        parts = ceil(n / even)
        for part in range(parts):
            shard = held.index(min(held))
            held[shard] += n / parts
            placed.append((key, part, shard))
    return placed


def propagate(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``row``, ``doc_id``, ``link``, its ``size`` and ``shard`` for documents with ``doc_id`` and ``key``."""
    total = docs.count()
    start = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int")
    links = docs.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    links = stored(links, "shard-links")
    large = docs.sparkSession.createDataFrame(
        place_large(links, total, shards), f"key {docs.schema['key'].dataType.simpleString()}, part long, large int")
    parts = F.ceil(F.col("n") / max(1.0, total / shards))
    split = F.when(parts > 1, F.pmod(F.xxhash64("doc_id"), parts)).otherwise(0).cast("long")
    linked = docs.join(links, "key", "left").withColumn("part", split).join(F.broadcast(large), ["key", "part"], "left")
    state = stored(linked.select(
        "row", "doc_id", F.when(F.col("n").isNotNull(), F.xxhash64("key", "part"))
        .otherwise(F.xxhash64("doc_id")).alias("link"),
        F.coalesce("large", start).alias("shard")), "shards")
    room = (1 + SLACK) * total / shards
    for turn in range(rounds):
        asked = stored(state.join(majority(state, turn), "link", "left").select(
            "row", "doc_id", "link", "shard", F.coalesce("to", "shard").alias("to")), "shard-moves")
        moving = asked.where("to != shard")
        wanted, leaving = counts(moving, "to", shards), counts(moving, "shard", shards)
        if not sum(wanted):
            break
        held = counts(asked, "shard", shards)
        let_in = [min(1.0, max(0.0, room - h + out) / w) if w else 0.0 for h, w, out in zip(held, wanted, leaving)]
        goes = hash_share("link", F.lit(turn)) < pick(let_in, "to")
        state = asked.select("row", "doc_id", "link", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return state.join(majority(state, rounds), "link").select("row", "doc_id", "link", "size", F.col("to").alias("shard"))


def balanced_shards(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... in each shard); row counts differ by one at most.

    ``docs`` has ``doc_id`` and ``key``; documents with equal keys are linked,
    those with a null key are not.  Repeated rows are placed one by one.  All
    columns are carried through every round, so leave texts out and join them
    afterwards.  Columns already named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    state = propagate(docs.select("doc_id", "key", F.struct("*").alias("row")), shards, rounds)
    laid = with_position(state, [F.col("shard"), -F.col("size"), F.col("link"), F.xxhash64("doc_id"), F.col("doc_id")],
                         "position", "shard-order")
    held = counts(laid, "shard", shards)
    total = sum(held)
    even = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    starts, extra, gaps = ([0, *accumulate(sizes)] for sizes in (
        held, [max(h - e, 0) for h, e in zip(held, even)], [max(e - h, 0) for h, e in zip(held, even)]))
    slot = F.col("position") - pick(starts, "shard").cast("long")
    over = slot - pick(even, "shard").cast("long")
    gap = F.when(over >= 0, over + pick(extra, "shard").cast("long"))
    filled = F.size(F.filter(F.array(*[F.lit(end) for end in gaps[1:]]), lambda end: end <= F.col("gap")))
    placed = (laid.select("row", "shard", slot.alias("slot"), gap.alias("gap"))
              .withColumn("other", F.when(F.col("gap").isNotNull(), filled)))
    moved = F.col("gap") + pick([h - g for h, g in zip(held, gaps)], "other").cast("long")
    return placed.select("row.*", F.coalesce("other", "shard").cast("int").alias("shard"),
                         F.coalesce(moved, "slot").alias("slot"))
