"""Near-duplicate texts: an exact Jaccard join over word n-grams, and its components.

All n-grams have one global order, that of their hashes.  The join uses it twice:

* *Candidates.*  Two sets that overlap enough share several n-grams among the
  first of each.  Only those first n-grams are shuffled; ones that a single
  text has are dropped, and the rarest of the rest name the candidates.
* *Sketches.*  Each set has a short bit string that tells for each of its
  places whether an odd number of n-grams fall there.  Two strings never
  differ in more places than their sets do in n-grams, so pairs whose strings
  differ too much are left out before any set is read; no link is lost.
* *Counts.*  The order is cut into fragments.  The overlap of a pair is
  counted in each fragment separately and summed, so no task holds two whole
  sets of long texts.

Equal sets count as one class.  A class is compared with a few pivots of each
n-gram it shares, first with one only, and pairs already connected are left
out, so a group of thousands of near copies costs about as many comparisons
as it has members and not their square.  More pivots follow until every possible link between
components has been tested; none is lost.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_rows, stored
from shopmarts.llm.words import SPACES, mixed, run_hashes, word_hashes
from shopmarts.operators.graph import connected_components

FRAGMENTS = 4
#: 64-bit numbers in a set's sketch.
SKETCH_WORDS = 8
#: N-grams of pivots that may be sent to every task (8 bytes each).
BROADCAST_LONGS = 4 << 20
#: Rounds that compare each set with a single other one, before several pivots of each n-gram follow.
STAR_ROUNDS = 3
FIRST_PIVOTS, MORE_PIVOTS = 8, 8


def shingle_sets(texts: list[str | None], words_each: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    words, cuts = word_hashes(texts, SPACES)
    sets = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        size = min(words_each, b - a)
        sets.append(np.unique(run_hashes(words[a:b], size) + np.uint64(size)) if size
                    else np.empty(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """64-bit name of a set, spread evenly."""
    total = np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int((mixed(total) ^ np.bitwise_xor.reduce(mixed(~shingles))).view(np.int64)[0])


def least_overlap(n, percent: int):
    """The fewest n-grams a set of ``n`` shares with any set it is linked with."""
    return (percent * n + 99) // 100


def extra(n):
    """How many more leading n-grams than necessary are looked at; as many must then agree."""
    return n // 10


def signatures(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``owner`` (name of the set) and its ``leading`` n-grams.

    Of equal sets met together only the first carries ``leading``.
    """

    def compute(texts):
        sizes, owners, leading, met = [], [], [], set()
        for s in shingle_sets(texts, words_each):
            n = len(s)
            owner = set_key(s) if n else None
            sizes.append(n)
            owners.append(owner)
            leading.append(s[:n - least_overlap(n, percent) + 1 + extra(n)].view(np.int64)
                           if n and owner not in met else None)
            met.add(owner)
        return sizes, owners, leading

    return map_rows(docs, ["text"], {"n_shingles": "long", "owner": "long", "leading": "array<long>"},
                    compute, ["doc_id"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of n-grams fall on it."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64),
                      minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def whole_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """Sets as ``owner``, ``sketch`` and one column of n-grams for each fragment of the order.

    Equal sets met together give one row; others may give several.
    """

    def compute(texts):
        cuts = [np.uint64(k * (2 ** 64 // FRAGMENTS)) for k in range(1, FRAGMENTS)]
        owners, sketches, parts, met = [], [], [], {None}
        for s in shingle_sets(texts, words_each):
            owner = set_key(s) if len(s) else None
            new = owner not in met
            met.add(owner)
            owners.append(owner if new else None)
            sketches.append(sketch(s) if new else None)
            parts.append(np.split(s.view(np.int64), np.searchsorted(s, cuts)) if new
                         else [None] * FRAGMENTS)
        return [owners, sketches, *[[p[k] for p in parts] for k in range(FRAGMENTS)]]

    fields = {"owner": "long", "sketch": "array<long>",
              **{f"f{k}": "array<long>" for k in range(FRAGMENTS)}}
    return map_rows(docs, ["text"], fields, compute, []).where("owner is not null")


def fragments_of(whole: DataFrame, owner: str, grams: str) -> DataFrame:
    """One row for each set and fragment."""
    return whole.select(F.col("owner").alias(owner), F.posexplode(
        F.array(*[f"f{k}" for k in range(FRAGMENTS)])).alias("fragment", grams))


def rare_shared(sets: DataFrame, percent: int) -> DataFrame:
    """``gram``, ``owner``, ``n``: linked sets have at least one gram in common here.

    A set's leading n-grams agree with those of any linked set in more than
    ``extra`` places, so its rarest ones but that many must hold one of them.
    """
    rows = sets.where("leading is not null").select(
        "owner", F.col("n_shingles").alias("n"), F.explode("leading").alias("gram"))
    often = (rows.groupBy("gram").agg(F.count("*").alias("df"), F.min("owner").alias("lo"),
                                      F.max("owner").alias("hi")).where("lo != hi").select("gram", "df"))
    own = (rows.join(often, "gram").groupBy("owner", "n")
           .agg(F.sort_array(F.collect_set(F.struct("df", "gram"))).alias("shared")))
    agree = F.expr(f"(({percent} * n + 99) div 100) div 10")
    return (own.withColumn("many", F.size("shared") - agree).where("many > 0")
            .select("owner", "n", F.explode(F.slice("shared", F.lit(1), F.col("many").cast("int"))).alias("s"))
            .select("s.gram", "owner", "n"))


def linked(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` (with sizes ``na``, ``nb``) whose summed overlap is large enough.

    Where the sets on the side ``a`` fit into ``BROADCAST_LONGS`` they are sent
    to all tasks; otherwise Spark joins both sides by shuffles.
    """
    pairs = stored(pairs, "ngram-pairs")
    few = whole.join(pairs.select(F.col("a").alias("owner")).distinct(), "owner", "left_semi")
    left = stored(fragments_of(few.dropDuplicates(["owner"]), "a", "ga"), "ngram-pivots")
    if (left.agg(F.sum(F.size("ga"))).first()[0] or 0) <= BROADCAST_LONGS:
        left = F.broadcast(left)
    partial = (pairs.join(fragments_of(whole, "b", "gb"), "b").join(left, ["a", "fragment"])
               .select("a", "b", "na", "nb", "fragment", F.size(F.array_intersect("ga", "gb")).alias("part")))
    counts = [F.max(F.when(F.col("fragment") == k, F.col("part"))) for k in range(FRAGMENTS)]
    both = partial.groupBy("a", "b", "na", "nb").agg(reduce(add, counts).alias("both"))
    return both.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))) \
        .select("a", "b")


def place(owner: str) -> Column:
    """An owner's name as a share of the range of names; names are spread evenly."""
    return F.col(owner) / F.lit(2.0 ** 64) + 0.5


def pairs_of(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``b``, ``a`` from sets ``x`` and pivots ``y`` whose sizes allow a link."""
    return (rows.where(F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
            .select(F.col("y.owner").alias("a"), F.col("x.owner").alias("b"),
                    F.col("y.n").alias("na"), F.col("x.n").alias("nb")).distinct())


def star_pairs(active: DataFrame, percent: int, salt: int) -> DataFrame:
    """One pair for each set at most, with the center of another component that it meets most often.

    The center of an n-gram is its first set in an order that is the same for all n-grams.
    """
    center = F.struct(F.xxhash64("owner", F.lit(salt)).alias("turn"), "owner", "n", "label")
    centers = active.groupBy("gram").agg(F.min(center).alias("c"))
    met = (active.join(centers, "gram").where("label != c.label")
           .where(F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent)
           .groupBy("owner", "n", "c").agg(F.count("*").alias("common"))
           .groupBy("owner", "n").agg(F.max(F.struct("common", "c")).alias("best"))
           .select("owner", "n", "best.c"))
    return pairs_of(met.select(F.struct("owner", "n").alias("x"),
                               F.struct("c.owner", "c.n").alias("y")), percent)


def pivot_pairs(active: DataFrame, percent: int, tried: int, pivots: int) -> DataFrame:
    """The next pivots of each n-gram against all its sets in other components.

    Linked sets differ in at most (100 - percent) / (100 + percent) of their
    summed sizes, and so do their sketches; the join leaves out all other pairs.
    """
    share = place("owner") * F.col("members")
    pivot = active.where((share >= tried) & (share < pivots)).select(
        "gram", F.struct("owner", "n").alias("y"), F.col("label").alias("other"),
        F.col("sketch").alias("theirs"))
    differ = reduce(add, [F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("theirs")[k]))
                          for k in range(SKETCH_WORDS)])
    rows = active.where(share >= tried).join(pivot, "gram").where(
        (F.col("label") != F.col("other")) & ((share >= pivots) | (F.col("owner") > F.col("y.owner")))
        & (differ * (100 + percent) <= (F.col("n") + F.col("y.n")) * (100 - percent)))
    return pairs_of(rows.select(F.struct("owner", "n").alias("x"), "y"), percent)


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Words are runs without white space, A-Z lower-cased; a document is the set
    of its distinct runs of ``words_each`` words (all its words, if fewer).
    Two documents are linked when they share at least ``percent`` of the
    union.  ``component_id`` is the smallest doc_id reachable by links.  A
    null or blank text has no n-grams and stays alone.
    """
    sets = stored(signatures(docs, words_each, percent), "ngram-sets")
    members = rare_shared(sets, percent)
    sizes = members.groupBy("gram").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(members.join(sizes, "gram"), "ngram-members")
    asked = members.select("owner").distinct().join(
        sets.where("leading is not null").groupBy("owner").agg(F.min("doc_id").alias("doc_id")), "owner")
    asked = stored(asked.select("doc_id"), "ngram-asked")
    whole = stored(whole_sets(docs.select("doc_id", "text").join(asked, "doc_id", "left_semi"),
                              words_each), "ngram-whole")
    sketches = whole.select("owner", "sketch").dropDuplicates(["owner"])
    labels, rounds, tried, pivots = None, 0, 0, FIRST_PIVOTS
    active = members.withColumn("label", F.col("owner"))
    while True:
        if rounds < STAR_ROUNDS:
            pairs = star_pairs(active, percent, rounds)
        else:
            pairs = pivot_pairs(active.join(sketches, "owner"), percent, tried, pivots)
            tried, pivots = pivots, pivots * MORE_PIVOTS
        rounds += 1
        fresh = stored(linked(pairs, whole, percent), "ngram-links")
        # Earlier links count as far as they connected something.
        labels = connected_components(fresh if labels is None else fresh.union(labels))
        active = members.where(F.col("members") > tried).join(
            labels.withColumnRenamed("node", "owner"), "owner", "left") \
            .withColumn("label", F.coalesce("label", "owner"))
        split = active.groupBy("gram").agg(F.min("label").alias("lo"), F.max("label").alias("hi")) \
            .where("lo != hi").select("gram")
        active = stored(active.join(split, "gram", "left_semi"), "ngram-active")
        if active.isEmpty():
            break
    return with_components(sets, labels)


def with_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each document the smallest doc_id of its component."""
    least = sets.where("owner is not null").groupBy("owner").agg(F.min("doc_id").alias("first")) \
        .join(labels.withColumnRenamed("node", "owner"), "owner", "left") \
        .withColumn("label", F.coalesce("label", "owner"))
    firsts = least.groupBy("label").agg(F.min("first").alias("component_id"))
    named = stored(least.select("owner", "label").join(firsts, "label").select("owner", "component_id"),
                   "ngram-components")
    alone = sets.where("owner is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (sets.where("owner is not null").join(named, "owner")
            .select("doc_id", "n_shingles", "component_id").union(alone))
