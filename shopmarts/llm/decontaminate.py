"""Benchmark decontamination by winnowing.

Of every nine consecutive five-word hashes the smallest is kept as a
fingerprint, in documents and benchmark items alike, so any thirteen words
they share have a fingerprint in common.  Where one meets, the hit is extended:
each window around it is compared in full.  Items shorter than a window lie
below that guarantee and are looked up directly.

The benchmark goes to the documents, not the other way round: it is cut into
blocks of bounded size, normally a single one, and each block is sent to all
tasks.  Documents are read once per block and never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_rows
from shopmarts.llm.words import LETTERS_AND_DIGITS, run_hashes, word_hashes

WINDOW, GRAM = 13, 5
#: Benchmark text in one block, in bytes; its tables take a few times as much memory.
BLOCK_BYTES = 8 << 20


class HashSet:
    """Distinct 64-bit hashes with a fast test for those certainly not in it."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.mask = np.uint64((1 << max(16, len(self.values).bit_length() + 4)) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and the members' places in ``values``."""
        at = np.flatnonzero(self.maybe[hashes & self.mask])
        if not len(at):
            return at, at
        member = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        same = self.values[member] == hashes[at]
        return at[same], member[same]


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Places of the kept hashes: the smallest (the last, if equal) of each run that fills a window."""
    span = WINDOW - GRAM + 1
    n = len(grams) - span + 1
    if n <= 0:
        return np.empty(0, np.int64)
    best, place = grams[:n].copy(), np.arange(n)
    for k in range(1, span):
        later = grams[k:k + n]
        lower = later <= best
        best[lower] = later[lower]
        place[lower] = np.flatnonzero(lower) + k
    return np.unique(place)


class BenchmarkBlock:
    """Windows of some benchmark items: which exist, of which length, and whose they are."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        words, cuts = word_hashes(texts, LETTERS_AND_DIGITS)
        kept, windows = [], {}
        for item, a, b in zip(ids, cuts[:-1], cuts[1:]):
            size = int(min(WINDOW, b - a))
            if size == WINDOW:
                grams = run_hashes(words[a:b], GRAM)
                kept.append(grams[fingerprints(grams)])
            if size:
                hashes = np.unique(run_hashes(words[a:b], size))
                windows.setdefault(size, []).append((item, hashes))
        self.kept = HashSet(np.concatenate([*kept, np.empty(0, np.uint64)]))
        self.windows = {size: HashSet(np.concatenate([h for _, h in found]))
                        for size, found in windows.items()}
        self.owners = {}
        for size, found in windows.items():
            at = np.concatenate([np.searchsorted(self.windows[size].values, h) for _, h in found])
            who = np.repeat(np.arange(len(found)), [len(h) for _, h in found])
            order = np.argsort(at, kind="stable")
            self.owners[size] = ([i for i, _ in found], who[order],
                                 np.searchsorted(at[order], np.arange(len(self.windows[size].values) + 1)))

    def hits(self, words: np.ndarray, cuts: np.ndarray):
        """Yields the size, first words and owners' names of windows that occur in the texts."""
        text_of = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        for size, known in self.windows.items():
            hashes = run_hashes(words, size)
            if size == WINDOW and len(hashes):
                grams = run_hashes(words, GRAM)
                marks = fingerprints(grams)
                met = marks[self.kept.find(grams[marks])[0]]
                starts = np.unique(met[:, None] - np.arange(WINDOW - GRAM + 1))
                starts = starts[(starts >= 0) & (starts < len(hashes))]
                found, member = known.find(hashes[starts])
                starts = starts[found]
            else:
                starts, member = known.find(hashes)
            whole = text_of[starts] == text_of[starts + size - 1] if len(starts) else slice(0)
            yield size, starts[whole], member[whole]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[BenchmarkBlock]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // block_bytes
    deal = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        rows = items.where(deal == k).toArrow()
        yield BenchmarkBlock(rows["item_id"].to_pylist(), rows["text"].to_pylist())


def mark_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to ``docs`` what its ``text`` shares with the benchmark's ``text``.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  Adds ``n_words``; ``hit_runs`` (first word and end of each
    run of words inside a shared window, in turn); ``hit_items`` (sorted
    item_ids, as text); ``n_hit``; and ``contaminated``, true when a twentieth
    of the words or more are hit.  Null texts and empty items have no words;
    an item without an id marks words but is not named.
    """
    keep = docs.columns if keep is None else keep
    own = {"n_words": "long", "hit_runs": "array<long>", "hit_items": "string"}
    keep = [c for c in keep if c not in (*own, "n_hit", "contaminated")]
    context = docs.sparkSession.sparkContext
    marked, inputs, carried = docs, ["text"], list(dict.fromkeys([*keep, "text"]))
    for block in benchmark_blocks(benchmark, block_bytes):
        shared = context.broadcast(block)

        def compute(texts, runs=None, items=None, shared=shared):
            return add_hits(shared.value, texts, runs, items)

        marked = map_rows(marked, inputs, own, compute, carried)
        inputs = ["text", "hit_runs", "hit_items"]
    # Subtracting in turn leaves the ends minus the starts, for starts and ends that alternate.
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda total, x: x - total)
    items = F.array_sort(F.array_distinct(F.filter(F.split("hit_items", ","), lambda x: x != "")))
    return (marked.select(*[F.col("`" + c.replace("`", "``") + "`") for c in keep], "n_words", "hit_runs",
                          items.alias("hit_items"), n_hit.alias("n_hit"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def add_hits(block: BenchmarkBlock, texts, runs, items):
    """Words, merged hit runs and comma-joined items of each text, earlier blocks' included."""
    words, cuts = word_hashes(texts, LETTERS_AND_DIGITS)
    change = np.zeros(len(words) + 1, np.int64)
    named = [set((old or "").split(",")) - {""} for old in items or [""] * len(texts)]
    for k, old in enumerate(runs or []):
        if old:
            change[cuts[k] + np.array(old[::2])] += 1
            np.subtract.at(change, cuts[k] + np.array(old[1::2]), 1)
    for size, starts, member in block.hits(words, cuts):
        np.add.at(change, starts, 1)
        np.subtract.at(change, starts + size, 1)
        ids, who, first = block.owners[size]
        text = np.searchsorted(cuts, starts, "right") - 1
        for t, m in np.unique(np.stack([text, member]), axis=1).T:
            named[t].update(ids[w] for w in who[first[m]:first[m + 1]] if ids[w] is not None)
    hit = np.cumsum(change[:-1]) > 0
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        out.append(np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)) if hit[a:b].any()
                   else [])
    return np.diff(cuts), out, [",".join(sorted(n)) for n in named]


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns as they were."""
    marked = mark_contamination(docs.withColumn("_row", F.struct(*docs.columns)), benchmark, ["_row"])
    return marked.where(~F.col("contaminated")).select("_row.*")
