"""Language identification by compression: each language's context tree prices a text in bits.

For every language a byte model predicts each letter from the three before it
(prediction by partial matching): a context that has not seen the letter pays
an escape and asks the next shorter context, down to a uniform guess.  The
statistics are frozen after training, so the code length of a text is a sum of
table entries.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import hash_share, map_batches, map_rows, pieces

UNKNOWN = "und"
#: Labelled documents drawn per language for training; the choice depends on doc_id alone.
TRAINING_DOCS = 3000
BLANK = 32
WINDOW = 1 << 19

#: Lower-case letters and all bytes of longer UTF-8 characters stand for themselves, the rest for a blank.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else BLANK for b in range(256)], np.uint8)


def folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' letters as bytes, runs of other characters as one blank; where each text starts.

    Every text is preceded by three blanks, the context of its first letters.
    """
    parts = [b"   " + (t or "").lower().encode("utf-8", "replace") + b" " for t in texts]
    data = FOLD[np.frombuffer(b"".join(parts), np.uint8)]
    starts = np.cumsum([0, *map(len, parts)])
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != BLANK) | (data[:-1] != BLANK)
    keep[(starts[:-1, None] + np.arange(3)).ravel()] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def count_contexts(labelled: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in the texts of each ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1 << 20):
                langs = np.array(part.column(0).to_pylist(), object)
                texts = np.array(part.column(1).to_pylist(), object)
                for lang in sorted(set(langs)):
                    data, starts = folded(list(texts[langs == lang]))
                    d = data.astype(np.int64)
                    runs = (d[:-3] << 24) | (d[1:-2] << 16) | (d[2:-1] << 8) | d[3:]
                    inside = np.ones(len(runs), bool)
                    for back in (1, 2, 3):
                        inside[starts[1:-1] - back] = False
                    found, n = np.unique(runs[inside], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                        ["lang", "run", "n"])

    return (map_batches(labelled.select("lang", "text"), run, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


@dataclass
class ContextTrees:
    """Frozen trees of all languages: ``bits[node_of[context] * size + symbol]`` has one price each."""

    languages: list[str]
    symbols: np.ndarray
    size: int
    node_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per text and language, and the number of letters that they pay for."""
        data, starts = folded(texts)
        s = self.symbols[data].astype(np.int32)
        total = np.zeros((len(texts), len(self.languages)))
        for first in range(3, len(s), WINDOW):
            last = min(first + WINDOW, len(s))
            context = ((s[first - 3:last - 3] * self.size + s[first - 2:last - 2]) * self.size
                       + s[first - 1:last - 1])
            price = self.bits[self.node_of[context] * self.size + s[first:last]]
            for skip in (0, 1, 2):
                lead = starts[:-1] + skip
                price[lead[(lead >= first) & (lead < last)] - first] = 0
            docs = np.flatnonzero((starts[:-1] < last) & (starts[1:] > first))
            total[docs] += np.add.reduceat(price, np.maximum(starts[docs] - first, 0), axis=0,
                                           dtype=np.float64)
        return total, np.diff(starts) - 3


def predict(lower: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Symbol probabilities of contexts from their counts and the shorter contexts' probabilities.

    A symbol not seen shares the escape probability (distinct symbols over
    occurrences plus distinct symbols) in proportion to ``lower``.
    """
    seen = counts > 0
    distinct, total = seen.sum(1, keepdims=True), counts.sum(1, keepdims=True)
    rest = np.where(seen, 0, lower).sum(1, keepdims=True)
    escape = np.where(rest > 0, distinct, 0)
    known = counts / np.maximum(total + escape, 1)
    fresh = escape / np.maximum(total + escape, 1) * lower / np.where(rest > 0, rest, 1)
    return np.where(total > 0, np.where(seen, known, fresh), lower)


def grow_trees(languages: list[str], lang: np.ndarray, runs: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Build the trees from counts of four-byte runs (``lang`` indexes ``languages``)."""
    parts = np.stack([(runs >> shift) & 255 for shift in (24, 16, 8, 0)], 1)
    letters = np.unique(np.append(parts, BLANK))
    size = len(letters) + 1
    symbols = np.full(256, size - 1, np.uint8)
    symbols[letters] = np.arange(size - 1)
    parts = symbols[parts].astype(np.int64)
    tables, node_of, first = [], np.zeros(1, np.int64), 0
    chances = np.full((len(languages), 1, size), 1 / size)
    parent_rows = np.zeros(1, np.int64)
    for order in range(4):
        context = np.zeros(len(parts), np.int64)
        for k in range(3 - order, 3):
            context = context * size + parts[:, k]
        nodes, at = np.unique(context, return_inverse=True)
        parents = parent_rows[nodes % size ** max(order - 1, 0)]
        made = []
        for k in range(len(languages)):
            own = lang == k
            counts = np.bincount(at[own] * size + parts[own, 3], n[own], len(nodes) * size)
            made.append(predict(chances[k][parents], counts.reshape(len(nodes), size)))
        chances = np.stack(made)
        tables.append(-np.log2(chances))
        node_of = np.tile(node_of, size) if order else node_of
        node_of[nodes] = first + np.arange(len(nodes))
        parent_rows = np.zeros(size ** order, np.int64)
        parent_rows[nodes] = np.arange(len(nodes))
        first += len(nodes)
    bits = np.concatenate(tables, 1).transpose(1, 2, 0).reshape(first * size, len(languages))
    return ContextTrees(languages, symbols, size, node_of.astype(np.int32),
                        np.ascontiguousarray(bits, np.float32))


def train_language_model(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> ContextTrees:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows without text or lang are left out.

    About ``docs_per_language`` whole documents of each language are used,
    drawn by a hash of doc_id.  What reaches the driver are counts of
    four-byte runs, bounded by that sample.  Without any labelled text the
    only language is ``und``.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return grow_trees([UNKNOWN], np.zeros(1, np.int64), np.array([0x20202020]), np.ones(1))
    share = F.element_at(F.create_map(*[F.lit(x) for k, v in sizes.items()
                                        for x in (k, docs_per_language / v)]), F.col("lang"))
    table = count_contexts(labelled.where(hash_share("doc_id") < share)).toArrow()
    if not table.num_rows:
        table = count_contexts(labelled).toArrow()
    found = table["lang"].to_pylist()
    languages = sorted(set(found))
    index = {k: i for i, k in enumerate(languages)}
    return grow_trees(languages, np.array([index[k] for k in found]), table["run"].to_numpy(),
                      table["n"].to_numpy())


def identify_language(docs: DataFrame, model: ContextTrees, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the probability) from the whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0.  Equal
    prices go to the language first in the alphabet.  ``foreign_bits`` says
    how much more the text costs in that language than by an even guess among
    all letters: clearly above 0, it is in none of the languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        trees = shared.value
        bits, letters = trees.code_lengths(texts)
        best = bits.argmin(1)
        odds = np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        real = [any(map(str.isalpha, t or "")) for t in texts]
        return ([trees.languages[b] if r else UNKNOWN for b, r in zip(best, real)],
                [float(1 / o) if r else 0.0 for o, r in zip(odds, real)], bits.min(1) - letters * np.log2(trees.size))

    fields = {"lang_pred": "string", "score": "double", "foreign_bits": "double"}
    return map_rows(docs, ["text"], fields, compute, keep)


def fold_of(key: Column, folds: int) -> Column:
    """Fold number of a key, from the CRC-32 of its decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % folds
