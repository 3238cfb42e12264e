"""Order MinHash: document fingerprints whose likeness follows the edit distance.

Each of many hash functions picks the smallest few of a text's word pairs
(numbered by occurrence, so that repeats count), keeps them in the order of the
text and hashes that tuple.  Two texts agree in a place when they have the same
pairs in the same order, so moved text counts as changed.  In writing without
blanks, characters take the place of words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches, map_rows, pieces, shuffle_parts
from shopmarts.llm.words import SPACES, mixed, run_hashes, word_hashes

PLACES, PICKED, GRAM = 64, 2, 2
SEEDS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
CELLS = 1 << 20
#: A run without blanks longer than words are; its characters are compared instead.
UNSPACED = re.compile(r"(?<!\S)\S{33,}")


def numbered(grams: np.ndarray) -> np.ndarray:
    """Hashes of each gram together with how often it has occurred before."""
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
    turn = np.empty(len(grams), np.uint64)
    turn[order] = np.arange(len(grams)) - np.repeat(same, np.diff(same, append=len(grams)))
    return mixed(grams + turn * np.uint64(0x9E3779B97F4A7C15))


def signature(words: np.ndarray) -> np.ndarray:
    """One 16-bit value per hash function; all zero for a text without words."""
    grams = run_hashes(words, min(GRAM, len(words))) if len(words) else words
    n = len(grams)
    if not n:
        return np.zeros(PLACES, np.uint16)
    marks = numbered(grams)
    out = np.empty(PLACES, np.uint64)
    step = max(1, CELLS // n)
    for a in range(0, PLACES, step):
        value = marks * SEEDS[a:a + step, None]
        picked, rows = [], np.arange(len(value))
        for _ in range(min(PICKED, n)):
            at = value.argmin(1)
            picked.append(at)
            value[rows, at] = np.uint64(2 ** 64 - 1)
        total = np.zeros(len(value), np.uint64)
        for at in np.sort(np.stack(picked), axis=0):
            total = mixed(total + marks[at])
        out[a:a + step] = total
    return (out >> np.uint64(48)).astype(np.uint16)


def signatures(texts: list[str | None]) -> list[np.ndarray]:
    texts = [UNSPACED.sub(lambda run: " ".join(run[0]), t or "") for t in texts]
    words, cuts = word_hashes(texts, SPACES)
    return [signature(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places in which two signatures agree."""
    return float((a == b).mean())


def written(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` of the whole ``text`` (null: empty): 4 hex digits per hash function."""
    return map_rows(docs, ["text"], {"fingerprint": "string"},
                    lambda texts: [[written(s) for s in signatures(texts)]], keep)


def slice_of(key: Column, heads: list[int], first: int = 0) -> Column:
    """Place of the last of the falling ``heads`` that is no less than ``key``, by halving."""
    if len(heads) == 1:
        return F.lit(first)
    half = len(heads) // 2
    return F.when(key > heads[half], slice_of(key, heads[:half], first)).otherwise(
        slice_of(key, heads[half:], first + half))


def beside_next(docs: DataFrame) -> DataFrame:
    """``slice``, ``peek``, ``doc_id``, ``text``, such that each text is followed by the next one.

    Documents lie by falling doc_id in slices of about equal size, one after
    the other within a partition.  The first of the following slice (after
    the last: the very first) ends each slice once more, with ``peek`` set.
    """
    parts = 4 * shuffle_parts(docs)
    found = docs.agg(F.max("doc_id"), F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)], 10_000)).first()
    heads = sorted({found[0], *(found[1] or ())} - {None}, reverse=True) or [0]
    own = F.when(F.col("doc_id").isNull(), len(heads) - 1).otherwise(slice_of(F.col("doc_id"), heads))
    places = F.array(F.struct(own.alias("slice"), F.lit(False).alias("peek")))
    before = F.struct(F.pmod(own - 1, F.lit(len(heads))).alias("slice"), F.lit(True).alias("peek"))
    places = F.when(F.col("doc_id").isin(heads), F.array_append(places, before)).otherwise(places)
    return (docs.select("doc_id", "text", F.explode(places).alias("p"))
            .select("p.slice", "p.peek", "doc_id", "text").repartition("slice")
            .sortWithinPartitions("slice", "peek", F.desc_nulls_last("doc_id"), "text"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy and their likeness.

    The copy's last half is replaced by the beginning of the next document's
    text (by falling doc_id; after the last comes the first).  A null text
    counts as empty; two empty texts are alike.
    """
    fields = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [f.split()[0] for f in fields.split(", ")]

    def rows_of(part, last):
        """Compare each row of the piece with its successor; the last one waits for the next piece."""
        slices, peeks, ids, texts = [c.to_pylist() for c in part.columns]
        texts = [t or "" for t in texts]
        prints = signatures(texts)
        every = [*last, *zip(slices, peeks, ids, texts, prints)]
        pairs = [(x, y) for x, y in zip(every, every[1:]) if not x[1]]
        edited = [x[3][:len(x[3]) - len(x[3]) // 2] + y[3][:len(x[3]) // 2] for x, y in pairs]
        made = signatures(edited)
        rows = [(x[2], len(x[3]), hashlib.sha256(e.encode("utf-8", "replace")).hexdigest(), written(x[4]),
                 written(m), likeness(x[4], m), likeness(x[4], y[4]))
                for (x, y), e, m in zip(pairs, edited, made)]
        return rows, every[-1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            for part in pieces(batch):
                rows, last = rows_of(part, last)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return map_batches(beside_next(docs), run, fields)
