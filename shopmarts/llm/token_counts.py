"""Exact token counts of texts of any length.

Texts of ordinary length are encoded as they are.  A huge one is cut into
overlapping chunks that Spark deals out over all tasks.  Each chunk is encoded
by itself, and two neighbours are joined at a *seam* in their overlap: a blank
between two other characters, where a byte-level tokenizer always starts a new
token, whatever stands before and after.  An overlap without such a place is
widened until it has one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import column, map_batches, map_rows
from shopmarts.llm.tokens import encoder, read_tokenizer

CHUNK = 1 << 16
OVERLAP = 256
SEAM = re.compile(r"(?<=\S) (?=\S)")


def overlapping_chunks(text: str, chunk: int, overlap: int) -> Iterator[tuple[str, int, int | None]]:
    """Chunks of about ``chunk`` characters with the seams to their neighbours.

    A seam is the position in the chunk where its own tokens begin or end;
    the last chunk ends with the text and has none on the right (null).
    """
    start = left = 0
    while True:
        end, width, seam = start + max(chunk, left + 1), overlap, None
        while seam is None and end < len(text):
            seam = SEAM.search(text, end, end + width)
            if seam is None and end + width >= len(text):
                break
            width *= 1 if seam else 2
        if seam is None:
            yield text[start:], left, None
            return
        yield text[start:end + width], left, seam.start() - start
        start, left = end, seam.start() - end


def tokens_between(ids: np.ndarray, sizes: np.ndarray, text: str, left: int, right: int | None) -> int:
    """How many of a chunk's tokens lie between its two seams."""
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])
    seams = [len(text[:s].encode()) for s in (left, len(text) if right is None else right)]
    first, last = np.searchsorted(ends, seams)
    if [ends[first], ends[last]] != seams:
        raise ValueError("a token lies across the seam of two chunks")
    return int(last - first)


def huge_text_counts(texts: DataFrame, spec, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of the texts in ``key``, ``text``, encoded in chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*[c.to_pylist() for c in batch.columns]):
                for k, (part, left, right) in enumerate(overlapping_chunks(text, chunk, overlap)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key]), pa.array([k]), pa.array([part]), pa.array([left]),
                         pa.array([right], pa.int64())], ["key", "k", "part", "left", "right"])

    def count(parts, lefts, rights):
        tool = encoder(spec.value)
        sizes = np.zeros(max(tool.pieces) + 1, np.int64)
        sizes[list(tool.pieces)] = [len(p) for p in tool.pieces.values()]
        return [[tokens_between(tool.ids(p), sizes, p, a, b) for p, a, b in zip(parts, lefts, rights)]]

    parts = map_batches(texts, cut, "key string, k long, part string, left long, right long")
    return (map_rows(parts.repartition("key", "k"), ["part", "left", "right"], {"n_tokens": "long"}, count,
                     ["key"]).groupBy("key").agg(F.sum("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str | None = None, keep: Sequence[str] | None = None,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add ``n_tokens``: how many tokens the library gives for the whole column ``text``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  ``keep`` names the columns to return (default: all); one named
    ``n_tokens`` is replaced.  A null or empty text has 0 tokens, special
    strings in a text count as the library's default has it, repeated rows
    each get their count, and an empty table gives an empty one.  Texts longer
    than ``chunk`` characters are encoded in chunks, equal ones only once.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "n_tokens"]
    spec_text = read_tokenizer(docs.sparkSession, tokenizer)
    if not encoder(spec_text).plain_merges:
        raise ValueError("token counts need a byte-level BPE file")
    spec = docs.sparkSession.sparkContext.broadcast(spec_text)
    huge = F.coalesce(F.length("text") > chunk, F.lit(False))
    usual = map_rows(docs.where(~huge), ["text"], {"n_tokens": "long"},
                     lambda texts: [[len(encoder(spec.value).ids(t or "")) for t in texts]], keep)
    key = F.sha2("text", 256).alias("key")
    texts = docs.where(huge).select(key, "text").groupBy("key").agg(F.first("text").alias("text"))
    rows = docs.where(huge).select(F.struct(*[column(c) for c in keep]).alias("row"), key)
    counted = rows.join(huge_text_counts(texts, spec, chunk, overlap), "key")
    return usual.union(counted.select("row.*", "n_tokens"))
