"""Packing texts into training sequences with their lexical neighbours.

Whole windows of a long document become sequences of their own.  What is left
of each document is packed by retrieval: documents are dealt out by their most
telling token, so that each task holds similar ones, and every few thousand of
them form one shard of a BM25 inverted index.  A seed asks its shard for
neighbours not used yet; they fill its window best first, the last one is cut,
and its remainder is the next seed.  So only the last sequence of a task is
padded.  Document frequencies for BM25 come from all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches, map_rows, stored
from shopmarts.llm.tokens import encoder, read_tokenizer

LENGTH = 1024
SHARD_DOCS = 2048
K1, B = 1.2, 0.75
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long, ids binary")


def encoded(docs: DataFrame, spec: str, length: int) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit, end id included), CRC-32 of each whole window."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def compute(texts):
        ids = [i.astype("<u4").tobytes() for i in encoder(shared.value).encode(texts)]
        step = 4 * length
        return (ids, [len(i) // 4 for i in ids],
                [[zlib.crc32(i[k:k + step]) for k in range(0, len(i) - step + 1, step)] for i in ids])

    return map_rows(docs, ["text"], {"ids": "binary", "doc_tokens": "long", "whole": "array<long>"},
                    compute, ["doc_id"])


def document_frequencies(rests: DataFrame) -> np.ndarray:
    """Rests that hold each token id; the table is as long as the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for rest in batch.column(0).to_pylist():
                terms = np.unique(np.frombuffer(rest, "<u4"))
                if len(terms) and terms[-1] >= len(counts):
                    counts = np.concatenate([counts, np.zeros(int(terms[-1]), np.int64)])
                counts[terms] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "df"])

    table = (map_batches(rests.select("rest"), run, "term long, df long")
             .groupBy("term").agg(F.sum("df").alias("df")).toArrow())
    terms, df = table["term"].to_numpy(), table["df"].to_numpy()
    out = np.zeros(int(terms.max(initial=0)) + 1, np.int64)
    out[terms] = df
    return out


class Shard:
    """BM25 inverted index over some rests; each can be taken once."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray):
        found = [np.unique(r, return_counts=True) for r in rests]
        sizes = [len(t) for t, _ in found]
        lengths = np.repeat([len(r) for r in rests], sizes) / max(np.mean([len(r) for r in rests]), 1)
        terms = np.concatenate([t for t, _ in found]).astype(np.int64)
        tf = np.concatenate([n for _, n in found])
        weight = (idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths))).astype(np.float32)
        doc = np.repeat(np.arange(len(rests), dtype=np.int32), sizes)
        ends = np.cumsum([0, *sizes])
        self.queries = [terms[a:b] for a, b in zip(ends[:-1], ends[1:])]
        order = np.argsort(terms, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.first = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.free = np.ones(len(rests), bool)
        self.next = 0

    def neighbours(self, query: np.ndarray) -> np.ndarray:
        """Unused rests that share any of the query's terms, the best first."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in query]
        score = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                            np.concatenate([self.weights[s] for s in spans]), len(self.free))
        found = np.flatnonzero((score > 0) & self.free)
        return found[np.argsort(-score[found], kind="stable")]

    def take(self, query: np.ndarray | None) -> Iterator[int]:
        """Rests to append to a window: neighbours of the query, then any unused ones in order."""
        if query is not None:
            for n in self.neighbours(query):
                self.free[n] = False
                yield int(n)
        while self.next < len(self.free):
            if self.free[self.next]:
                self.free[self.next] = False
                yield self.next
            self.next += 1


class Sequences:
    """Lays pieces end to end into windows and notes where each one lies."""

    def __init__(self, length: int, part: int):
        self.length, self.sequence, self.offset = length, part << 32, 0
        self.rows: list[tuple] = []

    def room(self) -> int:
        return self.length - self.offset

    def add(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        self.rows.append((doc[0], doc[1] + start, len(ids), zlib.crc32(data), doc[2],
                          2 * self.sequence + 1, self.offset, data))
        self.offset += len(ids)
        if self.offset == self.length:
            self.sequence, self.offset = self.sequence + 1, 0

    def flush(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                          schema=schema)


def pack_shard(docs: list[tuple], rests: list[np.ndarray], idf: np.ndarray, out: Sequences) -> None:
    """Append all rests to the sequences, each window filled with neighbours of its first text."""
    shard = Shard(rests, idf)
    seed, taken = None, shard.take(None)
    for _ in range(len(rests)):
        at = next(taken)
        done, ids = 0, rests[at]
        while done < len(ids):
            fresh = out.offset == 0
            piece = ids[done:done + out.room()]
            out.add(docs[at], done, piece)
            done += len(piece)
            if fresh and out.offset:
                seed = at
                taken = shard.take(shard.queries[seed])


def pack_sequences(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """All ids of all documents in sequences of ``length``; one row per piece.

    A null text counts as empty; every document ends with id 0.  ``start`` and
    ``length`` say which of its ``doc_tokens`` ids a piece holds, ``offset``
    where in the sequence it lies, ``ids`` (little-endian 32-bit) which they
    are, with their CRC-32.  Sequences shorter than ``length`` are to be padded.
    """
    spec = read_tokenizer(docs.sparkSession, tokenizer)
    tokens = stored(encoded(docs.select("doc_id", "text"), spec, length), "packing-ids")
    step = F.lit(4 * length)
    whole = tokens.select("doc_id", "doc_tokens", "ids", F.posexplode("whole").alias("k", "crc"))
    first = F.col("k").cast("long") * length
    whole = whole.select("doc_id", first.alias("start"), F.lit(length).cast("long").alias("length"),
                         F.col("crc").alias("ids_crc32"), "doc_tokens",
                         (2 * F.monotonically_increasing_id()).alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"),
                         F.substring("ids", F.col("k") * step + 1, step).alias("ids"))
    start = F.size("whole").cast("long") * length
    rests = tokens.where(F.col("doc_tokens") > start).select(
        "doc_id", start.alias("start"), "doc_tokens",
        F.substring("ids", F.size("whole") * step + 1, step).alias("rest"))
    df = document_frequencies(rests)
    idf = np.log1p((df.max(initial=0) - df + 0.5) / (df + 0.5)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def telling(rest):
        found = [np.unique(np.frombuffer(r, "<u4"), return_counts=True) for r in rest]
        return [[int(t[np.argmax(n * shared.value[t])]) for t, n in found]]

    near = map_rows(rests, ["rest"], {"term": "long"}, telling)
    dealt = (near.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id")
             .select("doc_id", "start", "doc_tokens", "rest"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Sequences(length, TaskContext.get().partitionId())
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_DOCS):
                part = batch.slice(first, SHARD_DOCS)
                *rows, rest = [c.to_pylist() for c in part.columns]
                pack_shard(list(zip(*rows)), [np.frombuffer(r, "<u4") for r in rest], shared.value, out)
                yield out.flush(schema)

    return whole.union(map_batches(dealt, run, PIECE))
