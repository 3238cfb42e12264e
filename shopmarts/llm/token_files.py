"""Token files: ids of a corpus, compressed by a static range coder.

One frequency table is shared by all blocks (asymmetric numeral systems with
64-bit states).  A block holds whole documents, decodes on its own, and is
coded in many interleaved lanes that advance together.  Checkpoints inside it
let several readers start at once, and a checksum guards its ids.

A token folder has two tables: ``frequencies`` (id, start, freq) and
``blocks``, whose files hold the documents in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmarts.llm.frames import map_batches, map_rows, stored
from shopmarts.llm.tokens import encoder, read_tokenizer

SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 256
BLOCK = ("part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, lanes int, "
         "words_before array<long>, states binary, words binary, crc32 long")


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE and leave none of the counted ids at zero."""
    used = counts > 0
    room = (1 << SCALE) - int(used.sum())
    freq = np.where(used, 1 + counts * float(room) // max(counts.sum(), 1), 0).astype(np.int64)
    freq[np.argmax(freq)] += (1 << SCALE) - freq.sum()
    return freq


class RangeCoder:
    """Codes arrays of token ids under fixed frequencies."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)

    def encode(self, ids: np.ndarray) -> tuple[int, list[int], bytes, bytes]:
        """Lanes, words before each checkpoint, all checkpoints' states, and the words."""
        lanes = max(1, min(LANES, len(ids) // 32))
        state = np.full(lanes, LOW)
        words, states = [], []
        for step in range((len(ids) - 1) // lanes, -1, -1):
            s = ids[step * lanes:(step + 1) * lanes]
            freq, x = self.freq[s], state[:len(s)]
            full = x >= freq << np.uint64(63 - SCALE)
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            x[full] >>= np.uint64(32)
            whole, rest = np.divmod(x, freq)
            x[:] = (whole << np.uint64(SCALE)) + rest + self.start[s]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.astype("<u8").tobytes())
        words.reverse()
        before = np.cumsum([0, *map(len, words)])[:-1][::CHECKPOINT_STEPS]
        return lanes, before.tolist(), b"".join(states[::-1]), b"".join(w.tobytes() for w in words)

    def decode(self, n: int, lanes: int, before: list[int], states: bytes, words: bytes,
               first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to checkpoint ``last`` (default: the end)."""
        data = np.frombuffer(words, "<u4").astype(np.uint64)
        state = np.frombuffer(states, "<u8").reshape(-1, lanes)[first].astype(np.uint64)
        at, begin = before[first], first * CHECKPOINT_STEPS * lanes
        end = n if last is None else min(n, last * CHECKPOINT_STEPS * lanes)
        out = np.empty(end - begin, np.uint32)
        for k in range(0, end - begin, lanes):
            x = state[:min(lanes, end - begin - k)]
            slot = x & np.uint64((1 << SCALE) - 1)
            s = self.symbol[slot]
            out[k:k + lanes] = s
            x[:] = self.freq[s] * (x >> np.uint64(SCALE)) + slot - self.start[s]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | data[at:at + len(low)]
            at += len(low)
        return out


def token_counts(ids: DataFrame, width: str) -> np.ndarray:
    """Occurrences of each token id in the column ``ids``; as long as the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width))
            if len(found) > len(counts):
                counts = np.concatenate([counts, np.zeros(len(found) - len(counts), np.int64)])
            counts[:len(found)] += found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    table = map_batches(ids.select("ids"), run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(max(table["id"].to_pylist(), default=0) + 1, np.int64)
    out[table["id"].to_numpy()] = table["n"].to_numpy()
    return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode every whole ``text`` (null: empty), append id 0, and write the token folder."""
    spark = docs.sparkSession
    text = read_tokenizer(spark, tokenizer)
    width = "<u2" if Tokenizer.from_str(text).get_vocab_size() <= 1 << 16 else "<u4"
    size_of = int(width[-1])
    spec = spark.sparkContext.broadcast(text)
    ids = stored(map_rows(docs, ["text"], {"ids": "binary"}, lambda texts: [
        [i.astype(width).tobytes() for i in encoder(spec.value).encode(texts)]], ["doc_id"]), "token-ids")
    freq = scaled(token_counts(ids, width))
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(freq) if f], "id long, freq long") \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(freq)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = RangeCoder(shared.value), TaskContext.get().partitionId(), 0
        names = [f.split()[0] for f in BLOCK.split(", ")]

        def block(held):
            ids = np.frombuffer(b"".join(d for _, d in held), width).astype("<u4")
            n, coded = len(ids), coder.encode(ids)
            row = [part, start, n, [i for i, _ in held], [len(d) // size_of for _, d in held], *coded,
                   zlib.crc32(ids.tobytes())]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(),
                     pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
            return n, pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        held, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(row)
                size += len(row[1]) // size_of
                if size >= BLOCK_TOKENS:
                    n, made = block(held)
                    held, size, start = [], 0, start + n
                    yield made
        if held:
            yield block(held)[1]

    ordered = ids.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    map_batches(ordered, run, BLOCK).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a token folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian 32-bit).

    Fails on a block whose checksum is wrong.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toArrow()
    freq = np.zeros(max(table["id"].to_pylist(), default=0) + 1, np.int64)
    freq[table["id"].to_numpy()] = table["freq"].to_numpy()
    shared = spark.sparkContext.broadcast(freq)
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                start, n, docs, lengths, lanes, words_before, states, words, crc = [
                    c[k].as_py() for c in batch.columns]
                ids = coder.decode(n, lanes, words_before, states, words).astype("<u4").tobytes()
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"the block of {n} ids from id {start} on is damaged")
                ends = np.cumsum([0, *lengths])
                own = [ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends[:-1]), pa.array(lengths, pa.int64()),
                     pa.array([zlib.crc32(d) for d in own], pa.int64()), *[pa.array(own, pa.binary())] * with_ids],
                    [f.split()[0] for f in schema.split(", ")])

    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "doc_ids", "lengths", "lanes",
        "words_before", "states", "words", "crc32")
    return map_batches(placed, run, schema)
