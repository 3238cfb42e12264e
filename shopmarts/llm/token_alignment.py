"""How the tokens of two tokenizers correspond, in each text and in all of them.

Both tokenizers cut the same bytes.  Where a token of each ends, the text falls
into groups, and tokens that share bytes are linked.  All tokens of a batch are
handled as Arrow tables: the lists of ids are flattened with their parent
indices, running sums of token sizes give each token's end, and a full join of
the two sides on the ends finds groups and links at once.  In how many texts a
pair of ids is linked is counted per task with ``group_by`` and summed by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopmarts.llm.frames import column, map_batches, pieces, stored
from shopmarts.llm.tokens import encoder, read_tokenizer, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"
#: Pairs whose counts are sent to all tasks; counts of rarer ones are joined.
FREQUENT_PAIRS = 500_000
#: Different pairs counted at once in a task before they are handed on.
COUNTED = 2_000_000
TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, pa.Array]:
    """The processor and the bytes of each id: its piece with blanks, or the one byte it stands for."""
    tool = SentencePieceProcessor(model_proto=model)
    names = [tool.id_to_piece(i) for i in range(tool.vocab_size())]
    return tool, pa.array([bytes([int(p[3:5], 16)]) if tool.is_byte(i) else p.replace("▁", " ").encode()
                           for i, p in enumerate(names)], pa.binary())


@lru_cache(maxsize=1)
def byte_pieces(spec: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary."""
    found = encoder(spec).pieces
    return pa.array([found.get(i, b"") for i in range(max(found) + 1)], pa.binary())


def as_lists(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    flat = np.concatenate([np.empty(0, np.int64), *[np.asarray(i, np.int64) for i in ids]])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat))


def only(lists: pa.ListArray, wanted: pa.Array) -> pa.ListArray:
    """The same lists, those not wanted emptied."""
    kept = pc.filter(lists.flatten(), pc.take(wanted, pc.list_parent_indices(lists)))
    sizes = pc.if_else(wanted, pc.list_value_length(lists), 0)
    return pa.ListArray.from_arrays(starts_of(sizes), kept)


def starts_of(sizes: pa.Array) -> pa.Array:
    """Offsets of lists of these sizes."""
    return pa.array(np.cumsum(np.concatenate([[0], sizes.to_numpy(zero_copy_only=False)])), pa.int32())


def same_bytes(lists: pa.ListArray, names: pa.Array, texts: pa.Array) -> pa.Array:
    """Whether each list of tokens spells its text."""
    parts = pa.ListArray.from_arrays(lists.offsets, pc.take(names, lists.flatten()))
    return pc.equal(pc.binary_join(parts, pa.scalar(b"", pa.binary())), texts)


def ends_table(lists: pa.ListArray, names: pa.Array, name: str) -> pa.Table:
    """One row for each token: where it ends in the joined texts of the batch, and its id."""
    ids = lists.flatten()
    return pa.table({"end": pc.cumulative_sum(pc.cast(pc.binary_length(pc.take(names, ids)), pa.int64())),
                     name: ids, f"{name}_text": pc.cast(pc.list_parent_indices(lists), pa.int64())})


def group_strings(ids: pa.Array, is_end: pa.Array) -> pa.Array:
    """The ids of each group, joined by commas; a group lasts up to an id that is a group's end."""
    stops = np.flatnonzero(is_end.to_numpy(zero_copy_only=False)) + 1
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), pc.cast(ids, pa.string()))
    return pc.binary_join(lists, ",")


def align_batch(texts: pa.Array, spec: str, model: bytes) -> dict[str, pa.Array]:
    """Totals, groups as text and linked pairs of each text of a batch."""
    tool, b_names = piece_tokenizer(model)
    a_names, byte_level = byte_pieces(spec), encoder(spec)
    n = len(texts)
    plain = [t or "" for t in texts.to_pylist()]
    spaced = pa.array([(" " + t).encode() for t in plain], pa.binary())
    a = as_lists([byte_level.ids(" " + t, special=False) if t else [] for t in plain])
    b = as_lists(tool.encode(plain, num_threads=1) if n else [])
    usable = pc.and_(same_bytes(a, a_names, spaced), same_bytes(b, b_names, spaced))
    a, b = only(a, usable), only(b, usable)

    ends = ends_table(a, a_names, "a").join(ends_table(b, b_names, "b"), "end", join_type="full outer",
                                            use_threads=False).sort_by("end").combine_chunks()
    a_ids, b_ids = ends["a"].combine_chunks(), ends["b"].combine_chunks()
    has_a, has_b = a_ids.is_valid(), b_ids.is_valid()
    both = pc.and_(has_a, has_b)
    text = pc.coalesce(ends["a_text"], ends["b_text"]).combine_chunks()

    def per_text(where: pa.Array) -> pa.Array:
        return pa.array(np.bincount(text.to_numpy()[where.to_numpy(zero_copy_only=False)], minlength=n))

    n_groups = per_text(both)
    groups = pc.binary_join_element_wise(group_strings(a_ids.drop_null(), both.filter(has_a)),
                                         group_strings(b_ids.drop_null(), both.filter(has_b)), "|")
    # A text's last token ends are common to both sides, so no id is carried into another text.
    pair = pc.add(pc.multiply(pc.fill_null_backward(a_ids), len(b_names)), pc.fill_null_backward(b_ids))
    links = (pa.table({"text": text, "pair": pair}).group_by(["text", "pair"], use_threads=False)
             .aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")]))
    at = starts_of(pa.array(np.bincount(links["text"].to_numpy(), minlength=n)))
    return {"n_a": pc.cast(pc.list_value_length(a), pa.int64()), "n_b": pc.cast(pc.list_value_length(b), pa.int64()),
            "n_groups": n_groups, "n_links": per_text(pc.or_(has_a, has_b)),
            "groups": pc.binary_join(pa.ListArray.from_arrays(starts_of(n_groups), groups), ";"),
            "pairs": pa.ListArray.from_arrays(at, links["pair"].combine_chunks()),
            "times": pa.ListArray.from_arrays(at, pc.cast(links["count_all"], pa.int64()).combine_chunks())}


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: in how many texts it is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[pa.Table]) -> pa.Table:
            return (pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("n", "sum")])
                    .select(["pair", "n_sum"]).rename_columns(["pair", "n"]))

        parts: list[pa.Table] = []
        for batch in batches:
            pairs = batch.column(0).flatten()
            parts.append(merged([pa.table({"pair": pairs, "n": pa.array(np.ones(len(pairs), np.int64))})]))
            if sum(map(len, parts)) > COUNTED:
                parts = [merged(parts)]
                if len(parts[0]) > COUNTED // 2:
                    yield from parts.pop().to_batches()
        if parts:
            yield from merged(parts).to_batches()

    return map_batches(aligned.select("pairs"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def add_pair_counts(aligned: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` from all links of each text and the pairs' counts."""
    top = counts.orderBy(F.col("n").desc(), "pair").limit(frequent).select("pair", "n", "best").toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(
        tuple(np.append(top[c].to_numpy(), 0) for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            links, times = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            text = pc.list_parent_indices(batch.column(1)).to_numpy()
            at = np.searchsorted(pairs[:-1], links)
            met = (pairs[at] == links) & (at < len(pairs) - 1)
            sums = [np.bincount(text[met], (v[at] * times)[met], batch.num_rows).astype(np.int64) for v in (best, n)]
            rest = pa.array(np.bincount(text[~met], minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums),
                 *[pa.ListArray.from_arrays(starts_of(rest), pa.array(v[~met])) for v in (links, times)]],
                ["row", "n_best", "count_sum", "pairs", "times"])

    found = stored(map_batches(aligned.select("row", "pairs", "times"), run,
                               "row long, n_best long, count_sum long, pairs array<long>, times array<long>"),
                   "alignment-sums")
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times") \
        .withColumnRenamed("pairs", "pair").join(counts, "pair")
    late = rare.select("row", (F.col("best") * F.col("times")).alias("n_best"),
                       (F.col("n") * F.col("times")).alias("count_sum"))
    return found.select("row", "n_best", "count_sum").union(late).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokens(docs: DataFrame, tokenizer: str | None = None, piece_model: str | None = None,
                 keep: Sequence[str] | None = None, hashed: bool = False,
                 frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align a byte-level vocabulary (A) with a ``sentencepiece`` model (B) on the column ``text``.

    Both read the text after one blank.  Adds ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_best``
    (links whose pair of ids is, over all texts, the most frequent of its A
    id), ``count_sum`` (over all links, the number of texts that hold the pair
    linked) and ``groups``: the ids of each group as ``a1,a2|b1;a3|b2,b3``,
    or the SHA-256 of that text if ``hashed``.  Null and empty texts, and those
    that a tokenizer does not give back byte by byte, have no tokens: zeros and
    an empty ``groups``.  Repeated rows each count; an empty table gives an
    empty one.  ``keep`` names the columns to return (default: all); columns
    named like new ones are replaced.  Counts of the ``frequent`` most frequent
    pairs are sent to all tasks, those of the others are joined.
    """
    spark = docs.sparkSession
    made = [*TOTALS, "n_best", "count_sum", "groups"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    with open(piece_model or tokenizer_path(PIECE_FILE), "rb") as file:
        files = spark.sparkContext.broadcast((read_tokenizer(spark, tokenizer), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1 << 20):
                found = align_batch(part.column(1), *files.value)
                if hashed:
                    found["groups"] = pa.array([g and hashlib.sha256(g.encode()).hexdigest()
                                                for g in found["groups"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], ["kept", *found])

    kept = docs.select(F.struct(*[column(c).alias(f"k{i}") for i, c in enumerate(keep)]).alias("kept"), "text")
    schema = (f"kept {kept.schema['kept'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups string, pairs array<long>, times array<long>")
    aligned = stored(map_batches(kept, run, schema).withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = pair_counts(aligned)
    size = len(piece_tokenizer(files.value[1])[1])
    of_a = Window.partitionBy(F.expr(f"pair div {size}"))
    counts = stored(counts.withColumn("best", (F.col("n") == F.max("n").over(of_a)).cast("long")), "alignment-counts")
    sums = add_pair_counts(aligned, counts, frequent)
    return aligned.join(sums, "row").select(
        *[F.col(f"kept.k{i}").alias(c) for i, c in enumerate(keep)], *made)
