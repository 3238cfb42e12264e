"""Ready-made jobs over a folder with the tables documents, labels, pages and benchmark.

Each function takes the session and the folder and returns one digest row per
document (or page, or packed piece) from the operator it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import (
    decontaminate,
    fingerprints,
    html_extract,
    language,
    ngram_join,
    packing,
    pii,
    sharding,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from shopmarts.sources.sinks import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 90 % of their three-word runs, as components."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), words_each=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark."""
    marked = decontaminate.mark_contamination(table(spark, folder, "documents"),
                                              table(spark, folder, "benchmark"), ["doc_id"])
    return marked.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = language.fold_of(F.col("doc_id"), 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_sequences(table(spark, folder, "documents")).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the patterns' spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train_span_model(docs), ["doc_id"])
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row count, equal texts together where that allows."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return sharding.balanced_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return html_extract.extract_main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited copy's and the next document's."""
    return fingerprints.compare_with_edit(table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one's ids lie."""
    files = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files)
    return token_files.read_token_files(spark, files, with_ids=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = language.fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.train_toxicity_model(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts.count_tokens(docs, keep=["doc_id", "n_bytes"]).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, with a digest of the groups."""
    found = token_alignment.align_tokens(table(spark, folder, "documents"), keep=["doc_id"], hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")
