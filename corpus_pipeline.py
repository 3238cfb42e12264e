"""From raw documents to packed training sequences, in five stored steps.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies the
steps in ``STAGES``; each is written to the session's shared storage and read
back, so a failure costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import decontaminate, language, ngram_join, packing, pii
from shopmarts.llm.frames import stored

#: Evidence that a text is in no known language; a few odd words in a short text stay below it.
FOREIGN_BITS = 100


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages; fill in missing labels."""
    model = language.train_language_model(docs)
    found = language.identify_language(docs, model).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("foreign_bits") < FOREIGN_BITS))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies (80 % of five-word runs shared).

    Rows that share a doc_id (or lack one) are told apart by their texts: one
    row of each text stays.
    """
    groups = stored(ngram_join.near_duplicates(docs), "groups")
    copies = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated"))
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    return kept.join(repeated, same, "left_anti").union(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontaminate.remove_contaminated(docs, benchmark)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = pii.redact(docs, pii.train_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of full length, filled with similar documents."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's stored result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
