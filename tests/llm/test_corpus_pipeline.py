"""Each stage of the corpus pipeline on its own input: what goes, what stays, and odd rows."""

import random

import corpus_pipeline
import pytest
from conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int = 120) -> str:
    """Made-up words for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "re", "tu"]) for _ in range(3)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "xx" if i is None or i < 50 else None, "web", len(t or "")) for i, t in rows],
                                 SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_texts_in_no_known_language_go(spark):
    docs = frame(spark, [*((k, words(k)) for k in range(20)), (60, words(60)), (61, "Съешь же ещё этих мягких булок " * 9),
                         (62, "123 456"), (63, None), (64, "")])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [*range(20), 60]
    assert {r.lang for r in kept.collect()} == {"xx"}


def test_one_of_each_group_stays(spark):
    near = words(1).split()
    near[60] = "changed"
    docs = frame(spark, [(1, words(1)), (2, " ".join(near)), (3, words(3)), (3, words(3)), (4, words(4)), (4, words(5)),
                         (6, None), (7, "")])
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [1, 3, 4, 4, 6, 7]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_stage_keeps_the_columns_and_clean_documents(spark, name):
    folder = data_dir(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage, function in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.stored(function(spark, docs, folder), "pipeline-test")
        assert docs.schema.simpleString() == before.schema.simpleString(), stage
        assert before.count() / 2 < docs.count() <= before.count(), stage
    pieces = corpus_pipeline.packed(spark, docs, folder).groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sum(r.doc_tokens for r in pieces) <= sum(r["sum(length)"] for r in pieces)
