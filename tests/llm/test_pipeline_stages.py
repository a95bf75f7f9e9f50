"""Every stage of the corpus pipeline does its job and leaves the documents' own columns alone."""

from __future__ import annotations

import pytest
from made_up_texts import documents, text
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.language_id import letters

# Names that operators use for columns of their own.
CLASHING = ["shard", "turn", "run", "size", "score", "copies", "target", "lang_pred", "rejected", "component_id", "kept"]


@pytest.fixture
def folder(spark, tmp_path):
    """A benchmark of one made-up item."""
    documents(spark, [text(40, 900)]).select(F.col("doc_id").alias("item_id"), "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def corpus(spark):
    """Made-up documents: two languages of invented words, copies, a benchmark item inside a text, and texts without letters."""
    texts = [text(60, k) for k in range(30)] + [text(60, 3), f"{text(20, 50)} {text(40, 900)} {text(20, 51)}", "❤️ 123", None, ""]
    docs = documents(spark, texts).withColumn("lang", F.lit("xx"))
    return docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING})


def ids(docs) -> list[int]:
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("stage, gone", [
    (corpus_pipeline.keep_identified_languages, {32, 33, 34}), (corpus_pipeline.keep_one_of_each_group, {30}),
    (corpus_pipeline.drop_benchmark_passages, {31}), (corpus_pipeline.mix_to_target_weights, set())])
def test_a_stage_drops_what_it_should_and_keeps_all_columns(spark, folder, stage, gone):
    docs = corpus(spark)
    kept = stage(spark, docs, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns
    if stage is corpus_pipeline.mix_to_target_weights:
        assert set(ids(kept)) <= set(ids(docs)) and kept.columns[len(docs.columns):] == ["_shard", "_turn"]
    else:
        assert ids(kept) == [k for k in ids(docs) if k not in gone]
    given = {r.doc_id: r for r in docs.collect()}
    assert all(r[:len(docs.columns)] == given[r.doc_id] for r in kept.collect())


def test_marks_alone_are_no_letters(spark):
    rows = spark.createDataFrame([("❤️ 123",), ("́",), (None,), ("",), ("É1b",)], "text string")
    assert [r[0] for r in rows.select(letters(F.col("text"))).collect()] == [" ", " ", " ", " ", " é b "]
