"""The corpus jobs: each applies one operator to the ``documents`` table of a folder.

Every job is a function ``(spark, folder) -> DataFrame`` and reads ``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common_lines import kept_text, text_lines, with_keep_bitmaps
from tarmac.llm.cross_entropy import score_documents, train_bigram_models
from tarmac.llm.decontamination import find_benchmark_passages
from tarmac.llm.fingerprints import fingerprint, fingerprint_text, likeness, with_next_text
from tarmac.llm.language_id import LanguageModel, identify_languages, train_language_model
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.secrets import scan_secrets
from tarmac.llm.similarity_join import join_similar_documents
from tarmac.llm.source_mix import draw_mix, plan_mix, planned_documents, word_count
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.operators.joins import broadcast_if_small, note_row_bound
from tarmac.session import materialise, scratch_path
from tarmac.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 percent of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are linked by having at least 80 percent of their five-word shingles in common."""
    return join_similar_documents(read_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that ends like the next document begins.

    The edit replaces the last quarter of the text; the likeness of both versions, and that of the
    document and its successor, show how far a fingerprint tells edits from other texts.
    """
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"),
                      F.substring("next_text", F.lit(1), quarter))
    rows = (with_next_text(read_table(spark, folder, "documents")).withColumn("edited", edited)
            .withColumn("edited_sums", fingerprint(F.col("edited"))))
    return rows.select(
        "doc_id", length.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("sums")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next_sums")).alias("near_next"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has, how many go because ten documents share them, and a digest of the rest."""
    docs = with_keep_bitmaps(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"), "n_dropped",
                       F.sha2(kept_text(F.col("text"), F.col("keep_bitmap")), 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Credentials in every document; ``tokenizers`` is the folder of vocabularies, by default TOKENIZER_DIR."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken", tokenizers)
    return scan_secrets(read_table(spark, folder, "documents"), ranks)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the corpus, read back from the files written for it."""
    return encoded_documents(read_table(spark, folder, "documents"), tokenizers)


def encoded_documents(docs: DataFrame, tokenizers: str | None = None, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write token files for ``docs``, in the order of some columns, to the shared folder and list the documents found in them."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, vocabulary_file("byte_bpe_50k.json", tokenizers).decode(), path, order=order)
    return read_token_files(docs.sparkSession, path)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read by the driver and sent along with the tasks."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table, whole or cut up, with the share found."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them at most."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def language_model(docs: DataFrame) -> LanguageModel | None:
    """A model trained on the labelled documents that aren't held out."""
    return train_language_model(docs.select("doc_id", "text", "lang").where(~is_held_out(F.col("doc_id"))))


def is_held_out(doc_id: Column) -> Column:
    """The third of the documents, by a checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    docs = materialise(read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    plan = plan_mix(docs)
    taken = draw_mix(docs, plan).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("source").alias("_from")).agg(
        F.count_distinct("run").alias("runs"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size")) & F.col("source").eqNullSafe(F.col("_from"))
    return planned_documents(docs, plan).drop("_source").join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("runs", F.lit(0))).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    good = materialise(good, "targets")
    good = broadcast_if_small(note_row_bound(good, good.count()))  # a short list needn't shuffle the texts
    return score_documents(docs, train_bigram_models(docs.join(good, "doc_id", "left")))
