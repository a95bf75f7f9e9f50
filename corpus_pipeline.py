"""From raw documents to token files: language filter, deduplication, decontamination, mixing, encoding.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read again for
the next one. ``folder`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import find_benchmark_passages
from tarmac.llm.language_id import identify_languages
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.queries import encoded_documents, language_model
from tarmac.llm.source_mix import draw_mix, plan_mix, shuffled_locally, word_count
from tarmac.session import materialise
from tarmac.sources.tables import read_table


def _renamed(docs: DataFrame, columns: Iterable[str] = ()) -> tuple[DataFrame, list[Column]]:
    """The documents with a prefix on all columns but ``columns``, so that a stage can add its own, and how to undo that."""
    names = {c: c if c in columns else f"_own_{c}" for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the classifier is sure enough of.

    A null or empty text, or one without letters, has no language and goes. Repeated rows are judged alike;
    an empty table stays empty.
    """
    renamed, columns = _renamed(docs, ["text"])
    return identify_languages(renamed, language_model(docs)).where("NOT rejected").select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near-duplicates; one row of those that repeat an id, or lack one and repeat a text.

    A null or empty text is like no other and stays; an empty table stays empty.
    """
    others = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    name = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    return (docs.join(others, "doc_id", "left_anti").withColumn("_name", name).dropDuplicates(["doc_id", "_name"])
            .select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark.

    A null or empty text holds none and stays. All rows of an id go if one of them holds an item; rows without an id
    stay. An empty table stays empty.
    """
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in shards that are shuffled locally; ``_shard`` and ``_turn`` keep their order.

    A null source is a source of its own. Null and empty texts have no words and follow their source, and rows
    that repeat an id and a size are taken together. An empty table gives an empty mix.
    """
    renamed, columns = _renamed(docs, ["doc_id", "source"])
    sized = renamed.withColumn("size", word_count(F.col("_own_text")))
    mix = draw_mix(sized, plan_mix(sized.select("doc_id", "source", "size")))
    return shuffled_locally(mix).select(*columns, F.col("shard").alias("_shard"), F.col("turn").alias("_turn"))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in wavelet matrix files, in the order of the mix, and where each document lies in them.

    A null text is an empty one, which has an end token alone. An empty table gives an empty list.
    """
    return encoded_documents(docs, order=("_shard", "_turn"))


STAGES = [
    ("identify languages", keep_identified_languages),
    ("drop near-duplicates", keep_one_of_each_group),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mix sources", mix_to_target_weights),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), "stage")
    return docs
