"""Removing lines that many documents share, by compressed keep bitmaps instead of rewritten texts.

Only native DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialise

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROW = ["doc_id", "_text_hash"]
_KEY = ["key", "key2"]


def text_lines(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: the line without outer white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _UPPER, _UPPER.lower())


def is_kept(bitmap: Column, position: Column) -> Column:
    """Whether the bitmap keeps the line at a 0-based position."""
    word = F.coalesce(F.element_at(bitmap, F.floor(position / 64).cast("int")), F.lit(-1).cast("bigint"))
    return F.getbit(word, F.pmod(position, F.lit(64)).cast("int")) == 1


def kept_text(text: Column, bitmap: Column) -> Column:
    """The text without the lines that its bitmap drops."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(text_lines(text), lambda _, i: is_kept(bitmap, i))
    return F.when(bitmap.isNull(), whole).otherwise(F.array_join(lines, "\n"))


def sorted_lines(texts: DataFrame) -> DataFrame:
    """The non-empty lines of ``texts`` as hashes, in ranges sorted by line, document and position.

    ``is_first`` marks a line's first occurrence in each document.
    """
    lines = (texts.select(*_ROW, F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
             .withColumn("line", line_key(F.col("line"))).where("line != ''")
             .select(*_ROW, "position", F.xxhash64("line").alias("key"), F.hash("line").alias("key2")))
    in_document = Window.partitionBy(*_KEY, *_ROW).orderBy("position")
    return (lines.repartitionByRange(*_KEY, *_ROW).withColumn("range", F.spark_partition_id())
            .withColumn("is_first", F.row_number().over(in_document) == 1))


def with_keep_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Add ``n_dropped`` and ``keep_bitmap`` to ``docs`` (columns doc_id and text), dropping lines found in many documents.

    A non-empty key (see ``line_key``) found in at least ``min_documents`` documents loses all its
    lines, or all but the first by document and position with ``keep_first``. The bitmap maps the
    number of a run of 64 lines to a word with a 1 for each kept line; runs without a dropped line
    are left out, and a document that keeps everything has a null bitmap.

    Hashes of the lines are dealt out in ranges and sorted by document and position there, so that each document's first
    occurrence streams by. A very common line lies in several ranges. Each leaves one row per line with its number of
    documents and first occurrence; they are added up and go back to the ranges that have the line. Rows with the same
    doc_id and text count as one document; a null doc_id is an id like any other. An empty table gives an empty result.
    """
    texts = docs.withColumn("_text_hash", F.xxhash64("text"))
    lines = materialise(sorted_lines(texts), "lines")
    parts = lines.where("is_first").groupBy("range", *_KEY).agg(
        F.count("*").alias("documents"), F.min(F.struct(*_ROW, "position")).alias("first"))
    common = parts.groupBy(*_KEY).agg(F.sum("documents").alias("documents"), F.min("first").alias("first"),
                                      F.collect_set("range").alias("ranges")).where(F.col("documents") >= min_documents)
    dropped = lines.join(common.select(*_KEY, "first", F.explode("ranges").alias("range")), ["range", *_KEY])
    if keep_first:
        dropped = dropped.where(~F.struct(*_ROW, "position").eqNullSafe(F.col("first")))
    words = (dropped.groupBy(*_ROW, F.floor(F.col("position") / 64).cast("int").alias("run"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")))
    bitmaps = words.groupBy(*_ROW).agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("run", F.bitwise_not("bits")))).alias("keep_bitmap"))
    found = bitmaps.select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "n_dropped", "keep_bitmap")
    return (texts.drop("n_dropped", "keep_bitmap")
            .join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
            .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0))).drop("_text_hash", "_id", "_hash"))
