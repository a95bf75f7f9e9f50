"""Row identity, stored order and dense ordered keys computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small, note_row_bound
from tarmac.session import checkpoint_dir, materialise

# monotonically_increasing_id() keeps the record's index within its partition in the lower
# 33 bits (and the partition index above them).
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_stored_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add each row's 1-based position in stored order: files by path, then rows within a file.

    ``df`` must come straight from a Parquet read, because the position is taken from the
    scan's file metadata; it does not depend on how Spark splits or schedules the files.
    """
    files = df.inputFiles()
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(name, row + 1)
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", row)
    sizes = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per input file: bounded by the file listing, which the driver already holds.
    joined = tagged.join(broadcast_if_small(note_row_bound(offsets, len(files))), "_file")
    return joined.withColumn(name, F.col("_offset") + F.col("_row") + 1).drop("_file", "_row", "_offset")


def dense_keys(df: DataFrame, order_by: Sequence[Column | str], key: str = "key",
               within: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ascending ``order_by`` order (restarting per ``within`` group).

    Rows are range-partitioned and sorted, so no single task ever holds all rows; each row
    is written, with its partition and its index in the sorted partition, to a table in the
    session's shared checkpoint folder, which fixes the partition boundaries and survives the
    loss of an executor. Each row's key is its index plus the sizes of the earlier partitions
    (of the same group), taken from a table with one row per partition and group. Ties are numbered in an arbitrary but fixed
    order; add a unique column to ``order_by`` to make keys reproducible across runs.
    """
    checkpoint_dir(df.sparkSession)
    group_cols = [F.col(c) for c in within]
    order_cols = group_cols + _cols(order_by)
    # Without a fixed count, adaptive execution merges neighbouring ranges by measured size, so
    # a small dimension is not spread over every shuffle partition; merged ranges stay in order.
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols))
    ranged = ranged.sortWithinPartitions(*order_cols)
    # Each row's partition and index within it are taken in the task that sorted it and are
    # stored with the row, so the written table needs no order to be read back.
    rid = F.monotonically_increasing_id()
    tagged = materialise(ranged.withColumn("_part", F.spark_partition_id().cast("bigint"))
                         .withColumn("_idx", rid.bitwiseAND(F.lit(_ROW_MASK))), "numbered")
    gkeys = ["_part", *within]
    sizes = tagged.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_start"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group; written, so that the planner knows its size.
    offsets_df = materialise(sizes.select(*[F.col(c).alias(f"_g_{c}") for c in gkeys], "_start",
                                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")), "offsets")
    cond = [tagged["_part"] == offsets_df["_g__part"]] + [
        tagged[c].eqNullSafe(offsets_df[f"_g_{c}"]) for c in within]
    joined = tagged.join(offsets_df, cond).drop(*[f"_g_{c}" for c in gkeys])
    keyed = joined.withColumn(key, (F.col("_off") + F.col("_idx") - F.col("_start") + 1).cast("bigint"))
    return note_row_bound(keyed.drop("_part", "_idx", "_start", "_off"), tagged.count())


def first_seen_ids(df: DataFrame, value: str, position: str, id_col: str = "id",
                   first_col: str = "first_position", keep_nulls: bool = False) -> DataFrame:
    """Number each distinct value by its first position in source order (1 = seen earliest)."""
    src = df if keep_nulls else df.filter(F.col(value).isNotNull())
    firsts = src.groupBy(value).agg(F.min(position).alias(first_col))
    return dense_keys(firsts, [first_col], key=id_col)
