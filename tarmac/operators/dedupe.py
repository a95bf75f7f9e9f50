"""Deduplication: whole rows, or one row per key chosen reproducibly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small, note_row_bound
from tarmac.session import materialise

# Most groups of repeated rows that every task gets a list of, at 24 bytes each.
REPEATED_GROUP_LIMIT = 4_000_000


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that rows share if they are equal in ``columns`` (nulls equal), and otherwise don't.

    Comparing rows by them moves 16 bytes a row, however wide it is.
    """
    # A hash skips nulls, so which columns are null is hashed too.
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(k), *columns, *nulls).alias(f"_digest{k}") for k in range(2)]


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, keep_first: str | None = None,
                  max_groups: int = REPEATED_GROUP_LIMIT) -> DataFrame:
    """Keep one of each group of identical rows (nulls equal).

    With ``keep_first`` the surviving row carries the smallest value of that column (its first
    position in source order, unique); the column is not part of what makes rows identical. Repeats are then found
    by two hashes of each row, so rows stay where they are unless more than ``max_groups`` groups repeat. The
    aggregation is partial per task, so a group of many copies shuffles one row per task.
    """
    cols = list(columns or [c for c in df.columns if c != keep_first])
    if keep_first is None:
        return df.select(*cols).distinct()
    names = ["_digest0", "_digest1"]
    groups = df.select(*row_digest(cols), keep_first).groupBy(*names).agg(F.min(keep_first).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = materialise(groups.where("_n > 1").drop("_n"), "repeated")
    found = repeated.count()
    if found > max_groups:
        return df.groupBy(*cols).agg(F.min(keep_first).alias(keep_first))
    firsts = broadcast_if_small(note_row_bound(repeated, found), max_groups)
    marked = df.select(*cols, keep_first, *row_digest(cols)).join(firsts, names, "left")
    return marked.where(F.col("_first").isNull() | (F.col("_first") == F.col(keep_first))).select(*cols, keep_first)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                  priority: str | None = None) -> DataFrame:
    """One row per key: the smallest (priority, attributes...) tuple, taken as one whole row.

    Strings order by code point. Without attributes this is a plain distinct of the keys.
    Spark sorts rows to find the least of them, so repeats go first, which needs no sort. Dealing the rest out by key
    keeps the planner from merging both steps into one.
    """
    if not attributes and priority is None:
        return df.select(*keys).distinct()
    fields = ([priority] if priority else []) + list(attributes)
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    grouped = df.select(*keys, *fields).distinct().repartition(*keys).groupBy(*keys).agg(best)
    return grouped.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
