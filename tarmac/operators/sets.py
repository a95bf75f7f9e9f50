"""Unions of sources and merging of dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.dedupe import dedupe_by_key


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping repeats; every frame must have the same names."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_members(sources: Sequence[tuple[str, DataFrame]], keys: Sequence[str],
                  attributes: Sequence[str], source_col: str | None = "source") -> DataFrame:
    """One member per key across sources: the first source holding the key wins, then the
    smallest attribute tuple within it. ``source_col`` names the source that supplied it."""
    tagged = []
    for rank, (name, df) in enumerate(sources):
        tagged.append(df.select(*keys, *attributes, F.lit(rank).alias("_rank"), F.lit(name).alias("_source")))
    merged = dedupe_by_key(union_sources(tagged), keys, [*attributes, "_source"], priority="_rank")
    out = merged.drop("_rank")
    if source_col:
        return out.withColumnRenamed("_source", source_col)
    return out.drop("_source")


# Most copies one generated row expands to in one step of ``replicate``.
REPLICATE_CHUNK = 1_000_000


def replicate(df: DataFrame, count: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (rows with a count of 0 or less vanish).

    A large count is first split into chunks of at most ``chunk`` copies, and the chunks are
    spread over tasks before they are expanded, so one row with a huge count never expands
    in a single task.
    """
    cols = [c for c in df.columns if c != count]
    chunks = (df.filter(F.col(count) > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         F.floor((F.col(count) - 1) / chunk).cast("bigint"))))
              .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col(count) - F.col("_chunk") * chunk)))
    spread = chunks.repartition(F.xxhash64(F.col("_chunk"), *[F.col(c) for c in cols]))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))))
            .select(*cols))
