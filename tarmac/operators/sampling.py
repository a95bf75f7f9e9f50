"""Exact-size seeded sampling, reproducible under any partitioning."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of the final band that is ranked exactly; the search narrows until the band fits.
BAND_ROWS = 1_000_000


def sample_size(fraction: float, rows: int) -> int:
    """round(fraction x rows), halves to even."""
    return int((Decimal(str(fraction)) * rows).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def draw_exact(df: DataFrame, fraction: float, seed: int, identity: str, flag: str = "drawn",
               band_rows: int = BAND_ROWS) -> DataFrame:
    """Flag exactly round(fraction x N) rows as drawn, without replacement.

    Each row gets the seeded 64-bit hash of its identity (a unique column); the drawn rows
    are those with the smallest (hash, identity) pairs. The cut-off pair is found with
    histograms of the hash's top bits (at most 65,536 buckets each), narrowing to one bucket
    until it holds at most ``band_rows`` rows, which are then ranked exactly. The result
    depends only on the seed and the identities, never on partitioning, and no row passes
    through the driver. Pass a materialised frame: it is scanned a few times.
    """
    n = df.count()
    k = sample_size(fraction, n)
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    if k >= n:
        return df.withColumn(flag, F.lit(True))
    h = F.xxhash64(F.lit(seed), F.col(identity))
    narrow = df.select(h.alias("_h"), F.col(identity).alias("_id"))
    need = k
    region: Column = F.lit(True)
    for shift in (48, 32, 16, 0):
        bucket = F.shiftright("_h", shift)
        hist = (narrow.filter(region).groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
                .orderBy("_b").collect())
        seen = 0
        chosen, size = None, 0
        for row in hist:
            if seen + row["_n"] >= need:
                chosen, size = row["_b"], row["_n"]
                break
            seen += row["_n"]
        need -= seen
        region = region & (bucket == F.lit(chosen))
        if size <= band_rows or shift == 0:
            break
    cut = (narrow.filter(region).orderBy("_h", "_id").offset(need - 1).limit(1).collect())[0]
    t_hash, t_id = cut["_h"], cut["_id"]
    drawn = (h < F.lit(t_hash)) | ((h == F.lit(t_hash)) & (F.col(identity) <= F.lit(t_id)))
    return df.withColumn(flag, drawn)
