"""Which columns determine others: functional dependencies with the smallest sets of determining columns.

The search goes by size. No column, then single columns, then pairs are tried as determinants, and whatever
a smaller set determines is left out of larger ones. Rows that agree in a set and differ in a column refute a
dependency for good, so a sample can refute most candidates cheaply; only those that survive it are tested on
all rows, and only those that pass are reported.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialise, run_concurrently

SAMPLE_ROWS = 20_000


def _unrefuted(sample: np.ndarray, determinant: list[int]) -> np.ndarray:
    """Which columns of a table of value codes don't vary among rows that agree in some columns."""
    rows = sample[np.lexsort(sample[:, determinant].T)] if determinant else sample
    same = (rows[1:, determinant] == rows[:-1, determinant]).all(axis=1)
    return ~(same[:, None] & (rows[1:] != rows[:-1])).any(axis=0)


def _spreads(rows: DataFrame, determinant: tuple[str, ...], dependents: list[str]) -> DataFrame:
    """Per group of a determinant the least and greatest hash of each dependent; a null is a value.

    Hashes of 64 bits are compared, because Spark would sort all rows to find the least text.
    """
    hashes = [F.xxhash64(F.col(f"`{d}`").isNull(), F.col(f"`{d}`")) for d in dependents]
    return rows.groupBy(*determinant).agg(*[F.min(h).alias(f"_low{k}") for k, h in enumerate(hashes)],
                                          *[F.max(h).alias(f"_high{k}") for k, h in enumerate(hashes)])


def _test(rows: DataFrame, determinant: tuple[str, ...], dependents: list[str]) -> tuple[int, list[str]]:
    """(distinct values of the determinant, the dependents it determines) over all rows."""
    found = _spreads(rows, determinant, dependents).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(f"_low{k}") != F.col(f"_high{k}")).alias(f"_broken{k}") for k in range(len(dependents))]).first()
    return found["n"], [d for k, d in enumerate(dependents) if not found[f"_broken{k}"]]


def column_dependencies(df: DataFrame, columns: int = 2, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(dependent, determinant, determinant_values) for every minimal set of at most ``columns`` columns that determines another.

    The determinant's names are joined by commas, in order; it is empty for a column with one value throughout. The
    sample, of ``sample_rows`` at most, holds whole groups of the column with most values, since rows that agree
    in little refute little. An empty table supports no dependency.
    """
    rows = materialise(df.distinct(), "distinct-rows")
    names = sorted(df.columns)
    counts = rows.agg(F.count("*").alias("_rows"), *[F.approx_count_distinct(c).alias(c) for c in names]).first()
    schema = "dependent string, determinant string, determinant_values bigint"
    if not counts["_rows"]:
        return df.sparkSession.createDataFrame([], schema)
    widest = max(names, key=lambda c: counts[c])
    drawn = rows.select(*names).orderBy(F.xxhash64(widest), widest).limit(sample_rows).toPandas()  # a bounded sample
    codes = np.column_stack([pd.factorize(drawn[c], use_na_sentinel=False)[0] for c in names])

    found: dict[str, list[tuple[str, ...]]] = {c: [] for c in names}
    report = []
    for size in range(columns + 1):
        tasks = {}
        for chosen in combinations(range(len(names)), size):
            determinant = tuple(names[k] for k in chosen)
            smaller = [set(other) for c in determinant for other in found[c]]
            if any(other <= set(determinant) for other in smaller):
                continue  # one of its columns follows from the others
            holds = _unrefuted(codes, list(chosen))
            open_ones = [c for k, c in enumerate(names) if holds[k] and k not in chosen and not any(set(d) <= set(determinant) for d in found[c])]
            if open_ones:
                tasks[determinant] = lambda d=determinant, o=open_ones: _test(rows, d, o)
        for determinant, (values, dependents) in run_concurrently(tasks).items():
            for c in dependents:
                found[c].append(determinant)
                report.append((c, ", ".join(determinant), int(values)))
    return df.sparkSession.createDataFrame(report, schema)
