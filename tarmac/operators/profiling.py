"""Profiling reports: sizes, schemas, missing values, cardinalities and frequencies.

Each report is a DataFrame. Per-column counts are computed in one pass with one aggregate
per column, and per-value counts by unpivoting to (column, value) pairs that are counted
with partial aggregation, so a frequent value costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tarmac.functions.text import as_text
from tarmac.operators.columns import drop_incomplete
from tarmac.session import materialise

# Fewest hash buckets per column for the first round of the top-k search (the default is
# at least the shuffle partition count, so the first round spreads over every task).
TOP_K_BUCKETS = 64


def table_shape(df: DataFrame) -> DataFrame:
    """One row: rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name as stored and simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def _per_column(df: DataFrame, exprs: dict[str, object], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with one column per source column into (column_name, value) rows."""
    names = list(exprs)
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(f"_c{i}") for i, e in enumerate(exprs.values())])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").alias(value_name))
                      for i, n in enumerate(names)])
    return agg.select(F.inline(pairs))


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells per column; empty text and sentinels are values."""
    return _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "null_cells")


def sentinel_cells(df: DataFrame, sentinel: str) -> DataFrame:
    """Cells per column whose text contains ``sentinel`` case-sensitively (numbers as text)."""
    return _per_column(df, {c: F.count_if(F.col(c).cast("string").contains(sentinel)) for c in df.columns},
                       "sentinel_cells")


def sentinel_counts(df: DataFrame, sentinel: str) -> DataFrame:
    """As ``sentinel_cells``, omitting columns with no such cell."""
    return sentinel_cells(df, sentinel).filter(F.col("sentinel_cells") > 0)


def unpivot_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) rows, one per cell, values as their plain text."""
    cols = list(columns or df.columns)
    return df.select(*[as_text(c, df.schema[c].dataType).alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")


def _unpivot_by_type(df: DataFrame, columns: Sequence[str]) -> list[tuple[DataType, DataFrame]]:
    """(column_name, value) rows of non-null cells, one frame per type of column, values as they are.

    Adding zero makes the two zeros of floating-point numbers one value.
    """
    by_type: dict[DataType, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType, []).append(c)
    plain = lambda c, t: (F.col(c) + F.lit(0.0).cast(t)).alias(c) if isinstance(t, (DoubleType, FloatType)) else F.col(c)
    return [(t, df.select(*[plain(c, t) for c in cols]).unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull()))
            for t, cols in by_type.items()]


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, rows) for every non-null value of the columns, values as their plain text.

    Values are counted as they are, and only the distinct ones are turned into text.
    """
    counted = [cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
               .select("column_name", as_text("value", t).alias("value"), "rows") for t, cells in _unpivot_by_type(df, list(columns or df.columns))]
    return reduce(DataFrame.unionByName, counted)


def _all_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, compared exactly; all-null columns give 0."""
    cols = list(columns or df.columns)
    counted = reduce(DataFrame.unionByName, [cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
                                             for _, cells in _unpivot_by_type(df, cols)])
    return (_all_columns(df, cols).join(F.broadcast(counted), "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog++ sketches.

    Cells are unpivoted to (column, value) pairs and sketched per column, so each task keeps
    one small sketch per column and only sketches are shuffled; values compare exactly, as in
    ``distinct_counts``. All-null columns give 0.
    """
    cols = list(df.columns)
    sketched = reduce(DataFrame.unionByName, [cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("estimate"))
                                              for _, cells in _unpivot_by_type(df, cols)])
    return (_all_columns(df, cols).join(F.broadcast(sketched), "column_name", "left")
            .select("column_name", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate")))


def distinct_key_count(df: DataFrame, keys: Sequence[str], name: str = "pairs") -> DataFrame:
    """Distinct key tuples, a null being a value of its own."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every distinct value of each column, null included once."""
    return unpivot_text(df, columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequencies of each non-null value of each column, largest first."""
    return value_frequencies(df, columns).orderBy("column_name", F.desc("rows"), "value")


def null_rows(df: DataFrame, checked: Sequence[str], shown: Sequence[str], label: str = "empty_column") -> DataFrame:
    """Rows with a null in any checked column, labelled with the first such column."""
    first = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked])
    return df.withColumn(label, first).filter(F.col(label).isNotNull()).select(label, *shown)


def duplicate_surplus(df: DataFrame) -> DataFrame:
    """One row per group of identical rows with more than one copy: the group and its surplus."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).withColumn("surplus", F.col("_n") - 1).drop("_n"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Surplus copies of identical rows: three equal rows count 2."""
    return duplicate_surplus(df).agg(F.coalesce(F.sum("surplus"), F.lit(0)).cast("bigint").alias("surplus"))


def grouped_distinct_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                            names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values of each column per key; rows with a null key part are left out."""
    out_names = list(names or [f"n_{c}" for c in columns])
    return (drop_incomplete(df, keys).groupBy(*keys)
            .agg(*[F.count_distinct(c).alias(n) for c, n in zip(columns, out_names)]))


def dependency_violations(counts: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Keys where any of the distinct counts exceeds 1."""
    cond = None
    for c in count_columns:
        cond = (F.col(c) > 1) if cond is None else (cond | (F.col(c) > 1))
    return counts.filter(cond)


def top_values(df: DataFrame, k: int = 1000, columns: Sequence[str] | None = None,
               buckets: int | None = None) -> DataFrame:
    """The k most frequent values per column (as text, nulls left out), ties by value.

    Ranked in two rounds: first within (column, hash bucket of the value), keeping each
    bucket's top k, then per column. A value rarer than the k-th of any one bucket can't be among the column's
    top k, so few more than k rows per column are left to rank, however many buckets there are.
    """
    if buckets is None:
        buckets = max(TOP_K_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    freq = value_frequencies(df, columns).withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    order = [F.desc("rows"), F.asc("value")]
    first = freq.withColumn("_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*order)))
    survivors = materialise(first.filter(F.col("_r") <= k).drop("_b"), "top-values")
    least = survivors.filter(F.col("_r") == k).groupBy("column_name").agg(F.max("rows").alias("_least"))  # a row per column at most
    survivors = survivors.join(F.broadcast(least), "column_name", "left").filter(F.col("rows") >= F.coalesce("_least", F.lit(0)))
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("rows").cast("bigint").alias("rows"))


def preview(df: DataFrame, position: str, n: int = 5) -> DataFrame:
    """The first n rows in stored order, by a 1-based position column."""
    return df.filter(F.col(position) <= n).orderBy(position)


def profile_columns(df: DataFrame, sentinel: str) -> DataFrame:
    """Per column: type, null cells, exact distinct non-null values, sentinel cells and table rows."""
    spark = df.sparkSession
    types = spark.createDataFrame([(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
                                  "column_name string, data_type string, _pos int")
    exprs = {}
    for c in df.columns:
        exprs[f"n|{c}"] = F.count_if(F.col(c).isNull())
        exprs[f"s|{c}"] = F.count_if(F.col(c).cast("string").contains(sentinel))
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[e.alias(f"_e{i}") for i, e in enumerate(exprs.values())])
    keys = list(exprs)
    per_col = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_e{keys.index('n|' + c)}").cast("bigint").alias("null_cells"),
                 F.col(f"_e{keys.index('s|' + c)}").cast("bigint").alias("sentinel_cells"),
                 F.col("_rows").cast("bigint").alias("rows"))
        for c in df.columns])))
    distinct = distinct_counts(df)
    return (types.join(F.broadcast(per_col), "column_name").join(F.broadcast(distinct), "column_name")
            .orderBy("_pos")
            .select("column_name", "data_type", "null_cells", "distinct_values", "sentinel_cells", "rows"))
