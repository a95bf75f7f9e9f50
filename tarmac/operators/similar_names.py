"""Names a few characters apart, found without comparing all with each other.

Two texts are at most k edits apart only if deleting up to k characters from each can give the same text.
So every name is joined by its shortened forms, and only names that meet there are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shorter(text: Column) -> Column:
    """A text and all forms of it that lack one character."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.when(F.length(text) > 0, F.array_append(cut, text)).otherwise(F.array(text))


def similar_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs a < b of different texts in the first column of ``names`` that at most ``edits`` single-character edits turn into each other."""
    forms = names.select(F.col(names.columns[0]).alias("name")).where("name IS NOT NULL").distinct().withColumn("form", F.col("name"))
    for _ in range(edits):
        forms = forms.withColumn("form", F.explode(_shorter(F.col("form")))).distinct()
    return (forms.alias("x").join(forms.alias("y"), F.expr("x.form = y.form AND x.name < y.name"))
            .select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()
            .where(F.levenshtein("a", "b", edits) >= 0))


def suggest_repairs(rows: DataFrame, name: str, place: Sequence[str], edits: int = 2) -> DataFrame:
    """Similar names that occur at the same place: the rarer one is suspect, the other suggested.

    Equally frequent names are in text order. Rows count whether or not they have a place; a place with a null
    part is none.
    """
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count("*").alias("n"))
    filed = rows.select(F.col(name).alias("name"), F.struct(*place).alias("place")).dropna(subset=["name"]).where(
        " AND ".join(f"place.{c} IS NOT NULL" for c in place)).distinct()
    pairs = similar_names(counts, edits)
    shared = (filed.withColumnRenamed("name", "a").join(pairs, "a").join(filed.withColumnRenamed("name", "b"), ["place", "b"])
              .groupBy("a", "b").agg(F.count("*").alias("shared")))
    both = (shared.join(counts.select(F.col("name").alias("a"), F.col("n").alias("n_a")), "a")
            .join(counts.select(F.col("name").alias("b"), F.col("n").alias("n_b")), "b"))
    ordered = F.array_sort(F.array(F.struct(F.col("n_a").alias("n"), F.col("a").alias("name")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("name"))))
    return both.withColumn("pair", ordered).select(
        F.col("pair")[0]["name"].alias("suspect"), F.col("pair")[1]["name"].alias("suggested"), F.col("pair")[0]["n"].alias("suspect_count"),
        F.col("pair")[1]["n"].alias("suggested_count"), "shared")
