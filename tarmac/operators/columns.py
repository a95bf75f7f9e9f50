"""Projections, renames, casts and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns in the given order, renaming them when a mapping of source to name is given."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, refusing unknown names (Spark's own drop ignores them silently)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*columns)


def exclude_values(df: DataFrame, column: str, value: object) -> DataFrame:
    """Remove rows whose column equals the value exactly; null values are kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of the columns (all by default); empty text and NaN are values."""
    return df.filter(reduce(Column.__and__, [F.col(c).isNotNull() for c in columns or df.columns]))


def normalize_header_name(name: str, renames: Mapping[str, str] | None = None) -> str:
    """Lower-case a header and replace each space by '_'; other punctuation is kept."""
    clean = name.lower().replace(" ", "_")
    return (renames or {}).get(clean, clean)


def normalized_headers(names: Sequence[str], renames: Mapping[str, str] | None = None) -> list[tuple[str, str]]:
    """(raw, clean) header pairs; two raw names giving one clean name is an error."""
    pairs = [(n, normalize_header_name(n, renames)) for n in names]
    seen: dict[str, str] = {}
    for raw, clean in pairs:
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both normalise to {clean!r}")
        seen[clean] = raw
    return pairs


def normalize_headers(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised header."""
    return df.toDF(*[clean for _, clean in normalized_headers(df.columns, renames)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unknown source names are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename unknown columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns in one projection; values that do not convert become null unless ``strict``."""
    out: list[Column] = []
    for c in df.columns:
        if c in types:
            out.append((F.col(c).cast(types[c]) if strict else F.col(c).try_cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def sort_rows(df: DataFrame, columns: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """Sort ascending on the columns; nulls go last by default (Spark alone puts them first)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in columns])
