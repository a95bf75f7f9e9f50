"""Equi-joins: size-checked broadcasts, lookups, snowflake flattening and conflict removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
import weakref
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.columns import drop_incomplete
from tarmac.session import materialise

# Largest lookup that is broadcast to every task, in rows and in estimated bytes (rows times
# the schema's default row width); beyond it the join shuffles both sides and adaptive
# execution handles skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


# Known upper bounds on the rows of materialised frames, so size checks need no extra job.
_ROW_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def note_row_bound(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` holds at most ``rows`` rows (for example a counted checkpoint)."""
    _ROW_BOUNDS[df] = int(rows)
    return df


def derive_row_bound(derived: DataFrame, source: DataFrame) -> DataFrame:
    """A filter or projection of ``source`` holds no more rows than it."""
    if source in _ROW_BOUNDS:
        _ROW_BOUNDS[derived] = _ROW_BOUNDS[source]
    return derived


def _value_width(t: T.DataType) -> int:
    """Estimated bytes of one value (Spark's own estimates: 20 for text, 8 for longs)."""
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(t, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StructType):
        return sum(_value_width(f.dataType) for f in t.fields)
    if isinstance(t, (T.ArrayType, T.MapType)):
        return 100
    return 8


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the table is checked to hold at most ``max_rows`` rows.

    The row bound is lowered so the estimated size stays under ``BROADCAST_BYTE_LIMIT``. Only a
    recorded count (see ``note_row_bound``) proves a table small; any other is returned unhinted, and
    adaptive execution broadcasts it if it measures small at run time.
    """
    width = max(1, sum(_value_width(f.dataType) for f in df.schema.fields))
    max_rows = min(max_rows, BROADCAST_BYTE_LIMIT // width)
    bound = _ROW_BOUNDS.get(df)
    return F.broadcast(df) if bound is not None and bound <= max_rows else df


def enrich_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None,
                  max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Append a lookup's other columns by exact key; a row without a match gets nulls and stays."""
    lk = lookup_key or key
    other = [c for c in lookup.columns if c != lk]
    small = broadcast_if_small(lookup.select(F.col(lk).alias("_lk"), *other), max_rows)
    joined = df.join(small, df[key] == small["_lk"], "left")
    return joined.select(*[df[c] for c in df.columns], *[small[c] for c in other])


@dataclass
class Edge:
    """A foreign key to follow: ``fk`` in the current frame refers to ``key`` of ``parent``.

    ``take`` maps parent columns to the names they get in the flattened frame; a taken column
    may itself be the foreign key of a later edge.
    """

    fk: str
    parent: DataFrame
    take: Mapping[str, str]
    key: str = "id"
    max_rows: int = BROADCAST_ROW_LIMIT
    extra_keys: Sequence[tuple[str, str]] = field(default_factory=tuple)


def flatten_snowflake(root: DataFrame, edges: Sequence[Edge], how: str = "left") -> DataFrame:
    """Follow foreign keys in order, bringing each parent's columns alongside the root's.

    With ``how='left'`` an orphan or null key gives nulls and never drops a row; with
    ``how='inner'`` such rows vanish. Parents are broadcast when checked small, otherwise the
    join shuffles on the key. A repeated parent key repeats the row, as a join does.
    """
    out = root
    for i, e in enumerate(edges):
        pk = f"_pk{i}"
        cols = [F.col(e.key).alias(pk)] + [F.col(src).alias(dst) for src, dst in e.take.items()]
        extra = [F.col(pc).alias(f"_ek{i}_{j}") for j, (_, pc) in enumerate(e.extra_keys)]
        parent = broadcast_if_small(derive_row_bound(e.parent.select(*cols, *extra), e.parent), e.max_rows)
        cond = [out[e.fk] == parent[pk]] + [out[cc] == parent[f"_ek{i}_{j}"]
                                             for j, (cc, _) in enumerate(e.extra_keys)]
        out = out.join(parent, cond, how).drop(pk, *[f"_ek{i}_{j}" for j in range(len(e.extra_keys))])
    return out


def conflicting_keys(df: DataFrame, keys: Sequence[str], dependents: Sequence[str]) -> DataFrame:
    """Keys (all non-null) where any dependent column takes more than one distinct non-null value.

    Only "more than one" matters, so min != max answers it without counting distinct values;
    the aggregate is partial per task, so a hot key costs one row per task in the shuffle. Texts are
    compared by two 64-bit hashes, because Spark would sort all rows to find the least text.
    """
    src = drop_incomplete(df.select(*keys, *dependents), keys)
    aggs = []
    cond = F.lit(False)
    for d in dependents:
        text = isinstance(df.schema[d].dataType, T.StringType)
        values = [F.when(F.col(d).isNotNull(), F.xxhash64(F.lit(k), d)) for k in range(2)] if text else [F.col(d)]
        for k, value in enumerate(values):
            aggs += [F.min(value).alias(f"_min{k}_{d}"), F.max(value).alias(f"_max{k}_{d}")]
            cond = cond | (F.col(f"_min{k}_{d}") != F.col(f"_max{k}_{d}"))
    grouped = src.groupBy(*keys).agg(*aggs)
    return grouped.filter(cond).select(*keys)


def _written_conflicts(df: DataFrame, keys: Sequence[str], dependents: Sequence[str]) -> DataFrame:
    """The conflicting keys, written and counted: if they are few, no row is shuffled to meet them."""
    bad = materialise(conflicting_keys(df, keys, dependents), "conflicts")
    return broadcast_if_small(note_row_bound(bad, bad.count()))


def drop_conflicts(df: DataFrame, keys: Sequence[str], dependents: Sequence[str], among: DataFrame | None = None) -> DataFrame:
    """Remove every row at a conflicting key, the majority included.

    Conflicts are sought in ``df``, or in ``among`` if the same rows are cheaper to read there.
    """
    return df.join(_written_conflicts(df if among is None else among, keys, dependents), list(keys), "left_anti")


def conflict_details(df: DataFrame, keys: Sequence[str], dependents: Sequence[str]) -> DataFrame:
    """The distinct dependent combinations recorded at each conflicting key, sorted by key."""
    bad = _written_conflicts(df, keys, dependents)
    return (df.select(*keys, *dependents).join(bad, list(keys), "left_semi").distinct()
            .orderBy(*keys, *dependents))


def backfill_id(df: DataFrame, lookup: DataFrame, name: str, lookup_name: str, lookup_id: str,
                normalise=None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Give rows the id of the lookup row whose name matches theirs after ``normalise``.

    ``normalise`` maps a column to its comparable form (for example title case); a row with
    no match, or a null name, gets a null id. The lookup must hold one id per normalised name.
    """
    norm = normalise or (lambda c: c)
    ids = broadcast_if_small(lookup.select(norm(F.col(lookup_name)).alias("_bk"), F.col(lookup_id).alias("_bid")),
                             max_rows)
    joined = df.join(ids, norm(df[name]) == ids["_bk"], "left")
    return joined.drop("_bk").withColumnRenamed("_bid", lookup_id)
