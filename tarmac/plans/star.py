"""The star schema: conformed rows, five dimensions with surrogate keys, and the accident fact.

Both feeds are conformed once (title-cased text, one set of names and types), and every
dimension and the fact are built from that one frame. Dimensions hold the members observed
in the rows (plus the whole vehicle catalogue); members with the same natural key from two
sources are one member whose attributes come from the first source. Surrogate keys number
members 1..N in natural-key order with ``dense_keys``, so no step sorts all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import domain
from tarmac.functions import parse_date_any, parse_time_of_day, quantize, title_case
from tarmac.operators.dedupe import dedupe_by_key
from tarmac.operators.joins import broadcast_if_small, derive_row_bound
from tarmac.operators.keys import dense_keys
from tarmac.operators.sets import union_sources
from tarmac.plans.cleaning import POSITION
from tarmac.plans.model import STAR
from tarmac.session import run_concurrently

SOURCE = "source"
SOURCE_RANK = "_src"
LAT_KEY, LON_KEY = "_lat", "_lon"

# Conformed names of the four columns whose names change.
CONFORMED_RENAMES = {"accident_date": "date", "light_conditions": "light",
                     "weather_conditions": "weather", "road_surface_conditions": "road_surface"}
CONFORMED_COLUMNS = [CONFORMED_RENAMES.get(c, c) for c in domain.PREPARED_COLUMNS]

CONDITIONS_KEY = ["weather", "road_surface", "light"]
ROAD_KEY = ["junction_detail", "road_type", "speed_limit"]
TIME_KEY = ["time", "date"]
TIME_ATTRS = ["part_of_day", "day_of_week", "season"]
LOCATION_ATTRS = ["urban_or_rural_area", "local_authority", "police_force", "country", "population"]
VEHICLE_ATTRS = ["capacity", "wheels", "category"]

DIMENSIONS = ["dim_conditions", "dim_location", "dim_road", "dim_time", "dim_vehicle"]
STAR_TABLES = DIMENSIONS + ["fact_accident"]

# Fact number order: the five keys and the measures, then the row's source and position so
# that equal facts still get reproducible keys.
FACT_ORDER = ["time_tk", "location_tk", "conditions_tk", "vehicle_tk", "road_tk",
              "number_of_casualties", "number_of_vehicles", "accident_severity", SOURCE_RANK, POSITION]
FACT_COLUMNS = ["accidents_tk", "number_of_casualties", "number_of_vehicles", "accident_severity",
                "time_tk", "location_tk", "conditions_tk", "vehicle_tk", "road_tk"]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def align_types(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """An already processed feed brought to the prepared names and types; bad values become null.

    Dates are parsed month/day/year or year-month-day, times become 'HH:mm:ss', numbers are
    cast, and text is kept exactly as given. Columns in ``keep`` come along unchanged.
    """
    types = dict(f.split(" ", 1) for f in (p.strip() for p in domain.PREPARED_DDL.split(",")))
    cols = []
    for name in domain.PREPARED_COLUMNS:
        c = F.col(name)
        if name == "accident_date":
            cols.append(parse_date_any(c).alias(name))
        elif name == "time":
            cols.append(parse_time_of_day(c).alias(name))
        elif types[name] == "string":
            cols.append(c.cast("string").alias(name))
        else:
            cols.append(c.try_cast(types[name]).alias(name))
    return extract.select(*cols, *([POSITION] if POSITION in extract.columns else []), *keep)


def conform(rows: DataFrame, source: str, rank: int, keep: Sequence[str] = ()) -> DataFrame:
    """Prepared-shape rows title-cased and renamed to the conformed names, tagged with a source; ``keep`` as above."""
    strings = set(_string_columns(rows.select(*domain.PREPARED_COLUMNS)))
    cols = [F.lit(source).alias(SOURCE)]
    for name in domain.PREPARED_COLUMNS:
        c = title_case(name) if name in strings else F.col(name)
        cols.append(c.alias(CONFORMED_RENAMES.get(name, name)))
    pos = F.col(POSITION) if POSITION in rows.columns else F.lit(None).cast("bigint")
    return rows.select(*cols, F.lit(rank).alias(SOURCE_RANK), pos.cast("bigint").alias(POSITION), *keep)


def conform_sources(prepared: DataFrame, extract: DataFrame | None = None) -> DataFrame:
    """Prepared reports, then (optionally) the aligned extract, conformed and united with repeats."""
    frames = [conform(prepared, "reports", 0)]
    if extract is not None:
        frames.append(conform(align_types(extract), "extract", 1))
    return union_sources(frames)


def conditions_members(cr: DataFrame) -> DataFrame:
    return cr.select(*CONDITIONS_KEY).dropna().distinct()


def road_members(cr: DataFrame) -> DataFrame:
    return cr.select(*ROAD_KEY).dropna().distinct()


def time_members(cr: DataFrame) -> DataFrame:
    members = dedupe_by_key(cr.dropna(subset=TIME_KEY), TIME_KEY, TIME_ATTRS, priority=SOURCE_RANK)
    return members.select("time", "part_of_day", "date", "day_of_week", "season")


def with_location_key(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.withColumn(LAT_KEY, quantize(lat)).withColumn(LON_KEY, quantize(lon))


def validity_columns(start: str = domain.VALIDITY_START) -> dict[str, F.Column]:
    """Constant validity of an initial load: current, from ``start``, with no end."""
    return {"date_from": F.lit(start).cast("timestamp_ntz"),
            "date_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True)}


def country_ids(countries: DataFrame) -> DataFrame:
    """Seeded country ids by title-cased name."""
    return countries.select(title_case("name").alias("_cname"), F.col("country_id").cast("int").alias("country_id"))


def location_members(cr: DataFrame, countries: DataFrame) -> DataFrame:
    """Location members keyed by five-decimal coordinates, with the hidden decimal keys."""
    keyed = with_location_key(cr).dropna(subset=[LAT_KEY, LON_KEY])
    members = dedupe_by_key(keyed, [LAT_KEY, LON_KEY], LOCATION_ATTRS, priority=SOURCE_RANK)
    ids = broadcast_if_small(country_ids(countries))
    with_ids = members.join(ids, title_case(members["country"]) == ids["_cname"], "left").drop("_cname")
    return with_ids.select(
        LAT_KEY, LON_KEY, F.col(LAT_KEY).cast("double").alias("latitude"),
        F.col(LON_KEY).cast("double").alias("longitude"), "urban_or_rural_area", "local_authority",
        "police_force", "country_id", "country", "population").withColumns(validity_columns())


def vehicle_members(cr: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Catalogue types (preferred) and types seen in the rows, title-cased, one per type."""
    seen = cr.select("vehicle_type", "capacity", "wheels", "category", (F.col(SOURCE_RANK) + 1).alias("_prio"))
    frames = [seen]
    if catalog is not None:
        frames.insert(0, catalog.select(title_case("vehicle_type").alias("vehicle_type"),
                                        F.col("capacity").cast("int"), F.col("wheels").cast("int"),
                                        title_case("category").alias("category"), F.lit(0).alias("_prio")))
    members = dedupe_by_key(union_sources(frames).dropna(subset=["vehicle_type"]),
                            ["vehicle_type"], VEHICLE_ATTRS, priority="_prio").drop("_prio")
    return members.select("vehicle_type", *VEHICLE_ATTRS)


@dataclass(frozen=True)
class DimSpec:
    """How a dimension is keyed: its surrogate key, its natural key (as stored) and the
    conformed-row columns that match it."""

    name: str
    tk: str
    order: tuple[str, ...]
    match: tuple[str, ...]


# Dimensions that grow with the rows come last: rows that are shuffled to meet them then hold keys instead of texts.
DIM_SPECS = {
    "dim_conditions": DimSpec("dim_conditions", "conditions_tk", tuple(CONDITIONS_KEY), tuple(CONDITIONS_KEY)),
    "dim_road": DimSpec("dim_road", "road_tk", tuple(ROAD_KEY), tuple(ROAD_KEY)),
    "dim_vehicle": DimSpec("dim_vehicle", "vehicle_tk", ("vehicle_type",), ("vehicle_type",)),
    "dim_time": DimSpec("dim_time", "time_tk", tuple(TIME_KEY), tuple(TIME_KEY)),
    "dim_location": DimSpec("dim_location", "location_tk", (LAT_KEY, LON_KEY), (LAT_KEY, LON_KEY)),
}


def dimension_members(cr: DataFrame, catalog: DataFrame | None, countries: DataFrame) -> dict[str, DataFrame]:
    """Unnumbered members of the five dimensions (location with its hidden decimal keys)."""
    return {
        "dim_conditions": conditions_members(cr),
        "dim_location": location_members(cr, countries),
        "dim_road": road_members(cr),
        "dim_time": time_members(cr),
        "dim_vehicle": vehicle_members(cr, catalog),
    }


def number_dimension(name: str, members: DataFrame, offset: int = 0) -> DataFrame:
    """Members numbered offset+1.. in natural-key order, surrogate key first (hidden keys kept)."""
    spec = DIM_SPECS[name]
    keyed = dense_keys(members, list(spec.order), key=spec.tk)
    shifted = keyed.withColumn(spec.tk, F.col(spec.tk) + F.lit(offset)) if offset else keyed
    return derive_row_bound(shifted.select(spec.tk, *members.columns), keyed)


def public(name: str, numbered: DataFrame) -> DataFrame:
    """A dimension with exactly its declared columns."""
    return derive_row_bound(numbered.select(*_star(name).names), numbered)


def with_match_keys(name: str, dim: DataFrame) -> DataFrame:
    """A stored dimension with the columns conformed rows match on (location gets decimal keys)."""
    if name == "dim_location" and LAT_KEY not in dim.columns:
        return with_location_key(dim)
    return dim


def _star(name: str):
    for t in STAR:
        if t.name == name:
            return t
    raise KeyError(name)


@dataclass
class Star:
    """The five dimensions and the fact, plus key maps from natural keys to surrogate keys."""

    tables: dict[str, DataFrame]
    keymaps: dict[str, tuple[list[str], DataFrame]] = field(default_factory=dict)

    def counts(self) -> dict[str, int]:
        return {name: df.count() for name, df in self.tables.items()}


def keymaps_of(numbered: dict[str, DataFrame]) -> dict[str, tuple[list[str], DataFrame]]:
    """For each dimension: the conformed-row columns to match and a (natural key, tk) frame."""
    out = {}
    for name, spec in DIM_SPECS.items():
        dim = derive_row_bound(with_match_keys(name, numbered[name]), numbered[name])
        out[spec.tk] = (list(spec.match), derive_row_bound(dim.select(*spec.match, spec.tk), dim))
    return out


def resolve_keys(cr: DataFrame, keymaps: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Swap natural keys for surrogate keys by left joins; a miss or a null key part gives null.

    Key maps are broadcast when checked small; a large one (locations grow with the data)
    is joined by shuffle, where adaptive execution splits a hot coordinate's partition.
    """
    out = with_location_key(cr)
    for tk, (cols, km) in keymaps.items():
        renamed = derive_row_bound(km.select(*[F.col(c).alias(f"_k_{c}") for c in cols], F.col(tk)), km)
        small = broadcast_if_small(renamed)
        cond = [out[c] == small[f"_k_{c}"] for c in cols]
        out = out.join(small, cond, "left").drop(*[f"_k_{c}" for c in cols])
    return out


def build_fact(resolved: DataFrame, offset: int = 0) -> DataFrame:
    """One fact per conformed row, numbered after ``offset`` in the fact order."""
    keyed = dense_keys(resolved.select(*FACT_ORDER), FACT_ORDER, key="accidents_tk")
    if offset:
        keyed = keyed.withColumn("accidents_tk", F.col("accidents_tk") + F.lit(offset))
    return keyed.select(*FACT_COLUMNS)


def build_star(cr: DataFrame, catalog: DataFrame, countries: DataFrame) -> Star:
    """All six star tables from one conformed frame (which should be materialised)."""
    members = dimension_members(cr, catalog, countries)
    numbered = run_concurrently({name: (lambda n=name, m=m: number_dimension(n, m)) for name, m in members.items()})
    keymaps = keymaps_of(numbered)
    fact = build_fact(resolve_keys(cr, keymaps))
    dims = {name: public(name, df) for name, df in numbered.items()}
    return Star({**dims, "fact_accident": fact}, keymaps)


def verify_star(star: Star, cr: DataFrame) -> None:
    """Raise unless the fact has a row per conformed row and no dimension repeats a natural key."""
    facts, inputs = star.tables["fact_accident"].count(), cr.count()
    if facts != inputs:
        raise RuntimeError(f"fact has {facts} rows for {inputs} conformed rows")
    for tk, (cols, keymap) in star.keymaps.items():
        repeated = keymap.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").first()
        if repeated is not None:
            raise RuntimeError(f"the dimension of {tk} repeats the natural key {tuple(repeated)}")


def dimension_hits(cr: DataFrame, keymaps: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Per dimension: conformed rows whose natural key finds a member, and rows that miss."""
    resolved = resolve_keys(cr, keymaps)
    names = {"time_tk": "time", "location_tk": "location", "conditions_tk": "conditions",
             "vehicle_tk": "vehicle", "road_tk": "road"}
    one = resolved.agg(*[F.count_if(F.col(tk).isNotNull()).alias(f"m_{tk}") for tk in names],
                       *[F.count_if(F.col(tk).isNull()).alias(f"x_{tk}") for tk in names])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("dimension"), F.col(f"m_{tk}").cast("bigint").alias("matched"),
                 F.col(f"x_{tk}").cast("bigint").alias("missed")) for tk, label in names.items()])))
