"""Preparation of raw accident reports: clean, enrich and split.

Cleaning runs in a fixed order: drop the unused columns, exclude the catch-all vehicle type,
repair the severity spelling, parse date and time, drop incomplete rows, rename the authority
header, drop identical rows, repair authority spellings, and drop every row at a coordinate
whose area, authority or force is recorded inconsistently. Repairs after deduplication may
leave identical rows; they are kept.

Every row carries its stored position in ``POSITION`` as its identity: deduplication keeps
the first position of each group, and the split draws rows by a seeded hash of it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.functions import (country_of_force, parse_date_mdy, parse_time_of_day, part_of_day,
                              population_of_country, replace_values, season_of)
from tarmac.operators.columns import drop_columns, drop_incomplete, exclude_values, rename_columns
from tarmac.operators.dedupe import distinct_rows
from tarmac.operators.joins import conflicting_keys, drop_conflicts, enrich_lookup
from tarmac.operators.sampling import draw_exact

POSITION = "_pos"
LOCATION_KEYS = ["latitude", "longitude"]
LOCATION_DEPENDENTS = ["urban_or_rural_area", "local_authority", "police_force"]

STAGES = ["raw", "pruned", "vehicles_excluded", "incomplete_removed", "deduplicated",
          "conflicts_removed", "enriched"]


@dataclass
class CleaningStages:
    """The frames after each cleaning step; all carry ``POSITION`` besides their columns.

    All are lazy but the properties, which look up repeated rows and conflicting coordinates when first asked for.
    """

    raw: DataFrame
    pruned: DataFrame
    vehicles_excluded: DataFrame
    incomplete_removed: DataFrame

    @cached_property
    def deduplicated(self) -> DataFrame:
        return distinct_rows(self.incomplete_removed, domain.CLEAN_COLUMNS, keep_first=POSITION)

    @cached_property
    def repaired(self) -> DataFrame:
        return repair_authority(self.deduplicated)

    @property
    def located(self) -> DataFrame:
        """The repaired rows with their repeats, which make no difference to what is recorded at a coordinate."""
        return repair_authority(self.incomplete_removed)

    @cached_property
    def conflicts_removed(self) -> DataFrame:
        kept = drop_conflicts(self.repaired, LOCATION_KEYS, LOCATION_DEPENDENTS, among=self.located)
        return kept.select(*domain.CLEAN_COLUMNS, POSITION)

    def columns(self, stage: str) -> list[str]:
        return [c for c in getattr(self, stage).columns if c != POSITION]


def repair_spellings(df: DataFrame, authority_col: str = "local_authority_district") -> DataFrame:
    """Severity 'Fetal' becomes 'Fatal' and the six misspelled authorities are repaired."""
    return df.withColumns({
        "accident_severity": replace_values("accident_severity", domain.SEVERITY_REPAIRS),
        authority_col: replace_values(authority_col, domain.AUTHORITY_REPAIRS),
    })


def repair_authority(df: DataFrame) -> DataFrame:
    return df.withColumn("local_authority", replace_values("local_authority", domain.AUTHORITY_REPAIRS))


def clean_stages(raw: DataFrame) -> CleaningStages:
    """The frames of each cleaning step of raw reports that carry ``POSITION``."""
    pruned = drop_columns(raw, domain.UNUSED_COLUMNS)
    excluded = exclude_values(pruned, "vehicle_type", domain.OTHER_VEHICLE)
    parsed = excluded.withColumns({
        "accident_severity": replace_values("accident_severity", domain.SEVERITY_REPAIRS),
        "accident_date": parse_date_mdy("accident_date"),
        "time": parse_time_of_day("time"),
    })
    value_cols = [c for c in parsed.columns if c != POSITION]
    complete = drop_incomplete(parsed, value_cols)
    renamed = rename_columns(complete, domain.HEADER_RENAMES)
    return CleaningStages(raw, pruned, excluded, renamed)


def location_conflicts(stages: CleaningStages) -> DataFrame:
    """Coordinates of the repaired rows where area, authority or force is inconsistent."""
    return conflicting_keys(stages.located, LOCATION_KEYS, LOCATION_DEPENDENTS)


def enrich(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append country, population, season, part of day and the catalogue's vehicle attributes.

    The catalogue join is exact on vehicle type; an unknown type keeps its row with nulls.
    """
    with_rules = cleaned.withColumns({
        "country": country_of_force("police_force"),
        "season": season_of("accident_date"),
        "part_of_day": part_of_day("time"),
    }).withColumn("population", population_of_country("country"))
    lookup = catalog.select("vehicle_type", F.col("wheels").cast("int"), F.col("capacity").cast("int"),
                            F.col("category").cast("string"))
    joined = enrich_lookup(with_rules, lookup, "vehicle_type")
    return joined.select(*domain.PREPARED_COLUMNS, *[c for c in cleaned.columns if c not in domain.CLEAN_COLUMNS])


def split_portions(prepared: DataFrame, fraction: float = domain.SPLIT_FRACTION,
                   seed: int = domain.SPLIT_SEED, identity: str = POSITION) -> DataFrame:
    """Add ``portion``: 20 for exactly round(fraction x N) seeded rows, 80 for the rest."""
    drawn = draw_exact(prepared, fraction, seed, identity, flag="_drawn")
    small = int(round(fraction * 100))
    return drawn.withColumn("portion", F.when(F.col("_drawn"), F.lit(small)).otherwise(F.lit(100 - small))
                            ).drop("_drawn")


def stage_counts(stages: CleaningStages) -> list[tuple[str, int, int]]:
    """(stage, rows, columns) after each step, in order.

    The first four stages are counted in one pass over the raw rows; deduplication and
    conflict removal each take one more count.
    """
    raw = stages.raw
    not_other = ~F.col("vehicle_type").eqNullSafe(F.lit(domain.OTHER_VEHICLE))
    parsed_cols = [c for c in stages.pruned.columns if c != POSITION]
    exprs = {c: F.col(c) for c in parsed_cols}
    exprs["accident_date"] = parse_date_mdy("accident_date")
    exprs["time"] = parse_time_of_day("time")
    complete = not_other
    for e in exprs.values():
        complete = complete & e.isNotNull()
    first = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(not_other).alias("excluded"),
                    F.count_if(complete).alias("complete")).collect()[0]
    deduped = stages.deduplicated.count()
    cleaned = stages.conflicts_removed.count()
    n_raw = len([c for c in raw.columns if c != POSITION])
    n_clean = len(domain.CLEAN_COLUMNS)
    return [
        ("raw", first["raw"], n_raw),
        ("pruned", first["raw"], n_clean),
        ("vehicles_excluded", first["excluded"], n_clean),
        ("incomplete_removed", first["complete"], n_clean),
        ("deduplicated", deduped, n_clean),
        ("conflicts_removed", cleaned, n_clean),
        ("enriched", cleaned, len(domain.PREPARED_COLUMNS)),
    ]
