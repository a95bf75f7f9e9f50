"""Rolling sums, column dependencies and load profiles against plain versions over all rows."""

from __future__ import annotations

import collections
import datetime
from itertools import combinations

import pytest

from tarmac import domain
from tarmac.jobs import common, profiling, reports, star
from tarmac.operators.dependencies import column_dependencies
from tarmac.sources.tables import read_table


def test_rolling_casualties_equal_sums_over_all_facts(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    tables = star.star_of(spark, folder).tables
    forces = {r.location_tk: r.police_force for r in tables["dim_location"].collect()}
    dates = {r.time_tk: r.date for r in tables["dim_time"].collect()}
    accidents, casualties = collections.Counter(), collections.Counter()
    facts = tables["fact_accident"].collect()
    for r in facts:
        accidents[forces[r.location_tk], dates[r.time_tk]] += 1
        casualties[forces[r.location_tk], dates[r.time_tk]] += r.number_of_casualties
    used = [dates[r.time_tk] for r in facts]
    calendar = [min(used) + datetime.timedelta(k) for k in range((max(used) - min(used)).days + 1)]
    want = {}
    for force in {f for f, _ in accidents}:
        day = [casualties[force, d] for d in calendar]
        for k, d in enumerate(calendar):
            want[force, d] = (accidents[force, d], day[k], sum(day[max(0, k - 6):k + 1]), sum(day[max(0, k - 364):k + 1]))
    assert {(r.police_force, r.date): tuple(r[2:]) for r in reports.rolling_casualties_by_force(spark, folder).collect()} == want


def plain_dependencies(rows: list[tuple], names: list[str], most: int = 2) -> set:
    """Every minimal dependency, by trying all sets on all rows."""
    found = collections.defaultdict(list)
    for size in range(most + 1):
        for chosen in combinations(range(len(names)), size):
            values = collections.defaultdict(list)
            for r in rows:
                values[tuple(r[k] for k in chosen)].append(r)
            for k in range(len(names)):
                smaller = any(set(d) <= set(chosen) for d, _ in found[k])
                if k not in chosen and not smaller and all(len({r[k] for r in group}) == 1 for group in values.values()):
                    found[k].append((chosen, len(values)))
    return {(names[k], ", ".join(sorted(names[c] for c in chosen)), n) for k, sets in found.items() for chosen, n in sets} if rows else set()


def test_dependencies_equal_an_exhaustive_search(spark):
    rows = [(k % 6, k % 3, k % 2, None if k % 3 == 1 else "x", "one", k * 7 % 10 / 2) for k in range(40)] + [(6, 0, 0, "y", "one", 0.5)]
    names = ["six", "three", "two", "text", "constant", "number"]
    df = spark.createDataFrame(rows, "six int, three int, two int, text string, constant string, number double")
    # With a sample of five rows nearly every candidate has to be tested on all of them.
    for sample in (5, 1000):
        assert {tuple(r) for r in column_dependencies(df, sample_rows=sample).collect()} == plain_dependencies(rows, names)
    assert column_dependencies(df.limit(0)).collect() == []


def test_dependencies_of_prepared_reports(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = list({tuple(r) for r in common.prepared(spark, folder).select(*domain.PREPARED_COLUMNS).collect()})
    got = {tuple(r) for r in profiling.discover_column_dependencies(spark, folder).collect()}
    assert got == plain_dependencies(rows, domain.PREPARED_COLUMNS)
    assert {("season", "accident_date"), ("country", "police_force"), ("wheels", "vehicle_type")} <= {r[:2] for r in got}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_load_profiles_are_close_to_exact_counts(spark, data_dir, name):
    folder = str(data_dir / name)
    loads = read_table(spark, folder, "location_loads")
    by_day = collections.defaultdict(list)
    for r in loads.collect():
        by_day[r.load_date].append(r)
    got = {(r.load_date, r.column_name): r for r in profiling.profile_location_loads(spark, folder).collect()}
    assert len(got) == len(by_day) * len(loads.columns)
    seen = collections.defaultdict(set)
    for day in sorted(by_day):
        for c in loads.columns:
            values = {r[c] for r in by_day[day]} - {None}
            seen[c] |= values
            r = got[day, c]
            assert (r.rows, r.null_cells) == (len(by_day[day]), sum(x[c] is None for x in by_day[day]))
            for estimate, exact in ((r.distinct_values, len(values)), (r.distinct_so_far, len(seen[c]))):
                assert abs(estimate - exact) <= max(1, 0.06 * exact)
