"""The location history equals a plain fold over the loads, and every accident finds one authority on its day."""

from __future__ import annotations

import collections
import datetime
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tarmac.jobs import common, history, star
from tarmac.jobs.history import accidents_by_authority_then_and_now, location_history, location_history_changes
from tarmac.plans.history import apply_location_loads, changed_locations
from tarmac.sources.tables import read_table

START = datetime.datetime(2000, 1, 1)


def titled(text: str) -> str:
    return " ".join(w[:1].upper() + w[1:] for w in text.strip(" ").lower().split(" "))


def place(row) -> tuple:
    return tuple(float(Decimal(repr(row[c])).quantize(Decimal("0.00001"), ROUND_HALF_UP)) for c in ("latitude", "longitude"))


def plain_history(members: list, loads: list, countries: list) -> dict:
    """{location_tk: (place, geography, country_id, population, from, to, current)}, one load after the other."""
    seeds = {titled(c["name"]): (c["country_id"], c["population"]) for c in countries}
    out, current = {}, {}
    for m in members:
        geography = tuple(m[c] for c in ("urban_or_rural_area", "local_authority", "police_force", "country"))
        current[m["latitude"], m["longitude"]] = m["location_tk"]
        out[m["location_tk"]] = [(m["latitude"], m["longitude"]), geography, m["country_id"], m["population"], m["date_from"], None, True]
    by_load = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in loads:
        if any(v is None or isinstance(v, float) and math.isnan(v) for v in r.values()) or r["load_date"] <= START.date():
            continue
        by_load[r["load_date"]][place(r)].add(tuple(titled(r[c]) for c in ("urban_or_rural_area", "local_authority", "police_force", "country")))
    for day in sorted(by_load):
        at = datetime.datetime.combine(day, datetime.time())
        for where in sorted(by_load[day]):
            geography = min(by_load[day][where], key=lambda g: [t.encode() for t in g])
            old = current.get(where)
            if old is not None and out[old][1] == geography:
                continue
            if old is not None:
                out[old][5:] = at, False
            current[where] = key = max(out, default=0) + 1
            out[key] = [where, geography, *seeds.get(geography[3], (None, None)), START if old is None else at, None, True]
    return out


def as_dict(rows: list) -> dict:
    return {r["location_tk"]: [(r["latitude"], r["longitude"]), (r["urban_or_rural_area"], r["local_authority"], r["police_force"], r["country"]),
                               r["country_id"], r["population"], r["date_from"], r["date_to"], r["is_current"]] for r in rows}


def collected(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_a_plain_fold(spark, data_dir, name):
    folder = str(data_dir / name)
    want = plain_history(collected(star.dim_location(spark, folder)), collected(read_table(spark, folder, "location_loads")),
                         collected(common.countries(spark, folder)))
    assert as_dict(collected(location_history(spark, folder))) == want
    versions = collections.Counter(row[0] for row in want.values())
    assert as_dict(collected(location_history_changes(spark, folder))) == {k: row for k, row in want.items() if versions[row[0]] > 1}


def test_loads_in_two_runs_give_the_same_history(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    dimension, loads, countries = star.dim_location(spark, folder), read_table(spark, folder, "location_loads"), common.countries(spark, folder)
    halfway = apply_location_loads(dimension, loads.where("load_date < '2021-01-01'"), countries)
    twice = apply_location_loads(halfway, loads.where("load_date >= '2021-01-01'"), countries)
    got, want = as_dict(collected(twice)), as_dict(collected(location_history(spark, folder)))
    # A place first seen in the second run is valid from the start all the same; keys follow the loads either way.
    assert got == want
    assert changed_locations(twice).count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_accident_has_one_authority_then_and_one_now(spark, data_dir, name):
    folder = str(data_dir / name)
    tables = star.star_of(spark, folder).tables
    members = collections.defaultdict(list)
    for key, row in sorted(as_dict(collected(location_history(spark, folder))).items(), key=lambda item: item[1][4]):
        members[row[0]].append((key, row))
    places = {key: where for where, rows in members.items() for key, _ in rows}
    days = {r["time_tk"]: r["date"] for r in tables["dim_time"].collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for fact in tables["fact_accident"].collect():
        day, rows = datetime.datetime.combine(days[fact["time_tk"]], datetime.time()), [r for _, r in members[places[fact["location_tk"]]]]
        then = next((r for r in rows if r[4] <= day and (r[5] is None or day < r[5])), rows[0])
        now = next(r for r in rows if r[6])
        for side, row in enumerate((then, now)):
            want[row[1][1]][side] += 1
            want[row[1][1]][2 + side] += fact["number_of_casualties"]
    got = {r[0]: list(r[1:]) for r in accidents_by_authority_then_and_now(spark, folder).collect()}
    assert got == want
    assert sum(r[0] for r in got.values()) == sum(r[1] for r in got.values()) == tables["fact_accident"].count()


def test_days_before_all_members_count_for_the_first(spark):
    facts = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], "location_tk long, time_tk long, number_of_casualties int")
    times = spark.createDataFrame([(1, datetime.date(1990, 5, 1)), (2, datetime.date(2021, 5, 1))], "time_tk long, date date")
    at = datetime.datetime(2021, 5, 1)
    locations = spark.createDataFrame([(1, 1.0, 2.0, "Old", START, at, False), (2, 1.0, 2.0, "New", at, None, True)],
                                      "location_tk long, latitude double, longitude double, local_authority string, date_from timestamp_ntz, date_to timestamp_ntz, is_current boolean")
    got = {tuple(r) for r in history.history.authorities_then_and_now(facts, times, locations).collect()}
    assert got == {("Old", 1, 0, 2, 0), ("New", 1, 2, 3, 5)}
