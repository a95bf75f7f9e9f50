"""Reports over the star against sums in pandas."""

from __future__ import annotations

from itertools import combinations

import pandas as pd

from tarmac.jobs import reports, star


def _facts(spark, path: str) -> pd.DataFrame:
    tables = {name: rows.toPandas() for name, rows in star.star_of(spark, path).tables.items()}
    facts = tables["fact_accident"]
    for name, key in (("dim_time", "time_tk"), ("dim_location", "location_tk"), ("dim_vehicle", "vehicle_tk"), ("dim_conditions", "conditions_tk")):
        facts = facts.merge(tables[name], on=key, how="left")
    return facts.assign(year=[d.year for d in facts["date"]])


def test_cube_levels_and_fatal_rates(spark, data_dir):
    path = str(data_dir / "sf0.001")
    facts = _facts(spark, path)
    labels = ["year", "country", "category", "accident_severity"]
    want = {}
    for n in range(5):
        for level in combinations(labels, n):
            groups = facts.groupby(list(level), dropna=False) if level else [((), facts)]
            for key, rows in groups:
                values = dict(zip(level, key))
                name = tuple(None if pd.isna(values.get(c)) else values.get(c) for c in labels)
                want[(", ".join(level) or "total", *name)] = (len(rows), rows.number_of_casualties.sum(), rows.number_of_vehicles.sum(), rows.location_tk.nunique())
    got = {tuple(r)[:5]: tuple(r)[5:] for r in reports.star_summary_cube(spark, path).collect()}
    assert got == want

    rates = {r.conditions_tk: r for r in reports.fatal_rate_by_conditions(spark, path).collect()}
    assert len(rates) == star.star_of(spark, path).tables["dim_conditions"].count()
    for key, rows in facts.groupby("conditions_tk"):
        assert (rates[key].accidents, rates[key].fatal) == (len(rows), (rows.accident_severity == "Fatal").sum())
        assert rates[key].fatal_rate == rates[key].fatal / rates[key].accidents
