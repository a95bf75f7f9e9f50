"""Black spots, suggested repairs and the quarantine against plain versions that compare everything with everything."""

from __future__ import annotations

import collections
import itertools
import math

import pytest

from tarmac import domain
from tarmac.jobs import common, profiling, reports, star, warehouse
from tarmac.operators.graph import connected_components
from tarmac.operators.similar_names import similar_names
from tarmac.plans.black_spots import neighbours
from tarmac.plans.quarantine import WIDTHS
from tarmac.plans.star import CONFORMED_COLUMNS, align_types, conform
from tarmac.sources.tables import read_table


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(chord))


def components(nodes: list, links: list) -> dict:
    """{node: smallest node of its component}."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_black_spots_equal_a_full_comparison(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    tables = star.star_of(spark, folder).tables
    places = {r.location_tk: r for r in tables["dim_location"].collect()}
    facts = collections.defaultdict(list)
    for r in tables["fact_accident"].collect():
        facts[r.location_tk].append(r)
    at = {k: (places[k].latitude, places[k].longitude) for k in facts}
    order = sorted(at, key=at.get)
    near = [(k, k) for k in order]
    for i, a in enumerate(order):
        for b in itertools.takewhile(lambda k: at[k][0] - at[a][0] < 0.001, order[i + 1:]):
            if metres(at[a], at[b]) <= 50:
                near += [(a, b), (b, a)]
    around = collections.Counter()
    for a, b in near:
        around[a] += len(facts[b])
    dense = [k for k in order if around[k] >= 10]
    spots = collections.defaultdict(list)
    for k, spot in components(dense, [(a, b) for a, b in near if {a, b} <= set(dense)]).items():
        spots[spot].append(k)
    want = {}
    for spot, keys in spots.items():
        rows, main = [r for k in keys for r in facts[k]], places[min(keys, key=lambda k: (-len(facts[k]), k))]
        want[spot] = (main.latitude, main.longitude, main.local_authority, len(keys), len(rows), sum(r.number_of_casualties for r in rows),
                      sum(r.accident_severity == "Fatal" for r in rows))
    ranks = {c: k for k, c in enumerate(sorted({w[5] for w in want.values()}, reverse=True), 1)}
    got = {r.spot_tk: (r["rank"], *r[2:]) for r in reports.accident_black_spots(spark, folder).collect()}
    assert want and got == {k: (ranks[w[5]], *w) for k, w in want.items()}


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    points = [(1, 0.0, 179.9999), (2, 0.0, -179.9999), (3, 90.0, 0.0), (4, 89.9999, 120.0), (5, 0.0, 179.99)]
    found = neighbours(spark.createDataFrame([(*p, 1) for p in points], "id long, latitude double, longitude double, weight long"), 50.0).collect()
    assert sorted((r.a, r.b) for r in found) == sorted((a[0], b[0]) for a in points for b in points if metres(a[1:], b[1:]) <= 50)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in [7, *range(200, 260)]}}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_full_comparison(spark):
    names = ["", "a", "ab", "abc", "abcd", "acbd", "Abcd", "é", "é", "🎈ab", "bcde", "xbcdy", "Stevenage", "Stevenege", "Steveneg", "Steven"]
    got = {tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in [*names, None, "a"]], "n string")).collect()}
    assert got == {(a, b) for a in names for b in names if a.encode() < b.encode() and edits(a, b) <= 2}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_suggested_repairs_equal_a_full_comparison(spark, data_dir, name):
    folder = str(data_dir / name)
    counts, places = collections.Counter(), collections.defaultdict(set)
    for r in read_table(spark, folder, "accident_reports").select("local_authority_district", "latitude", "longitude").collect():
        if r[0] is not None:
            counts[r[0]] += 1
            if r[1] is not None and r[2] is not None:
                places[r[0]].add((r[1], r[2]))
    want = set()
    for a, b in itertools.combinations(sorted(counts, key=lambda n: (counts[n], n.encode())), 2):
        if places[a] & places[b] and edits(a, b) <= 2:
            want.add((a, b, counts[a], counts[b], len(places[a] & places[b])))
    got = {tuple(r) for r in profiling.suggest_authority_repairs(spark, folder).collect()}
    assert got == want
    known = {frozenset(pair) for pair in domain.AUTHORITY_REPAIRS.items() if places[pair[0]] & places[pair[1]]}
    assert known <= {frozenset(r[:2]) for r in want}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quarantine_and_accepted_rows_are_the_whole_feed(spark, data_dir, tmp_path, name):
    folder, root = str(data_dir / name), str(tmp_path / "screened")
    feed = read_table(spark, folder, "accident_extract")
    rejected = warehouse.quarantine_extract_rows(spark, folder, root)
    seeds = {" ".join(w.capitalize() for w in r["name"].split(" ")) for r in common.countries(spark, folder).collect()}
    want, accepted = collections.Counter(), collections.Counter()
    for given, row in zip(feed.collect(), conform(align_types(feed), "extract", 1).collect()):
        reasons = {c for c in CONFORMED_COLUMNS if row[c] is None or isinstance(row[c], str) and len(row[c]) > WIDTHS[c]}
        reasons |= set() if row["country"] in seeds else {"country_id"}
        if reasons:
            want[(*given, ", ".join(sorted(reasons)))] += 1
        else:
            accepted[tuple(row[c] for c in CONFORMED_COLUMNS)] += 1
    assert want and collections.Counter(map(tuple, rejected.collect())) == want
    assert collections.Counter(map(tuple, spark.read.parquet(f"{root}/accepted").collect())) == accepted


def test_places_are_never_broadcast_to_find_neighbours(spark):
    points = spark.range(100).selectExpr("id", "50.0 + id / 1000 AS latitude", "0.5D AS longitude", "id AS weight")
    plan = neighbours(points, 50.0)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan
