"""Jobs over the normalised model: lookups, encoding, flattening, round trip and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.jobs import common
from tarmac.jobs.star import star_of
from tarmac.operators import validation
from tarmac.operators.joins import Edge, flatten_snowflake
from tarmac.plans import normalised as plan
from tarmac.plans.model import NORMALISED, STAR, load_order
from tarmac.session import scratch_path
from tarmac.sources import warehouse as store
from tarmac.sources.inline import seeded_countries
from tarmac.plans.star import DIMENSIONS
from tarmac.sources.tables import read_table


def model_of(spark: SparkSession, folder: str) -> plan.Normalised:
    """The sixteen tables of the 80 percent portion, memoised per session and folder."""
    return common.memo(spark, folder, "normalised", lambda: plan.normalise(
        spark, common.portion(spark, folder, 80), seeded_countries(spark)))


def extract_flat_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The nine single-value lookups with ids 1..n per lookup (first appearance order)."""
    return model_of(spark, folder).flat


def extract_child_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The five lookups with parents: one row per distinct (member, parents) tuple."""
    return model_of(spark, folder).children.select("lookup", "value", "parent1", "parent2")


def encode_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 80 percent rows with their seven attributes and nine lookup ids."""
    m = model_of(spark, folder)
    return plan.encode_accidents(common.portion(spark, folder, 80), m.flat, m.children)


def normalize_accidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The sixteen normalised tables, written parents first, with their row counts.

    The tables are (re)created in ``target`` (a new folder under the checkpoint folder by
    default), replacing earlier ones, and lookup members recorded under two parents (an
    authority under two forces, a date under two weekday labels) are written beside them as
    ``_violations``.
    """
    m = model_of(spark, folder)
    root = target or scratch_path(spark, "normalised")
    written = store.load_tables(spark, root, m.tables, load_order(NORMALISED), overwrite=True)
    plan.members_with_two_parents(m.children).write.mode("overwrite").parquet(f"{root}/_violations")
    order = {name: rows for _, name, rows in written}
    rows = [(t.name, int(order[t.name])) for t in NORMALISED]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def flatten_snowflake_job(spark: SparkSession, folder: str) -> DataFrame:
    """The accident table with every ancestor resolved by left joins (25 prepared columns)."""
    return plan.flatten(model_of(spark, folder).tables)


def reconstruct_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column flat table rebuilt by inner joins, in accident id order."""
    return plan.reconstruct(model_of(spark, folder).tables, ordered=True)


def roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ between the rebuilt table and the 80 percent portion (22 columns)."""
    rebuilt = plan.reconstruct(model_of(spark, folder).tables)
    if rebuilt.columns != domain.ROUNDTRIP_COLUMNS:
        raise ValueError(f"rebuilt columns {rebuilt.columns} differ from {domain.ROUNDTRIP_COLUMNS}")
    source = common.portion(spark, folder, 80).select(*domain.ROUNDTRIP_COLUMNS)
    diff = validation.multiset_difference(source, rebuilt, "missing", "extra")
    return diff.select("side", *domain.ROUNDTRIP_COLUMNS)


def reconcile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the 80 percent portion and of its flattened normalisation without a partner."""
    left = common.portion(spark, folder, 80).select(*domain.PREPARED_COLUMNS)
    right = plan.flatten(model_of(spark, folder).tables)
    return validation.reconcile_tables(left, right, 1e-5,
                                       ["accident_date", "latitude", "longitude", "local_authority"])


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt table's column names against the 22 expected ones, position by position."""
    rebuilt = plan.reconstruct(model_of(spark, folder).tables)
    return validation.check_columns(spark, rebuilt.columns, domain.ROUNDTRIP_COLUMNS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null and orphan keys of the fact (five dimensions) and of the accident table (nine parents)."""
    star = star_of(spark, folder)
    dims = {"time_tk": ("dim_time", "time_tk"), "location_tk": ("dim_location", "location_tk"),
            "conditions_tk": ("dim_conditions", "conditions_tk"), "vehicle_tk": ("dim_vehicle", "vehicle_tk"),
            "road_tk": ("dim_road", "road_tk")}
    fact = validation.check_foreign_keys("fact_accident", star.tables["fact_accident"],
                                         [(fk, star.tables[d], pk) for fk, (d, pk) in dims.items()])
    tables = model_of(spark, folder).tables
    model = {t.name: t for t in NORMALISED}
    accident = validation.check_foreign_keys(
        "accident", tables["accident"],
        [(c.name, tables[c.references], "id") for c in model["accident"].foreign_keys])
    return fact.unionByName(accident)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once in the lookups and the five dimensions."""
    m = model_of(spark, folder)
    parts = []
    for table, _, _ in plan.FLAT_LOOKUPS:
        parts.append(validation.check_unique(table, m.flat.filter(F.col("lookup") == table), ["name"]))
    for table in plan.CHILD_LOOKUPS:
        parts.append(validation.check_unique(table, m.children.filter(F.col("lookup") == table), ["value"]))
    star = star_of(spark, folder)
    for t in STAR:
        if t.name in DIMENSIONS:
            parts.append(validation.check_unique(t.name, star.tables[t.name], list(t.natural_key)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and declared text width violations per column of all 22 tables."""
    tables = model_of(spark, folder).tables
    star = star_of(spark, folder)
    parts = [validation.check_column_rules(t.name, tables[t.name], t) for t in NORMALISED]
    parts += [validation.check_column_rules(t.name, star.tables[t.name], t) for t in STAR]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_counts(spark: SparkSession, folder: str, expected_vehicles: int = domain.EXPECTED_VEHICLE_TYPES) -> DataFrame:
    """The vehicle dimension's and the fact's sizes against their expected counts."""
    star = star_of(spark, folder)
    actual = {"dim_vehicle": star.tables["dim_vehicle"].count(),
              "fact_accident": star.tables["fact_accident"].count()}
    expected = {"dim_vehicle": expected_vehicles, "fact_accident": common.prepared(spark, folder).count()}
    return validation.check_row_counts(spark, actual, expected)


def order_snowflake_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Orders flattened through customer, nation and region by the same snowflake operator."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    edges = [
        Edge("o_custkey", read_table(spark, folder, "customer"), {"c_name": "c_name", "c_nationkey": "_nk"},
             key="c_custkey"),
        Edge("_nk", read_table(spark, folder, "nation"), {"n_name": "n_name", "n_regionkey": "_rk"},
             key="n_nationkey"),
        Edge("_rk", read_table(spark, folder, "region"), {"r_name": "r_name"}, key="r_regionkey"),
    ]
    flat = flatten_snowflake(orders, edges, "left")
    return flat.select(F.col("o_orderkey").cast("bigint"), F.col("o_custkey").cast("bigint"),
                       "c_name", "n_name", "r_name")


# DuckDB SQL stating the expected result for the checks that SQL can state, over views named after the source tables.
EXPECTED_SQL = {
    "order_snowflake_flatten": """
SELECT CAST(o.o_orderkey AS BIGINT) AS o_orderkey, CAST(o.o_custkey AS BIGINT) AS o_custkey, c.c_name, n.n_name, r.r_name
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey""",
}
