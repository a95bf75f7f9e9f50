"""Loading the star into a warehouse folder, and appending new batches to it."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import domain
from tarmac.jobs import common
from tarmac.jobs.normalised import model_of
from tarmac.jobs.star import star_of
from tarmac.plans import star as plan
from tarmac.plans.cleaning import POSITION
from tarmac.plans.model import NORMALISED, STAR, load_order
from tarmac.plans.quarantine import DELIVERED, REASONS, screen_feed
from tarmac.session import materialise, scratch_path
from tarmac.sources import warehouse as store
from tarmac.sources.delimited import read_csv, write_csv
from tarmac.sources.jdbc import declared_column_types, read_jdbc_table, read_query, write_jdbc_table
from tarmac.sources.tables import read_table

LOAD_BATCH = "load_batch"
# Stands for null in files that a run writes for itself, where labels such as 'NA' are values.
STAGED_NULL = "\x01"
STARTED, FINISHED = "_load_started", "_load_finished"


def parquet_reader(spark: SparkSession, root: str):
    """Read a model table from a Parquet warehouse folder with its declared schema."""
    return lambda t: spark.read.schema(t.ddl).parquet(store.table_location(root, t.name))


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str] | None = None, partitions: int = 8):
    """Read a model table from a database, cast to its declared schema; the accident table is
    read in ``partitions`` parallel ranges of its id."""
    def read(t):
        if t.name == "accident":
            low, high = read_query(spark, url, 'SELECT MIN("id") AS "low", MAX("id") AS "high" FROM accident',
                                   properties).first()
            df = read_jdbc_table(spark, url, t.name, properties, "id", int(low or 0), int(high or 0), partitions)
        else:
            df = read_jdbc_table(spark, url, t.name, properties)
        return df.select(*[F.col(c.name).cast(c.type) for c in t.columns])
    return read


def extract_sources(spark: SparkSession, read_table, portion_file: str, null_value: str | None = None) -> DataFrame:
    """The normalised tables (from ``read_table``, with declared schemas) flattened, plus the file.

    Both are brought to the prepared shape and united with repeats. Accident ids give the
    table's rows their identity; the file's rows get negative ids of their own. The file's empty cells and
    null tokens are null, unless it was written with a ``null_value``.
    """
    from tarmac.plans.normalised import snowflake_edges
    from tarmac.operators.joins import flatten_snowflake
    tables = {t.name: read_table(t) for t in NORMALISED}
    flat = flatten_snowflake(tables["accident"], snowflake_edges(tables), "left")
    from_tables = flat.select(*domain.PREPARED_COLUMNS, F.col("id").cast("bigint").alias(POSITION))
    from_file = read_csv(spark, portion_file, domain.PREPARED_DDL, domain.NULL_TOKENS, null_value).withColumn(
        POSITION, -(F.monotonically_increasing_id() + 1))
    return from_tables.unionByName(from_file)


def run_etl(spark: SparkSession, folder: str, target: str | None = None, overwrite: bool = False,
            expected_vehicles: int = domain.EXPECTED_VEHICLE_TYPES, source_url: str | None = None,
            source_properties: dict[str, str] | None = None, target_url: str | None = None,
            target_properties: dict[str, str] | None = None) -> DataFrame:
    """Extract the normalised tables and the 20 percent file, build the star, load it parents first.

    The sources are first staged from the prepared rows: the sixteen tables of the 80
    percent portion as Parquet (or, with ``source_url``, in that database) and the 20 percent
    portion as a headed CSV file set. The load checks that the vehicle dimension holds at least ``expected_vehicles`` members and
    that the star is sound, and refuses a target that already has its tables unless
    ``overwrite`` is set. The target is a folder of Parquet tables or, with ``target_url``, a database.
    """
    staging = scratch_path(spark, "etl-source")
    tables = model_of(spark, folder).tables
    model = {t.name: t for t in NORMALISED}
    for name in load_order(NORMALISED):
        if source_url:
            write_jdbc_table(tables[name], source_url, name, mode="overwrite", properties=source_properties,
                             column_types=declared_column_types(model[name].columns, tables[name]))
        else:
            tables[name].write.mode("errorifexists").parquet(store.table_location(staging, name))
    portion_file = f"{staging}/portion20"
    write_csv(common.portion(spark, folder, 20).select(*domain.PREPARED_COLUMNS), portion_file, null_value=STAGED_NULL,
              compression="gzip")

    reader = (jdbc_reader(spark, source_url, source_properties) if source_url else parquet_reader(spark, staging))
    rows = extract_sources(spark, reader, portion_file, STAGED_NULL)
    cr = materialise(plan.conform(rows, "reports", 0))
    star = plan.build_star(cr, common.catalog(spark, folder), common.countries(spark, folder))
    vehicles = star.tables["dim_vehicle"].count()
    if vehicles < expected_vehicles:
        raise RuntimeError(f"vehicle dimension has {vehicles} members, expected at least {expected_vehicles}")
    plan.verify_star(star, cr)
    if target_url:
        written = load_database(star.tables, target_url, target_properties, overwrite)
        return spark.createDataFrame(written, "load_order int, table_name string, rows_written bigint")
    root = target or scratch_path(spark, "etl-star")
    written = store.load_tables(spark, root, star.tables, plan.STAR_TABLES, overwrite=overwrite)
    return spark.createDataFrame(written, "load_order int, table_name string, rows_written bigint")


def load_database(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                  overwrite: bool = False) -> list[tuple[int, str, int]]:
    """Write the star's tables to a database, dimensions first; returns (load order, table, rows written).

    Text columns without a declared width get that of their longest value.
    """
    model = {t.name: t for t in STAR}
    written = []
    for order, name in enumerate(plan.STAR_TABLES, start=1):
        texts = [replace(c, width=c.width or 1) for c in model[name].columns
                 if isinstance(tables[name].schema[c.name].dataType, T.StringType)]
        write_jdbc_table(tables[name], url, name, mode="overwrite" if overwrite else "errorifexists", properties=properties,
                         column_types=declared_column_types(texts, tables[name]))
        written.append((order, name, tables[name].count()))
    return written


def content_id(rows: DataFrame) -> str:
    """A name for what a frame holds, whatever its order: equal rows give equal names."""
    digest = F.xxhash64(*rows.columns)
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr(tuple(str(x) for x in found)).encode()).hexdigest()[:24]


def _mark(spark: SparkSession, root: str, name: str) -> None:
    spark.createDataFrame([(name,)], "mark string").write.mode("overwrite").parquet(store.table_location(root, name))


def ensure_star(spark: SparkSession, root: str, build: Callable[[], plan.Star]) -> None:
    """Load the star that ``build`` gives unless ``root`` holds a whole one.

    A first load marks its start and, last, its end. One that stopped in between is done again from
    the beginning; tables that no such load has begun are never replaced.
    """
    marks = store.existing_tables(spark, root, [STARTED, FINISHED])
    present = store.existing_tables(spark, root, plan.STAR_TABLES)
    if FINISHED in marks or (STARTED not in marks and len(present) == len(plan.STAR_TABLES)):
        return
    if present and STARTED not in marks:
        raise RuntimeError(f"{root} holds only {present} of a star's tables")
    _mark(spark, root, STARTED)
    load_star(spark, root, build(), overwrite=True)
    _mark(spark, root, FINISHED)


def load_star(spark: SparkSession, root: str, star: plan.Star, batch: str = "initial", overwrite: bool = False) -> None:
    """Load a star whose fact is partitioned by the batch that added it."""
    tables = dict(star.tables)
    tables["fact_accident"] = tables["fact_accident"].withColumn(LOAD_BATCH, F.lit(batch))
    store.load_tables(spark, root, tables, plan.STAR_TABLES, overwrite=overwrite,
                      partition_by={"fact_accident": [LOAD_BATCH]})


def append_batch(spark: SparkSession, root: str, batch_cr: DataFrame, countries: DataFrame,
                 batch_id: str) -> list[tuple[str, int, int, int]]:
    """Merge conformed batch rows into a loaded star; returns (table, before, added, after).

    New members of each dimension are numbered after its current maximum key in natural-key
    order and appended; existing members and keys never change. The batch's facts are
    numbered after the current maximum fact key and written as the batch's own partition,
    so a rerun of a batch that already landed adds nothing, and a rerun after a failure
    replaces the partial partition instead of duplicating it.
    """
    read = lambda name: store.read_warehouse_table(spark, root, name)
    before = {name: read(name).count() for name in plan.STAR_TABLES}
    members = plan.dimension_members(batch_cr, None, countries)
    for name in plan.DIMENSIONS:
        spec = plan.DIM_SPECS[name]
        existing = plan.with_match_keys(name, read(name))
        new = members[name].join(existing.select(*spec.match), list(spec.match), "left_anti")
        top = existing.agg(F.max(spec.tk)).first()[0] or 0
        numbered = plan.number_dimension(name, new, offset=int(top))
        if not numbered.isEmpty():
            plan.public(name, numbered).write.mode("append").parquet(store.table_location(root, name))
    fact_path = store.table_location(root, "fact_accident")
    landed = read("fact_accident").filter(F.col(LOAD_BATCH) == batch_id).limit(1).count() > 0
    if not landed:
        keymaps = plan.keymaps_of({name: read(name) for name in plan.DIMENSIONS})
        top = read("fact_accident").agg(F.max("accidents_tk")).first()[0] or 0
        facts = plan.build_fact(plan.resolve_keys(batch_cr, keymaps), offset=int(top))
        (facts.withColumn(LOAD_BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_BATCH).parquet(fact_path))
    after = {name: read(name).count() for name in plan.STAR_TABLES}
    return [(name, before[name], after[name] - before[name], after[name]) for name in plan.STAR_TABLES]


def append_extract_to_star(spark: SparkSession, folder: str, root: str | None = None,
                           batch_id: str | None = None) -> DataFrame:
    """Load the star of the prepared reports, then merge the extract into it as one batch.

    The batch is named by its content unless it gets a ``batch_id``, so the same extract adds its facts once and
    another adds all of its own.
    """
    target = root or scratch_path(spark, "star")
    ensure_star(spark, target, lambda: star_of(spark, folder))
    batch_id = batch_id or content_id(common.extract(spark, folder).drop(POSITION))
    batch = materialise(plan.conform(plan.align_types(common.extract(spark, folder)), "extract", 1))
    report = append_batch(spark, target, batch, common.countries(spark, folder), batch_id)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()),
                           T.StructField("rows_added", T.LongType()), T.StructField("rows_after", T.LongType())])
    return spark.createDataFrame(report, schema)


def quarantine_extract_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split the extract feed into rows that the star can hold and rows it can't, each written to a table of its own.

    The tables ``accepted`` (conformed) and ``quarantine`` (as delivered, with the reasons) lie in ``root``, by default a new
    folder. The result is the quarantine.
    """
    root = root or scratch_path(spark, "screened")
    feed = read_table(spark, folder, "accident_extract")
    screened = screen_feed(feed, common.countries(spark, folder))
    good = F.col(REASONS) == ""
    screened.where(good).select(*plan.CONFORMED_COLUMNS).write.mode("errorifexists").parquet(store.table_location(root, "accepted"))
    screened.where(~good).select(f"{DELIVERED}.*", REASONS).write.mode("errorifexists").parquet(store.table_location(root, "quarantine"))
    return store.read_warehouse_table(spark, root, "quarantine")
