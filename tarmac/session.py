"""Session helpers: a tuned local session for tests and the shared folder for materialised state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings that matter for every job in the library: AQE re-plans joins and partition counts
# from measured sizes, splits skewed join partitions, and the session time zone is pinned so
# dates and timestamps do not move with the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Rows that a stream remembers lie on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tarmac",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the library's defaults, the web UI off and a scratch checkpoint folder."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tarmac-warehouse-")))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or a directory already set on the context).
    Only a local session without one gets a fresh temporary folder; a cluster must name a shared
    folder, because a machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tarmac jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-ckpt-"))
    return sc.getCheckpointDir()


# Scratch folders this process created, per application, so they can be released later.
_CREATED: dict[str, list[str]] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's written tables."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def release_scratch(spark: SparkSession) -> list[str]:
    """Delete the scratch folders this process created for the session; nothing else.

    Frames read from them (for example memoised prepared rows) must not be used afterwards.
    """
    if spark.sparkContext._jsc is None:  # a stopped session can't reach its files any more
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = []
    for path in _CREATED.pop(spark.sparkContext.applicationId, []):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            fs.delete(hpath, True)
            removed.append(path)
    return removed


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage in one job: later plans start from the written table (with column
    pruning and filter pushdown) instead of repeating the work, and the table survives the
    loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_concurrently(tasks: dict[str, Callable[[], T]], threads: int = 8) -> dict[str, T]:
    """Run independent driver-side steps (each submitting its own Spark jobs) side by side.

    Small jobs leave most task slots idle; submitting independent ones together lets the
    scheduler fill them. Results come back under the same names.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
