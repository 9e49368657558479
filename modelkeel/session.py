"""Spark session setup, shared scratch storage, and helpers to materialize, cache and repartition DataFrames."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkeel.errors import SettingsError
from modelkeel.sources.folders import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Approximate number of rows per Parquet row group in a wide table.
ROW_GROUP_ROWS = 250_000
# Target rows per task for high-cardinality aggregations, where nearly every row may be its own group.
GROUPING_TASK_ROWS = 250_000
# Approximate maximum rows per key before those tasks become skewed.
SMALL_GROUP_ROWS = GROUPING_TASK_ROWS // 8

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat their plans per epoch or micro-batch, and would overflow the default of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No streaming query here waits for a watermark to emit rows, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    name: str = "modelkeel", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. Only a local session falls back on a temporary folder,
    which it makes itself and removes when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="modelkeel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result; see ``temporary_steps``."""
    return (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if (temp_dir := _temp_dir.get())
        else new_scratch_path(spark, "step")
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read it back, so that later steps survive executor loss."""
    spark = rows.sparkSession
    path = path or new_intermediate_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store results materialized inside the block in a temporary directory that is deleted on exit."""
    with Location(spark, new_scratch_path(spark, "steps")).drafting() as temp_dir:
        token = _temp_dir.set(temp_dir.path)
        try:
            yield
        finally:
            _temp_dir.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions lost by an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_across_cores(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a mid-sized table across all cores before work that costs far more per row than a shuffle.

    Each row group is read by one task, so a table with few row groups leaves most cores idle. Smaller tables
    aren't worth the shuffle and larger ones don't need it; both are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if ROW_GROUP_ROWS / 4 < n_rows < ROW_GROUP_ROWS * n_cores / 2
        else rows
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows``, an upper bound on the row count.

    Spark sizes tasks by their compressed input, but a hash table of narrow rows needs many times that much memory.
    A subsequent aggregation whose grouping columns include the keys needs no further shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, -(-n_rows // GROUPING_TASK_ROWS)), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use otherwise idle cores, and return their results.

    If any fails, the others still finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan; missing fields are null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size, such as one row per feature, and return it as a local relation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)
