"""Test helpers for building small inputs, injecting write failures and simulating executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkeel.session import create_local_df
from modelkeel.sources.folders import Location
from modelkeel.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, 22, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, such as ``at(minutes=5)``."""
    return START + timedelta(**offset)


def create_table_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame with the named table's schema."""
    return create_local_df(spark, records, SCHEMAS[table_name])


def write_records(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records to a Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_by_key(rows: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dictionary indexed by ``keys``, asserting that the key is unique."""
    collected = records(rows)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in collected
    }
    assert len(by_key) == len(collected), f"{keys} is not a key"
    return by_key


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


@contextmanager
def stopped_at(fragment: str, occurrence: int = 1) -> Iterator[None]:
    """Fail just before write number ``occurrence`` to a path containing ``fragment``; expect the block to raise."""
    matches = []

    def inject_failure(write_fn, get_path):
        def wrapper(*args, **kwargs):
            if fragment in get_path(*args):
                matches.append(fragment)
                if len(matches) >= occurrence:
                    raise RuntimeError("stopped on purpose")
            return write_fn(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            DataFrameWriter,
            "parquet",
            inject_failure(DataFrameWriter.parquet, lambda _, path: path),
        )
        patch.setattr(
            Location,
            "write_text",
            inject_failure(Location.write_text, lambda file, _: file.path),
        )
        patch.setattr(
            Location,
            "move_to",
            inject_failure(Location.move_to, lambda _, target: target.path),
        )
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop the executor's shuffle outputs and cached blocks."""
    sc = spark.sparkContext
    env = sc._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, True)


def run_and_count_stages(
    spark: SparkSession, job_group: str, action: Callable[[], object]
) -> tuple[object, int]:
    """Run the action and return its result and the number of stages executed."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    try:
        result = action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, sum(bool(stage and stage.numCompletedTasks) for stage in stages)


def pairwise_auc(targets: Iterable[int], scores: Iterable[float]) -> float:
    """Compute the AUC by brute force over all positive-negative pairs."""
    rows = list(zip(targets, scores, strict=True))
    positives, negatives = (
        [score for target, score in rows if target == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
