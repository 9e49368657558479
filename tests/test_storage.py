"""Tests for table storage, directories and the shared temporary directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError, SettingsError
from modelkeel.session import (
    materialize,
    get_shared_dir,
    run_concurrently,
    temporary_steps,
)
from modelkeel.sources.folders import Location
from modelkeel.sources.models import ModelExportStore
from modelkeel.sources.stored import (
    AppendLog,
    HourlyLog,
    VersionedTable,
    hash_partition_spec,
)
from modelkeel.sources.tables import read_validated_table, read_table
from tests.helpers import at, stopped_at


def _make_pairs_df(spark, *pairs):
    return spark.createDataFrame(pairs, "key int, n bigint")


def test_append_log_is_idempotent_per_load_id(spark, workspace):
    log = AppendLog(workspace / "log", "key int, n bigint")
    assert log.read().isEmpty()
    for load_id, pair in [("a", (1, 1)), ("a", (2, 2)), ("b", (3, 3))]:
        log.append(_make_pairs_df(spark, pair), load_id)
    assert sorted(log.read().collect()) == [(1, 1), (3, 3)]
    with pytest.raises(SettingsError):
        log.append(_make_pairs_df(spark, (4, 4)), "../elsewhere")


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, workspace):
    totals = VersionedTable(
        workspace / "totals", "key int, n bigint", ("parity", F.col("key") % 2)
    )
    totals.accumulate(_make_pairs_df(spark, (1, 1), (2, 2), (3, 3)), ["key"], "first")
    with stopped_at("_index.json"):
        totals.accumulate(_make_pairs_df(spark, (1, 10)), ["key"], "second")
    assert dict(totals.read().collect()) == {1: 1, 2: 2, 3: 3}

    for load_id in ("second", "second", "third"):
        totals.accumulate(_make_pairs_df(spark, (1, 10)), ["key"], load_id)
    assert dict(totals.read().collect()) == {1: 21, 2: 2, 3: 3}
    assert totals.loads() == ["first", "second", "third"]
    assert (totals.location / totals.location.names()[-1]).names() == ["parity=1"]
    assert [version_dir.name for version_dir in totals.superseded()] == ["v000000002"]


def test_merge_path_accesses_do_not_grow_with_load_count(spark, workspace, monkeypatch):
    def count_path_accesses(n_loads):
        table_dir = Path(workspace.path, str(n_loads))
        for version in range(1, n_loads + 1):
            (table_dir / f"v{version:09d}").mkdir(parents=True)
        index = {
            "version": n_loads,
            "layout": None,
            "places": {},
            "load": None,
            "last_number": n_loads - 1,
        }
        (table_dir / f"v{n_loads:09d}/_index.json").write_text(json.dumps(index))
        (table_dir / "_latest").write_text(str(n_loads))
        accesses = []
        join_path = Location.__truediv__
        list_names = Location.names
        with monkeypatch.context() as patch:
            patch.setattr(
                Location,
                "__truediv__",
                lambda *args: accesses.append(args) or join_path(*args),
            )
            patch.setattr(
                Location,
                "names",
                lambda location: accesses.extend(list_names(location))
                or list_names(location),
            )
            totals = VersionedTable(Location(spark, table_dir), "key int, n bigint")
            for load_id in (n_loads - 1, n_loads, n_loads):
                totals.accumulate(_make_pairs_df(spark, (1, 1)), ["key"], load_id)
            assert totals.read().collect() == [(1, 1)]
        return len(accesses)

    assert count_path_accesses(10) == count_path_accesses(10_000)


def test_stale_or_corrupt_latest_pointer_does_not_lose_versions(spark, workspace):
    totals = VersionedTable(workspace / "totals", "key int, n bigint")
    totals.accumulate(_make_pairs_df(spark, (1, 1)), ["key"], "first")
    with stopped_at("_latest"):
        totals.accumulate(_make_pairs_df(spark, (1, 1)), ["key"], "second")
    totals.accumulate(_make_pairs_df(spark, (1, 1)), ["key"], "second")
    Path(totals.location.path, "_latest").write_text("?")
    for load_id in ("third", "first"):
        totals.accumulate(_make_pairs_df(spark, (1, 1)), ["key"], load_id)
    assert totals.read().collect() == [(1, 3)]
    with pytest.raises(SettingsError, match="bucket_of_4"):
        VersionedTable(
            totals.location, totals.schema, hash_partition_spec("key", 4)
        ).read()


def test_files_per_hour_do_not_grow_with_the_number_of_tasks(spark, workspace):
    log = HourlyLog(workspace / "log", "id bigint, ts timestamp")
    written_df = log.write(
        spark.range(7200).withColumn("ts", F.timestamp_seconds("id")).repartition(16), 0
    )
    assert (written_df.count(), len(log.read().inputFiles())) == (7200, 2)


def test_hourly_log_reads_only_earlier_loads_in_affected_partitions(spark, workspace):
    def make_log_df(*pairs):
        return spark.createDataFrame(
            [(key, at(minutes=minute)) for key, minute in pairs], log.schema
        )

    log = HourlyLog(workspace / "log", "key int, ts timestamp")
    log.write(make_log_df((1, 0), (2, 60), (3, 120)), 0)
    log.write(make_log_df((4, 1)), 1)
    log.write(make_log_df((4, 1)), 1)
    assert log.location.names() == ["date=2025-03-03", "date=2025-03-04"]
    assert sorted(row.key for row in log.read().collect()) == [1, 2, 3, 4]
    assert [row.key for row in log.earlier_rows(make_log_df((9, 59)), 1).collect()] == [
        1
    ]


def test_published_directory_is_never_overwritten(workspace):
    with (workspace / "version").publishing() as staging_dir:
        (staging_dir / "note").write_text("größe")
    with pytest.raises(FileExistsError), (
        workspace / "version"
    ).publishing() as staging_dir:
        (staging_dir / "note").write_text("other")
    assert (workspace / "version/note").read_text() == "größe"
    assert [entry.name for entry in Path(workspace.path).iterdir()] == ["version"]


def test_replace_preserves_other_partitions_snapshots_and_unmanaged_files(
    spark, workspace
):
    (workspace / "report/notes.txt").write_text("someone else's")
    report = VersionedTable(
        workspace / "report", "key int, n bigint", ("parity", F.col("key") % 2)
    )
    snapshot_df = report.replace(_make_pairs_df(spark, (1, 1), (2, 2), (3, 3)))
    assert dict(report.replace(_make_pairs_df(spark, (5, 5))).collect()) == {2: 2, 5: 5}
    assert dict(snapshot_df.collect()) == {1: 1, 2: 2, 3: 3}
    assert (workspace / "report/notes.txt").exists()


def test_next_version_increments_highest_numeric_directory(workspace):
    exports = ModelExportStore(workspace / "canary")
    assert exports.next_version() == 1
    for name in ("2", "007", "latest", "tmp-99", "88 "):
        Path(exports.location.path, name).mkdir(parents=True)
    assert (exports.versions(), exports.next_version()) == ([7, 2], 8)


def test_validated_read_reports_missing_column(spark, tiny_dir, workspace):
    read_table(spark, tiny_dir, "batch_rows").drop("f7").write.parquet(workspace.path)
    with pytest.raises(InputError, match="f7"):
        read_validated_table(spark, workspace.path, "batch_rows")


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_steps_cleans_up_only_results_materialized_in_scope(spark):
    def exists_on_disk(df):
        return Location(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert inner_df.count() == 3
    assert (
        exists_on_disk(outer_df),
        exists_on_disk(inner_df),
        exists_on_disk(materialize(outer_df)),
    ) == (True, False, True)


def test_cluster_requires_checkpoint_directory():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
