"""Test that file-based streaming jobs match their reference SQL after failing mid-micro-batch and restarting."""

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs import releases
from modelkeel.jobs.state_tables import configure_traffic
from modelkeel.operators import gates
from modelkeel.operators.telemetry import is_late
from modelkeel.plans import drift_sql, scoring_sql, streams_sql
from modelkeel.plans.streams import serve_rollout_job
from modelkeel.settings import RoutingSettings
from modelkeel.sources.models import load_served_models
from modelkeel.sources.tables import read_table, stream_files
from modelkeel.streaming import base
from modelkeel.streaming.monitoring import CounterTotals, LiveAccuracy, DriftMonitor
from modelkeel.streaming.serving import ScoringService
from modelkeel.streaming.traffic import (
    RequestRateMonitor,
    MetricsExport,
    RequestIngest,
    RollbackAlerts,
)
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import (
    at,
    collect_by_key,
    records,
    stopped_at,
    create_table_df,
    write_records,
)

# Failing at this partition leaves a micro-batch with its earlier hours written and its later hours missing.
LATER_HOUR_PARTITION = "date=2025-03-03/hour=23"


def _split_in_half(rows):
    """Split rows in half in file order, which is random, so half are late and many are duplicates."""
    return rows.slice(0, len(rows) // 2), rows.slice(len(rows) // 2)


def _split_with_late_replay(rows):
    """Return the later half of the log, then the full log, to simulate a producer lagging by hours."""
    return _split_in_half(rows.sort_by("logged_at"))[1], rows


def _split_into_partial_batches(rows):
    """Split every batch across two tables, duplicating a few rows from the first table in the second."""
    first, second = _split_in_half(rows.sort_by("f5"))
    return first, pa.concat_tables([second, first[:10]])


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Provide a runner that streams a table as two files, fails a write on the second and returns the rerun's result."""

    def run_with_restart(job, table_name, failure_path, split_fn=_split_in_half):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        first, second = split_fn(
            pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        )
        pq.write_table(first, input_dir / "first.parquet")
        job.run(stream_files(spark, str(input_dir), table_name))
        pq.write_table(second, input_dir / "second.parquet")
        with stopped_at(failure_path):
            job.run(stream_files(spark, str(input_dir), table_name))
        return job.run(stream_files(spark, str(input_dir), table_name))

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "name", "stop", "cut", "statement"),
    [
        (
            RequestIngest,
            "request_log",
            f"/late/{LATER_HOUR_PARTITION}",
            _split_in_half,
            streams_sql.INGESTED_REQUESTS,
        ),
        (
            MetricsExport,
            "request_log",
            f"/counted/{LATER_HOUR_PARTITION}",
            _split_in_half,
            streams_sql.EXPORTED_SERIES,
        ),
        (
            RollbackAlerts,
            "request_log",
            "/alerts/",
            _split_with_late_replay,
            streams_sql.ROLLBACK_ALERTS,
        ),
        (
            LiveAccuracy,
            "prediction_log",
            f"/counted/{LATER_HOUR_PARTITION}",
            _split_in_half,
            streams_sql.DAILY_CONFUSION,
        ),
        (
            CounterTotals,
            "metric_samples",
            "/totals/",
            _split_in_half,
            streams_sql.COUNTER_TOTALS,
        ),
    ],
    ids=["ingest", "export", "alerts", "accuracy", "counters"],
)
def test_restarted_stream_matches_reference_sql(
    interrupted, workspace, awkward_dir, job, name, stop, cut, statement
):
    assert_tables_equal(
        interrupted(job(workspace), name, stop, cut), run_sql(statement, awkward_dir)
    )


def test_deduplicates_micro_batches_too_large_to_broadcast(
    interrupted, workspace, awkward_dir, monkeypatch
):
    monkeypatch.setattr(base, "MAX_BROADCAST_IDS", 0)
    result_df = interrupted(MetricsExport(workspace), "request_log", "/series/")
    assert_tables_equal(result_df, run_sql(streams_sql.EXPORTED_SERIES, awkward_dir))


def test_request_rate_monitor_drops_and_counts_late_requests(
    spark, interrupted, workspace, awkward_dir
):
    job = RequestRateMonitor(workspace)
    result_df = interrupted(job, "request_log", "/dropped/", _split_with_late_replay)
    assert_tables_equal(result_df, run_sql(streams_sql.LIVE_REQUEST_RATE, awkward_dir))
    late_df = (
        read_table(spark, awkward_dir, "request_log")
        .filter(is_late())
        .select("request_id")
        .distinct()
    )
    assert job.dropped.read().agg(F.sum("n_requests")).first()[0] == late_df.count()


def test_scoring_requests_are_served_and_logged_exactly_once(
    spark, interrupted, workspace, awkward_dir
):
    service = ScoringService(workspace, read_table(spark, awkward_dir, "served_models"))
    result_df = interrupted(
        service, "score_requests", f"/request_log/{LATER_HOUR_PARTITION}"
    )
    predictions = run_sql(streams_sql.SERVED_PREDICTIONS, awkward_dir)
    assert_tables_equal(result_df.select(*predictions.column_names), predictions)
    latency_dfs = [
        log.read().select("request_id", "latency_ms")
        for log in (service.request_log, service.responses)
    ]
    assert_tables_equal(latency_dfs[0].filter("latency_ms > 0"), latency_dfs[1])
    statuses = run_sql(scoring_sql.REQUEST_STATUSES, awkward_dir).select(
        ["request_id", "status"]
    )
    assert_tables_equal(
        service.request_log.read().select("request_id", "status"), statuses
    )
    assert_tables_equal(
        service.rejected.read().select("request_id", "status"),
        statuses.filter(pc.field("status") != "200"),
    )


def test_routing_applies_traffic_changes_and_releases_by_event_time(spark, data_dir):
    served_df = serve_rollout_job(spark, data_dir)
    assert_tables_equal(
        served_df.drop("latency_ms"), run_sql(streams_sql.ROLLOUT_PREDICTIONS, data_dir)
    )
    assert served_df.agg(
        F.count_distinct("served_version"), F.every(F.col("latency_ms") > 0)
    ).first() == (3, True)


def test_service_picks_up_releases_and_traffic_changes_after_startup(
    spark, tiny_dir, workspace, tmp_path
):
    models = load_served_models(read_table(spark, tiny_dir, "served_models"))

    def release_model(route):
        releases.import_canary(models[route], workspace, 0)
        deployments_df = releases.with_exports(
            create_table_df(spark, "deployments", []), workspace, 0
        )
        releases.promote(
            deployments_df, create_table_df(spark, "stage_events", []), workspace, route
        )
        return deployments_df

    def send_requests(*minutes):
        body = json.dumps({"instances": [[0.5] * 20]})
        rows = [
            {"request_id": minute, "ts": at(minutes=minute), "body": body}
            for minute in minutes
        ]
        write_records(
            tmp_path / "inbox" / f"{minutes[0]}.parquet", "score_requests", rows
        )
        responses = collect_by_key(
            service.run(stream_files(spark, str(tmp_path / "inbox"), "score_requests")),
            "request_id",
        )
        return [
            (responses[minute]["route"], responses[minute]["served_version"])
            for minute in minutes
        ]

    service = ScoringService(workspace, routing=RoutingSettings(canary_percent=0))
    with pytest.raises(InputError, match="not promoted"):
        send_requests(1)
    release_model("primary")
    assert send_requests(1) == [("primary", 1)]
    change = {
        "change_id": 1,
        "ts": at(minutes=10),
        "model_id": 0,
        "canary_percent": 100,
    }
    configure_traffic(
        create_table_df(spark, "traffic_changes", [change]),
        release_model("canary"),
        workspace,
        "all",
    )
    assert send_requests(9, 10) == [("primary", 2), ("canary", 2)]
    service.routing = RoutingSettings(canary_enabled=False, canary_percent=100)
    assert send_requests(11) == [("primary", 2)]
    assert (
        gates.measure_windows(service.request_log.read())
        .filter("primary_p90 IS NULL")
        .isEmpty()
    )


@pytest.mark.usefixtures("either_size")
def test_drift_monitor_merges_partial_batches_without_rereading_reference(
    spark, interrupted, workspace, awkward_dir, tmp_path
):
    reference_path = Path(
        shutil.copy(Path(awkward_dir, "training_rows.parquet"), tmp_path)
    )
    job = DriftMonitor(workspace, read_table(spark, str(tmp_path), "training_rows"))
    reference_path.write_text("Reading this again would fail.")
    result_df = interrupted(job, "batch_rows", "/scores/", _split_into_partial_batches)
    assert_tables_equal(result_df, run_sql(drift_sql.FEATURE_SCORES, awkward_dir))


def test_counter_totals_scan_history_only_for_samples_in_old_hours(
    spark, workspace, tmp_path, monkeypatch
):
    job, full_scans = CounterTotals(workspace), []
    read_hours = job.hours.read
    monkeypatch.setattr(job.hours, "read", lambda: full_scans.append(1) or read_hours())

    def process_batch(batch_id, values_by_hour):
        series = {"model_id": 1, "replica": "a", "metric": "requests_total"}
        rows = [
            series | {"ts": at(hours=hour), "sample_value": value}
            for hour, value in values_by_hour.items()
        ]
        write_records(
            tmp_path / "inbox" / f"{batch_id}.parquet", "metric_samples", rows
        )
        (totals,) = job.run(
            stream_files(spark, str(tmp_path / "inbox"), "metric_samples")
        ).collect()
        return totals.n_samples, totals.total_increase, totals.n_resets, len(full_scans)

    assert process_batch(1, {hour: 10.0 * hour for hour in range(9)}) == (9, 80, 0, 0)
    assert process_batch(2, {7.5: 5.0, 9: 90.0}) == (11, 70 + 90, 1, 0)
    assert process_batch(3, {1.5: 1.0}) == (12, 10 + 70 + 90, 2, 1)


def test_alerts_are_extended_merged_and_retracted(spark, workspace, tmp_path):
    def process_batch(batch_id, *requests):
        defaults = {"model_id": 1, "route": "primary", "logged_at": at(minutes=65)}
        rows = [
            defaults
            | {
                "request_id": 100 * batch_id + index,
                "ts": at(minutes=minute),
                "status": status,
            }
            for index, (minute, status) in enumerate(requests)
        ]
        write_records(tmp_path / "inbox" / f"{batch_id}.parquet", "request_log", rows)
        alerts_df = RollbackAlerts(workspace).run(
            stream_files(spark, str(tmp_path / "inbox"), "request_log")
        )
        return sorted(
            (row["alert_start"], row["n_windows"]) for row in records(alerts_df)
        )

    assert process_batch(1, (55, "500"), (65, "500")) == [
        (at(minutes=55), 1),
        (at(minutes=65), 1),
    ]
    assert process_batch(2, (60, "500")) == [(at(minutes=55), 3)]
    assert process_batch(3, *[(65, "200")] * 19) == [(at(minutes=55), 2)]
