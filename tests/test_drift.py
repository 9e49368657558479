"""Tests for the properties of the drift metrics and the output of the monitoring job."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs import monitoring
from modelkeel.jobs.csv_monitoring import FileMonitor
from modelkeel.operators import distributions, drift, ordered
from modelkeel.operators.distributions import (
    ks_statistics,
    compute_distribution_distances,
    build_value_ordering,
)
from modelkeel.operators.features import finite_values, is_complete
from modelkeel.operators.profiling import compute_exact_profile
from modelkeel.plans.drift_sql import BATCH_VERDICTS, FEATURE_SCORES
from modelkeel.session import create_local_df, materialize
from modelkeel.settings import DriftRule
from modelkeel.sources.csv_files import read_lines, write_csv
from modelkeel.sources.tables import FEATURES, read_table
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import at, collect_by_key, records, stopped_at

NORMAL = np.random.default_rng(4).normal(size=1000)
SAMPLES = {
    "same": NORMAL,
    "doubled": np.tile(NORMAL, 2),
    "shifted": NORMAL + 0.5,
    "far": NORMAL - 100,
}


def _make_samples_df(spark, samples):
    rows = (
        {"batch": name, "x": float(value)}
        for name, values in samples.items()
        for value in values
    )
    return create_local_df(spark, rows, "batch string, x double, empty double")


def test_scores_are_zero_without_drift_and_increase_with_shift(spark):
    check = drift.DriftCheck(
        _make_samples_df(spark, {"reference": NORMAL}), ["x", "empty"]
    )
    scores = collect_by_key(
        check.scores(_make_samples_df(spark, SAMPLES).fillna(1.0), "batch"),
        "batch",
        "feature",
    )
    for name in ("same", "doubled"):
        assert (scores[name, "x"]["ks"], scores[name, "x"]["psi"]) == (0, 0)
    assert scores["shifted", "x"]["ks"] == pytest.approx(
        math.erf(0.25 / math.sqrt(2)), abs=0.03
    )
    assert scores["shifted", "x"]["psi"] == pytest.approx(0.25, abs=0.06)
    assert scores["far", "x"]["ks"] == 1
    assert scores["far", "x"]["psi"] == pytest.approx(
        10 * (0.1 - 1e-6) * math.log(0.1 / 1e-6)
    )
    assert (scores["same", "empty"]["ks"], scores["same", "empty"]["psi"]) == (
        None,
        None,
    )


def test_psi_matches_hand_computed_values_for_5_7_and_20_bins(spark):
    """Reference bin counts are equal except in the right-closed last bin; the batch has one value in each end bin."""
    check = drift.DriftCheck(
        _make_samples_df(spark, {"reference": range(141)}), ["x"], 5, 7, 20
    )
    actual = collect_by_key(
        check.scores(_make_samples_df(spark, {"ends": [1, 140, 500]}), "batch"),
        "n_bins",
    )
    for n_bins, row in actual.items():
        bin_fraction = 140 / n_bins / 141
        last_bin_fraction = (140 / n_bins + 1) / 141
        fractions = [
            (0.5, bin_fraction),
            *[(1e-6, bin_fraction)] * (n_bins - 2),
            (0.5, last_bin_fraction),
        ]
        assert row["psi"] == pytest.approx(
            sum((a - e) * math.log(a / e) for a, e in fractions)
        )
    assert sorted(actual) == [5, 7, 20]


def test_supports_arbitrary_numeric_and_batch_columns(spark):
    reference = spark.range(100).selectExpr(
        "int(id) AS age", "float(id) AS `net income`"
    )
    batches = reference.selectExpr(
        "age + 25 AS age",
        "`net income`",
        "explode(array(date'2025-03-04', NULL)) AS day",
    )
    scores = drift.DriftCheck(reference, reference.columns).scores(batches, batch="day")
    (summary,) = drift.summarise_scores(scores, batch="day").collect()
    assert (summary.ks_by_feature, summary.drift_detected) == (
        pytest.approx([0.25, 0]),
        True,
    )


def test_ks_is_symmetric_and_invariant_under_increasing_transform(spark):
    def compute_ks(reference, batch):
        sample_dfs = _make_samples_df(spark, {"r": reference}), _make_samples_df(
            spark, {"b": batch}
        )
        return ks_statistics(*sample_dfs, "batch", ["x"]).first().ks

    left = np.array([1, 2, 2, 3])
    right = np.array([2, 3, 3, 3, 4])
    assert (
        compute_ks(left, right)
        == compute_ks(right, left)
        == compute_ks(np.exp(left), np.exp(right))
        == 3 / 4 - 1 / 5
    )


@pytest.mark.usefixtures("as_if_large")
def test_bin_pruning_preserves_exact_ks(spark):
    rng = np.random.default_rng(9)
    reference = np.round(rng.normal(size=3000), 3)
    # Use more batches than there are bits in the candidate-bin filter.
    batches = {
        f"{n}": np.round(rng.normal(n % 3 / 20, size=5 + 7 * n), 1 + n % 4)
        for n in range(70)
    }
    actual_df = ks_statistics(
        _make_samples_df(spark, {"r": reference}),
        _make_samples_df(spark, batches),
        "batch",
        ["x"],
    )

    def brute_force_ks(batch):
        points = np.concatenate([reference, batch])[:, None]
        return np.abs(
            (reference <= points).mean(axis=1) - (batch <= points).mean(axis=1)
        ).max()

    expected = {name: brute_force_ks(batch) for name, batch in batches.items()}
    assert dict(actual_df.select("batch", "ks").collect()) == pytest.approx(
        expected, abs=1e-15
    )


def test_wasserstein_equals_mean_absolute_difference_of_sorted_samples(
    spark, either_size
):
    other = np.random.default_rng(5).normal(size=1000)
    samples = {"same": NORMAL, "far": NORMAL - 100, "wider": NORMAL * 2, "other": other}
    actual = collect_by_key(
        compute_distribution_distances(
            _make_samples_df(spark, {"r": NORMAL}),
            _make_samples_df(spark, samples),
            "batch",
            ["x"],
        ),
        "batch",
    )
    for name, values in samples.items():
        assert actual[name]["wasserstein"] == pytest.approx(
            np.abs(np.sort(values) - np.sort(NORMAL)).mean(), abs=1e-11
        )
    assert actual["same"]["jensen_shannon"] == 0
    assert actual["far"]["jensen_shannon"] == pytest.approx(math.sqrt(math.log(2)))


def test_sort_partition_size_stays_bounded_on_large_input(spark, monkeypatch):
    rows_per_task = 4000
    original_scan = ordered.Ordering.scan
    scans = []

    def spy_scan(ordering, df, **kwargs):
        scanned_df = original_scan(ordering, df, **kwargs)
        scans.append((ordering, scanned_df))
        return scanned_df

    def max_group_size(df, *keys):
        return df.groupBy(*keys).count().agg(F.max("count")).first()[0]

    monkeypatch.setattr(ordered.Ordering, "scan", spy_scan)
    monkeypatch.setitem(vars(ordered), "SORTING_TASK_ROWS", rows_per_task)
    monkeypatch.setitem(vars(distributions), "TIER_ROWS", rows_per_task)
    df = spark.range(20 * rows_per_task).selectExpr(
        "if(id % 5 < 3, 0, id % 5) AS batch", "sin(id) AS x"
    )
    compute_distribution_distances(df, df, "batch", ["x"])
    (_, steps_df), (level_ordering, levels_df) = scans
    assert (
        max_group_size(
            materialize(steps_df.withColumn("task", F.spark_partition_id())), "task"
        )
        < 3 * rows_per_task
    )
    assert max_group_size(levels_df, *level_ordering.keys) <= rows_per_task


@pytest.mark.parametrize("tier_rows", [3, 100])
def test_wasserstein_matches_brute_force_with_tiers_ties_and_invalid_rows(
    spark, monkeypatch, either_size, tier_rows
):
    monkeypatch.setitem(vars(distributions), "TIER_ROWS", tier_rows)
    tied_values = np.concatenate([np.round(NORMAL[:300], 1), np.zeros(200)])
    samples = {
        "twice": np.tile(tied_values, 2),
        "one": [0.05],
        "ends": [-9, 9],
        "other": NORMAL[300:550],
    }
    invalid_df = create_local_df(
        spark,
        [{"batch": "one"}, {"batch": "ends", "x": math.inf}],
        "batch string, x double",
    )
    reference = (
        _make_samples_df(spark, {"r": tied_values}).drop("empty").union(invalid_df)
    )
    batches = (
        _make_samples_df(spark, samples | {"void": [math.nan], None: [1]})
        .drop("empty")
        .union(invalid_df)
    )

    def brute_force_wasserstein(batch):
        points = np.unique([*tied_values, *batch])
        cdf_diffs = (tied_values <= points[:, None]).mean(axis=1) - (
            batch <= points[:, None]
        ).mean(axis=1)
        return np.abs(cdf_diffs[:-1]) @ np.diff(points)

    actual = (
        compute_distribution_distances(reference, batches, "batch", ["x"])
        .select("batch", "wasserstein")
        .collect()
    )
    expected = {
        name: brute_force_wasserstein(batch) for name, batch in samples.items()
    } | {"void": None}
    assert dict(actual) == pytest.approx(expected, abs=1e-11)


@pytest.mark.usefixtures("as_if_large")
def test_distances_are_undefined_when_either_input_is_empty(spark):
    df = _make_samples_df(spark, {"b": NORMAL[:50]})
    actual_df = compute_distribution_distances(df.limit(0), df, "batch", ["x"])
    assert actual_df.select("n_batch", "wasserstein", "jensen_shannon").collect() == [
        (50, None, None)
    ]
    assert compute_distribution_distances(df, df.limit(0), "batch", ["x"]).isEmpty()


def test_drift_thresholds_are_inclusive_and_null_is_not_drift(spark):
    means = spark.createDataFrame(
        [(0.15, 0.0), (None, 0.25), (0.1499, 0.2499), (None, None)],
        "ks double, psi double",
    )
    verdicts = means.select(drift.has_drifted(F.col("ks"), F.col("psi"), DriftRule()))
    assert [row.drift_detected for row in verdicts.collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_monitor_records_each_batch_once_across_partial_loads_failures_and_reruns(
    spark, awkward_dir, workspace
):
    reference, batches = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    monitoring.monitor_drift(reference, batches.filter("record_id % 2 = 0"), workspace)
    with stopped_at("/gauges/"):
        monitoring.monitor_drift(
            reference, batches.filter(F.col("batch_ts") <= at(hours=1)), workspace
        )
    for _ in range(2):
        assert_tables_equal(
            monitoring.monitor_drift(reference, batches, workspace),
            run_sql(BATCH_VERDICTS, awkward_dir),
        )

    checks = collect_by_key(monitoring.drift_checks_table(workspace).read(), "batch_ts")
    for score in run_sql(FEATURE_SCORES, awkward_dir).to_pylist():
        check, feature_index = checks[score["batch_ts"]], FEATURES.index(
            score["feature"]
        )
        stored = (
            check["ks_by_feature"][feature_index],
            check["psi_by_feature"][feature_index],
        )
        assert stored == pytest.approx((score["ks"], score["psi"]))
    logged = [
        (run["metrics"]["ks_mean"], run["tags"]["drift_detected"])
        for run in records(workspace.run_log())
    ]
    assert sorted(logged) == sorted(
        (check["ks_mean"], str(check["drift_detected"])) for check in checks.values()
    )
    gauges = collect_by_key(workspace.gauges.read(), "ts", "metric")
    assert all(
        gauges[ts, "drift_psi_mean"]["sample_value"] == check["psi_mean"]
        for ts, check in checks.items()
    )
    exact_columns = ["batch_ts", "feature", "n", "min_value", "max_value"]
    expected_df = compute_exact_profile(batches).withColumnRenamed("n_finite", "n")
    assert_tables_equal(
        monitoring.batch_profiles_table(workspace).read().select(*exact_columns),
        expected_df.select(*exact_columns),
    )
    with pytest.raises(InputError, match="fewer rows than before"):
        monitoring.monitor_drift(
            reference, batches.filter("record_id % 2 = 1"), workspace
        )


def test_indexed_reference_version_is_not_reread(
    spark, awkward_dir, workspace, either_size
):
    reference, batches = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    unreadable_df = reference.filter(
        "raise_error('The reference was read again.') IS NULL"
    )
    with stopped_at("/gauges/"):
        monitoring.monitor_drift(
            reference,
            batches.filter("record_id % 2 = 0"),
            workspace,
            reference_version="first",
        )
    verdicts = monitoring.monitor_drift(
        unreadable_df, batches, workspace, reference_version="first"
    )
    assert_tables_equal(verdicts, run_sql(BATCH_VERDICTS, awkward_dir))
    for changed_df, version in (
        (unreadable_df, "second"),
        (unreadable_df.drop("f3"), "first"),
    ):
        with pytest.raises(Exception, match="was read again"):
            monitoring.build_drift_check(changed_df, version, workspace)


def test_incremental_csv_scores_match_parquet_scores(spark, tiny_dir, workspace):
    reference, batches = (
        read_table(spark, tiny_dir, name) for name in ("training_rows", "batch_rows")
    )
    batch = batches.filter(is_complete()).withColumn("batch_ts", F.lit(at()))
    write_csv(batch.select(*FEATURES, "target").coalesce(1), workspace / "inbox/new")
    (workspace / "inbox/new/damaged.csv").write_text("header\n1;2;3\n")
    lines = read_lines(workspace / "inbox")
    monitor = FileMonitor(workspace)
    monitor.check(reference, lines.filter("line_no < 50"), [5, 10])
    with stopped_at("files/checks"):
        monitor.check(reference, lines, [5, 10])
    malformed_result, valid_result = sorted(
        monitor.check(reference, lines, [5, 10]).filter("n_bins = 10").collect()
    )
    assert malformed_result[2:] == (0, 1, 0, None, None, False)
    assert monitor.quarantine.read().select("line_no", "verdict").collect() == [
        (2, "field_count")
    ]
    assert (workspace.run_log().count(), monitor.scores.read().count()) == (
        4,
        2 * len(FEATURES),
    )
    parquet_result = monitoring.monitor_drift(reference, batch, workspace).first()
    assert [valid_result.n_rows, *valid_result[4:]] == pytest.approx(parquet_result[1:])
    for predicate, expected_message in (
        ("line_no < 50", "fewer lines"),
        ("line_no < 0", "no batch"),
    ):
        with pytest.raises(InputError, match=expected_message):
            monitor.check(reference, lines.filter(predicate))


def test_monitor_raises_on_missing_batch_or_feature(spark, awkward_dir, workspace):
    reference, batches = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    cases = [
        (reference, batches.limit(0), "no batch"),
        (reference, batches.drop("f9"), "f9"),
        (reference.drop("f8"), batches, "f8"),
    ]
    for *inputs, expected_message in cases:
        with pytest.raises(InputError, match=expected_message):
            monitoring.monitor_drift(*inputs, workspace)


def test_only_sampled_rows_are_unpivoted_to_compute_cut_points(spark, monkeypatch):
    row_counts = []

    def spy_finite_values(df, *args, **kwargs):
        row_counts.append(df.count())
        return finite_values(df, *args, **kwargs)

    monkeypatch.setattr(distributions, "finite_values", spy_finite_values)
    df = spark.range(200_000).selectExpr("id AS x", "-sqrt(id) AS y")
    ordering = build_value_ordering(df, df.columns, 200_000, min_slices=100)
    assert 0 < sum(row_counts) < 2000
    slice_counts = (
        ordering.with_slice(finite_values(df, [], df.columns))
        .groupBy("feature_no", "_slice")
        .count()
    )
    n_values, max_slice_size = slice_counts.agg(F.sum("count"), F.max("count")).first()
    assert n_values == 400_000 and max_slice_size < 10_000
