"""Estimates stay within their error bounds, measured against exact results on the full data."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from modelkeel.operators.evaluation import Outcomes, estimate_auc
from modelkeel.plans import drift, drift_sql, evaluation, evaluation_sql, telemetry
from modelkeel.session import create_local_df
from modelkeel.sources.tables import FEATURES
from tests.comparison import run_sql
from tests.helpers import collect_by_key, pairwise_auc, records


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    """Return a directory of edge-case tables, or of tables large enough to force sketch compaction."""
    return request.getfixturevalue(request.param)


def _read(folder, table_name):
    return pd.read_parquet(Path(folder, f"{table_name}.parquet"))


def _finite(column):
    return column[np.isfinite(column)].to_numpy()


def _assert_percentiles(values, estimates, rank_tolerance):
    if not len(values):
        assert set(estimates.values()) == {None}
        return
    assert list(estimates.values()) == sorted(estimates.values())
    for percentile, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percentile / 100 + rank_tolerance) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - rank_tolerance) * len(
            values
        ) - 1


def _assert_profile(row, values, percentiles, rank_tolerance):
    assert row["n"] == len(values)
    assert row["approx_distinct"] == pytest.approx(
        len(np.unique(values)), rel=0.05, abs=2 if len(values) else 0
    )
    _assert_percentiles(
        values,
        {percentile: row[f"p{percentile:02d}"] for percentile in percentiles},
        rank_tolerance,
    )


def test_batch_profiles(spark, folder):
    batches = _read(folder, "batch_rows").groupby("batch_ts")
    actual = collect_by_key(
        drift.batch_profile_approx(spark, folder), "batch_ts", "feature"
    )
    assert len(actual) == len(batches) * len(FEATURES)
    for ts, batch_pdf in batches:
        for feature in FEATURES:
            _assert_profile(
                actual[ts, feature],
                _finite(batch_pdf[feature]),
                [1, 5, 25, 50, 75, 95, 99],
                0.01,
            )


def test_merged_daily_profiles(spark, folder):
    batches = _read(folder, "batch_rows")
    daily_groups = batches.groupby(batches.batch_ts.dt.date)
    actual = collect_by_key(
        drift.profile_merge_approx(spark, folder), "batch_date", "feature"
    )
    assert len(actual) == len(daily_groups) * len(FEATURES)
    for date, day_pdf in daily_groups:
        for feature in FEATURES:
            row = actual[date, feature]
            values = _finite(day_pdf[feature])
            _assert_profile(row, values, [50, 90], 0.02)
            expected = (
                [values.min(), values.max(), pytest.approx(values.mean())]
                if len(values)
                else [None] * 3
            )
            assert [row["min_value"], row["max_value"], row["mean"]] == expected
            assert row["n_batches"] == day_pdf.batch_ts.nunique()


def _psi(reference, batch, bin_edges):
    if not len(batch):
        return None
    total = 0.0
    for bin_index in range(len(bin_edges) - 1 if len(bin_edges) >= 3 else 0):
        fractions = []
        for values in (reference, batch):
            in_range_values = values[
                (values >= bin_edges[0]) & (values <= bin_edges[-1])
            ]
            in_bin = (
                np.searchsorted(bin_edges[1:-1], in_range_values, side="right")
                == bin_index
            )
            fractions.append(max(in_bin.mean() if len(in_range_values) else 0, 1e-6))
        total += (fractions[1] - fractions[0]) * math.log(fractions[1] / fractions[0])
    return total


def test_psi_on_estimated_deciles(spark, folder):
    training = _read(folder, "training_rows")
    batches = _read(folder, "batch_rows").groupby("batch_ts")
    actual = records(drift.drift_psi_approx(spark, folder))
    assert len(actual) == len(batches) * len(FEATURES)
    for row in actual:
        reference, batch = (
            _finite(pdf[row["feature"]])
            for pdf in (training, batches.get_group(row["batch_ts"]))
        )
        assert (row["n_reference"], row["n_batch"]) == (len(reference), len(batch))
        assert (row["deciles"][0], row["deciles"][-1]) == (
            reference.min(),
            reference.max(),
        )
        _assert_percentiles(
            reference, dict(zip(range(0, 101, 10), row["deciles"], strict=True)), 0.001
        )
        assert row["psi"] == pytest.approx(
            _psi(reference, batch, sorted(set(row["deciles"]))), abs=1e-9
        )


@pytest.mark.parametrize(
    ("query", "statement", "keys", "measure", "error"),
    [
        (
            drift.drift_ks_approx,
            drift_sql.KS_STATISTICS,
            ["batch_ts", "feature", "n_reference", "n_batch"],
            "ks",
            0.01,
        ),
        (
            evaluation.eval_auc_approx,
            evaluation_sql.MODEL_AUC,
            ["model_id", "n_positive", "n_negative"],
            "auc",
            0.005,
        ),
    ],
    ids=["ks", "auc"],
)
def test_estimated_statistics(spark, folder, query, statement, keys, measure, error):
    actual = {
        key: row[f"{measure}_estimate"]
        for key, row in collect_by_key(query(spark, folder), *keys).items()
    }
    expected = {
        tuple(row[key] for key in keys): row[measure]
        for row in run_sql(statement, folder).to_pylist()
    }
    assert actual == pytest.approx(expected, abs=error)


def test_estimated_auc_is_accurate_for_tightly_clustered_probabilities(spark):
    rng = np.random.default_rng(6)
    targets = rng.integers(2, size=300)
    base_scores = (rng.random(300) + targets / 2) / 1.5
    scores_by_key = {
        "middle": 0.3 + base_scores * 1e-9,
        "zero": base_scores * 1e-30,
        "one": 1 - base_scores * 1e-12,
        "wide": base_scores,
    }
    rows = (
        {"key": key, "target": int(t), "probability": p}
        for key in scores_by_key
        for t, p in zip(targets, scores_by_key[key])
    )
    outcomes = Outcomes(
        create_local_df(spark, rows, "key string, target int, probability double")
    )
    actual = dict(
        estimate_auc(outcomes, ["key"]).select("key", "auc_estimate").collect()
    )
    expected = {
        key: pairwise_auc(targets, scores.tolist())
        for key, scores in scores_by_key.items()
    }
    assert actual == pytest.approx(expected, abs=0.005)


def test_fleet_latency_percentiles(spark, folder):
    log = _read(folder, "request_log").drop_duplicates("request_id")
    log = log[np.isfinite(log.latency_ms)]
    groups = log.groupby([log.ts.dt.floor("h"), log.route.fillna("none")]).latency_ms
    actual = collect_by_key(
        telemetry.latency_quantiles_approx(spark, folder), "hour_start", "route"
    )
    assert len(actual) == len(groups)
    for key, latencies in groups:
        assert actual[key]["n"] == len(latencies)
        _assert_percentiles(
            latencies.to_numpy(),
            {p: actual[key][f"p{p}_ms"] for p in (50, 90, 99)},
            0.002,
        )
