"""Skew-aware operators match brute-force results and distribute large groups across slices."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.operators import ordered
from modelkeel.operators.asof import History
from modelkeel.operators.intervals import max_over_intervals
from modelkeel.operators.ordered import Ordering
from modelkeel.operators.quantiles import compute_exact_percentiles
from modelkeel.session import create_local_df
from tests.helpers import collect_by_key, physical_plan


def _sum(values):
    return sum(values) if values else None


def test_scans_match_brute_force(spark, either_size):
    rng = Random(1)
    rows = [
        {
            "key": rng.choice(["hot"] * 5 + [None, None, f"cold {rng.randrange(40)}"]),
            "sub": rng.choice([1, 2, None]),
            "place": position,
            "value": rng.choice([None, None, None, rng.randrange(-9, 9)]),
        }
        for position in range(400)
    ]
    df = create_local_df(spark, rows, "key string, sub int, place int, value int")
    ordering = Ordering.balanced(df, ["key"], ["place"])
    assert ordering.is_cut == (either_size == "large")
    kinds = [
        "running_sum",
        "running_max",
        "remaining_sum",
        "group_sum",
        "latest",
        "previous",
        "following",
    ]
    scans = {kind: getattr(ordered, kind)("value") for kind in kinds}
    scans |= {f"sub_{kind}": scan.within("sub") for kind, scan in scans.items()}
    actual = collect_by_key(ordering.scan(df, **scans), "place")

    assert len(actual) == len(rows)
    for row in rows:
        for prefix, keys in (("", ["key"]), ("sub_", ["key", "sub"])):
            group = [
                other
                for other in rows
                if other["value"] is not None and all(other[k] == row[k] for k in keys)
            ]
            before = [
                other["value"] for other in group if other["place"] < row["place"]
            ]
            up_to = [
                other["value"] for other in group if other["place"] <= row["place"]
            ]
            after = [other["value"] for other in group if other["place"] > row["place"]]
            aggregates = [
                _sum(up_to),
                max(up_to, default=None),
                _sum(after),
                _sum(up_to + after),
            ]
            nearest = [[None, *up_to][-1], [None, *before][-1], [*after, None][0]]
            assert [
                actual[row["place"]][prefix + kind] for kind in kinds
            ] == aggregates + nearest


def test_skewed_key_is_split_into_many_slices(spark):
    n_rows = 6_000_000
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "pow(id, 3) AS value"
    )
    ordering = Ordering.balanced(df, ["key"], ["value"])
    assert [row.key for row in ordering.cut_points.collect()] == [-1]
    max_slice_size = (
        ordering.with_slice(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < n_rows / 3 / 4


@pytest.mark.usefixtures("as_if_large")
def test_cut_point_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICES", 10)
    ordering = Ordering.balanced(spark.range(100_000), [], ["id"], min_slices=1000)
    assert 5 <= ordering.most_cuts <= 15


def test_percentiles_match_numpy(spark, either_size):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=997),
        "tied": rng.integers(3, size=500) / 2,
        "one": [4.0],
        "two": [1, 2],
    }
    rows = (
        {"key": key, "value": float(value)}
        for key, values in groups.items()
        for value in values
    )
    df = create_local_df(spark, rows, "key string, value double")
    percents = [0, 10, 25, 50, 99, 100]
    ordering = Ordering.balanced(df, ["key"], ["value"])
    assert ordering.is_cut == (either_size == "large")
    actual = collect_by_key(
        compute_exact_percentiles(df, ordering, percents), "key", "percent"
    )
    assert len(actual) == len(groups) * len(percents)
    for (key, percent), row in actual.items():
        values = np.array(groups[key])
        assert row["percentile"] == pytest.approx(
            np.percentile(values, percent), abs=1e-12
        )
        assert (row["n"], row["n_below"]) == (
            len(values),
            np.sum(values < row["percentile"]),
        )


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [
        (True, [None, 2, 2, None, 3, None, None, None]),
        (False, [None, None, 2, 2, 3, None, None, None]),
    ],
)
def test_asof_join_returns_row_in_effect_at_lookup_time(
    spark, either_size, inclusive, expected
):
    history = [
        (1, 10, 1, 1),
        (1, 10, 2, 2),
        (1, 20, 3, None),
        (1, 30, 4, 3),
        (1, 30, 4, 3),
    ]
    history += [(None, 0, 5, 8), (1, None, 6, 9)]
    lookups = [
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 20),
        (1, 99),
        (2, 99),
        (None, 99),
        (1, None),
    ]
    history_df = spark.createDataFrame(
        history, "key int, ts int, serial int, value int"
    )
    lookups_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(lookups)] * 2, "id int, key int, ts int"
    )
    joined = History(history_df, ["key"], ["value"], ["serial"]).look_up(
        lookups_df, "id", inclusive, distinct=True
    )
    assert [
        row.value for row in sorted(joined.collect(), key=lambda row: row.id)
    ] == expected


def test_history_with_unknown_row_size_is_not_broadcast(spark):
    df = spark.range(3).selectExpr("id AS key", "id AS ts", "string(id) AS note")
    joined = History(df, ["key"], ["note"]).look_up(
        df.selectExpr("key AS id", "key", "ts"), "id"
    )
    assert "Broadcast" not in physical_plan(joined)


def test_lookups_too_wide_for_codegen_skip_broadcast(spark):
    history = History(
        spark.range(3).selectExpr("id AS key", "id AS ts", "id AS value"),
        ["key"],
        ["value"],
    )
    for width, expect_broadcast in ((10, True), (120, False)):
        lookups = spark.range(3).selectExpr(
            "id", "id AS key", "id AS ts", *[f"id AS c{n}" for n in range(width)]
        )
        assert (
            "Broadcast" in physical_plan(history.look_up(lookups, "id"))
        ) == expect_broadcast


def test_max_over_intervals_matches_brute_force(spark):
    rng = Random(3)
    starts = [rng.randrange(70) for _ in range(60)]
    intervals = [
        (rng.choice("ab"), start, start + rng.randrange(30), rng.randrange(99))
        for start in starts
    ]
    intervals.append(("long", 5, 20_000, 1))
    expected = {}
    for key, start, stop, value in intervals:
        for position in range(start, stop):
            expected[key, position] = max(value, expected.get((key, position), value))
    intervals_df = spark.createDataFrame(
        intervals, "key string, start bigint, stop bigint, value int"
    )
    actual = collect_by_key(
        max_over_intervals(intervals_df, ["key"]), "key", "position"
    )
    assert {key: row["value"] for key, row in actual.items()} == expected
