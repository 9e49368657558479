"""Generators for small tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed CSV lines and JSON strings. Values are sampled from
small pools, so ties, equal timestamps and exact boundary values are common. Keys are skewed: model 1
and entity 1 account for about half of all rows.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

from modelkeel.sources.tables import FEATURES
from tests.helpers import at, write_records

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
MODELS = [1, 1, 1, 1, 2, 2, 3, -4]
TARGETS = [0, 0, 0, 1, 1, 1, None, -1]
MICROSECOND = timedelta(microseconds=1)


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    random.shuffle(rows)
    return rows


def _random_boundary_time(random: Random, minutes: int, step: int):
    """Return a random timestamp on a ``step``-minute boundary, or one microsecond before or after it."""
    return (
        at(minutes=random.randrange(0, minutes, step))
        + random.choice([-1, 0, 0, 1]) * MICROSECOND
    )


def _random_features(random: Random, shift: float = 0.0) -> dict:
    values = [random.gauss(shift, 1) for _ in range(6)] + [
        random.randrange(-8, 9) / 4 + shift for _ in range(6)
    ]
    values += [
        1e6 + random.randrange(9) / 8,
        0.1,
        random.choice([0.0, -0.0, 0.0, 1.0]),
        float(random.randrange(3)),
    ]
    values += [
        random.randrange(4) + 100 * shift,
        -random.expovariate(1),
        random.choice([0.0] * 30 + [5.0]),
        2.0**-20,
    ]
    row = dict(zip(FEATURES, values, strict=True))
    if random.random() < 0.2:
        row[random.choice(FEATURES)] = random.choice(NOT_FINITE)
    return row


def training_rows(random: Random) -> list[dict]:
    """Generate examples with duplicate feature vectors, including all-null and all-NaN ones."""
    pool = [_random_features(random) for _ in range(120)] + [
        dict.fromkeys(FEATURES),
        dict.fromkeys(FEATURES, math.nan),
    ] * 3
    return [
        {"row_id": n * 7 - 50, "target": random.choice(TARGETS)} | random.choice(pool)
        for n in range(161)
    ]


def batch_rows(random: Random) -> list[dict]:
    """Generate four batches: one like the training data, one shifted, one with a null column, one with a single row."""
    rows = []
    for hours, size, shift, overrides in [
        (0, 70, 0, {}),
        (1, 60, 0.5, {}),
        (24, 50, -9, {"f3": None}),
        (48, 1, 0, {}),
    ]:
        for _ in range(size):
            base_row = {
                "record_id": len(rows) * 37 % 1009,
                "batch_ts": at(hours=hours),
                "row_id": random.choice([1, 1, 1, 1, 2, 3, 4, 5, None]),
                "event_ts": random.choice(
                    [None, *[at(hours=hour) for hour in (-48, -24, -1, 0, 1, 2, 26)]]
                ),
                "target": random.choice(TARGETS),
            }
            rows.append(base_row | _random_features(random, shift) | overrides)
    return rows


def csv_lines(random: Random) -> list[dict]:
    """Generate CSV lines for files whose names sort differently by code point and by UTF-16 code unit."""
    edge_values = [
        "",
        " ",
        "NaN",
        " nan ",
        "inf",
        "1e999",
        "1e-3",
        "+.5",
        "5.",
        ".",
        "1f",
        "0x10",
        "٣",
        "\t1",
        "1\n",
        " 2 ",
    ]
    edge_lines = [
        "",
        "   ",
        "\t",
        ",".join([*FEATURES, "target"]),
        " , ".join([*FEATURES, "target"]),
        "1;2",
        "," * 20,
    ]
    rows = []
    for name, folder in [
        ("b", "train"),
        ("B", "val"),
        ("Ａ", "train"),
        ("\U00010400", "Train"),
        ("a", "test"),
    ]:
        for line_no in range(1, 61):
            values = ["0.1", "" if folder == "train" else "4"] + [
                f"{random.gauss(0, 3):.3f}" for _ in range(18)
            ]
            for _ in range(random.choice([0, 0, 1, 2])):
                values[random.randrange(2, 20)] = random.choice(edge_values)
            text = ",".join(
                [*values, random.choice(["0", "1"] * 6 + [" 1", "1.0", "", "2"])]
            )
            text = random.choice(edge_lines) if random.random() < 0.1 else text
            rows.append(
                {
                    "file_name": name,
                    "line_no": line_no,
                    "folder": folder,
                    "line_text": text,
                }
            )
    random.shuffle(rows)
    return rows


def prediction_log(random: Random) -> list[dict]:
    """Generate predictions at threshold values; model 3 has a single class and model -4 has a missing day."""
    rows = []
    for prediction_id in range(500):
        model_id = random.choice(MODELS)
        hours = random.choice(
            [-24, 48] if model_id == -4 else [-25, 0, 1, 2, 24, 25, 26, 50, 99]
        )
        valid_probabilities = [
            random.random(),
            random.randrange(21) / 20,
            random.randrange(21) / 20,
        ]
        rows.append(
            {
                "prediction_id": prediction_id,
                "ts": at(hours=hours) + random.choice([-1, 0, 0, 1]) * MICROSECOND,
                "model_id": model_id,
                "model_version": random.choice([1, 2]),
                "route": random.choice(
                    ["primary", "primary", "canary", "Canary", "all"]
                ),
                "row_id": random.choice([1, 1, 1, 2, 3, 9, None]),
                "probability": random.choice(
                    valid_probabilities * 8 + [-0.0, -0.1, 1.5, *NOT_FINITE]
                ),
                "target": 1 if model_id == 3 else random.choice(TARGETS),
            }
        )
    return _with_duplicates(random, rows)


def score_requests(random: Random) -> list[dict]:
    """Generate scoring requests with valid bodies and many kinds of malformed ones."""

    def make_instance(length: int = 20) -> list:
        return [
            random.choice([round(random.gauss(0, 2), 4), random.randrange(3)])
            for _ in range(length)
        ]

    def make_bodies() -> list:
        valid = json.dumps(
            {"instances": [make_instance() for _ in range(random.randint(1, 3))]}
        )
        bad_shapes = [
            [],
            [[]],
            [make_instance(19)],
            [make_instance(), make_instance(21)],
            make_instance(),
            [[make_instance()]],
            [None],
            None,
        ]
        bad_values = [
            [make_instance(19) + [value]]
            for value in (None, "1", True, 1e39, 1e30, math.nan)
        ]
        malformed = [
            None,
            "",
            "null",
            valid[:-1],
            valid + "}",
            valid + " x",
            f"[{valid}]",
            valid.replace('"', "'"),
        ]
        extra_fields = json.dumps(
            {"note": {"instances": 1}, "instances": [make_instance()], "_seal": 1},
            indent=2,
        )
        bad_instances = [
            json.dumps({"instances": value}) for value in bad_shapes + bad_values
        ]
        return (
            [valid] * 8
            + bad_instances
            + malformed
            + [extra_fields, valid.replace("inst", "Inst")]
        )

    bodies = make_bodies() + make_bodies() + make_bodies()
    rows = [
        {"request_id": i, "ts": _random_boundary_time(random, 120, 30), "body": body}
        for i, body in enumerate(bodies)
    ]
    return _with_duplicates(random, rows)


def served_models(random: Random) -> list[dict]:
    """Generate two small random networks that share a scaler."""
    feature_order = random.sample(FEATURES, len(FEATURES))
    scaler = {
        "feature_order": feature_order,
        "scaler_mean": [random.gauss(0, 1) for _ in feature_order],
        "scaler_scale": [
            1e6 if name == "f12" else random.uniform(1, 3) for name in feature_order
        ],
    }

    def make_layers() -> list[dict]:
        return [
            {
                "activation": "sigmoid" if n_out == 1 else "relu",
                "kernel": [
                    [random.gauss(0, 0.3) for _ in range(n_out)] for _ in range(n_in)
                ],
                "bias": [random.gauss(0, 0.1) for _ in range(n_out)],
            }
            for n_in, n_out in pairwise([20, 8, 4, 1])
        ]

    return [
        {"route": route, "layers": make_layers()} | scaler
        for route in ("canary", "primary")
    ]


def request_log(random: Random) -> list[dict]:
    """Generate requests on window, bucket and lateness boundaries; model 1 rarely fails so that gates can pass."""
    latencies = [
        -1.0,
        0.0,
        5.0,
        5.0,
        10.0,
        10.0,
        25.0,
        50.0,
        200.0,
        1000.0,
        1000.5,
        *NOT_FINITE,
    ]
    delays = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 0, -30, 10, 90)] + [
        timedelta(0, 600, 1)
    ]
    rows = []
    for i in range(2500):
        model_id = random.choice(MODELS)
        ts = _random_boundary_time(
            random, *random.choice([(10, 1), (130, 1), (130, 5)])
        )
        rows.append(
            {
                "request_id": i - 9,
                "ts": ts,
                "logged_at": ts + random.choice(delays),
                "model_id": model_id,
                "route": random.choice(
                    ["primary", "canary"] * 8 + [None, "none", "all", "Canary"]
                ),
                "status": random.choice(
                    ["200"] * (200 if model_id == 1 else 20) + ["500", "422", "200 "]
                ),
                "latency_ms": random.choice(
                    [random.choice(latencies), random.uniform(0, 40)]
                ),
                "batch_size": random.choice([1, 8, None, 2**31 - 1]),
            }
        )
    return _with_duplicates(random, rows)


def metric_samples(random: Random) -> list[dict]:
    """Generate counters with resets, gaps and conflicting samples, histograms with missing buckets, and gauges."""
    routes = ["primary", "canary", None]
    series = [
        {"metric": "requests_total", "route": r, "status": s}
        for r in routes
        for s in ("200", "500", None)
    ]
    series += [
        {"metric": "requests_total", "route": "none", "status": "200", "stage": "odd"}
    ]
    bounds = [5.0, 50.0, 1000.0, math.inf, math.inf, 0.0, math.nan, None]
    series += [
        {"metric": "latency_ms_bucket", "route": route, "le": le}
        for route in routes
        for le in bounds
    ]
    series += [{"metric": "model_version", "route": route} for route in routes]
    series += [
        {"metric": "model_test_auc", "stage": stage}
        for stage in ("Production", "Staging")
    ]
    rows = []
    for model_id, replica in [(1, "a"), (1, "b"), (2, "a")]:
        for series_index, labels in enumerate(series):
            value = float(random.randrange(100))
            step, n_samples = (5, random.randrange(12)) if series_index else (1, 99)
            for minute in sorted(random.sample(range(0, 125, step), n_samples)):
                value = random.choice([value, value + 9, value + 40, value + 0.5, 2.0])
                sample = random.choice([value] * 20 + NOT_FINITE)
                rows.append(
                    {
                        "model_id": model_id,
                        "replica": replica,
                        "ts": at(minutes=minute),
                        "sample_value": sample,
                    }
                )
                rows[-1] |= labels
    for _ in range(300):
        rows.append(
            {
                "model_id": random.choice(MODELS),
                "replica": random.choice("ab"),
                "ts": at(hours=-random.randrange(-2, 90, 2))
                - random.choice([0, 0, 1]) * MICROSECOND,
                "metric": random.choice(["drift_ks_mean", "drift_psi_mean"]),
                "sample_value": random.choice(
                    [0.01, 0.15, 0.25, 0.3, 0.3, *NOT_FINITE[:2]]
                ),
            }
        )
    return _with_duplicates(random, rows)


def runs(random: Random) -> list[dict]:
    """Generate runs with tied start times and maps that are null, empty or contain null values."""

    def sample_map(pools: dict[str, list]) -> dict | None:
        entries = {
            name: random.choice(pool)
            for name, pool in pools.items()
            if random.random() < 0.8
        }
        return random.choice([entries] * 8 + [{}, None])

    return [
        {
            "run_id": f"run-{i}",
            "experiment": random.choice(["big", "big", "big", "Big", "big "]),
            "model_id": random.choice([*MODELS, None]),
            "run_name": random.choice(["train", "train", "drift_check", "Train", None]),
            "start_time": _random_boundary_time(random, 600, 60),
            "end_time": random.choice([None, at(hours=11)]),
            "status": random.choice(["FINISHED"] * 4 + ["FAILED", "RUNNING"]),
            "params": sample_map(
                {
                    "hidden_units": ["[64, 32]", "[64,32]", "none", None],
                    "rate": ["0.001", "1e-3"],
                }
            ),
            "metrics": sample_map(
                {
                    "test_auc": [0.8, 0.795, 0.79, 0.9, 0.9, *NOT_FINITE[:3]],
                    "test_acc": [0.5, 0.7],
                }
            ),
            "tags": sample_map(
                {"drift_detected": ["true", "True", " true", "false", None]}
            ),
        }
        for i in range(200)
    ]


def stage_events(random: Random) -> list[dict]:
    """Generate model version transitions into and out of every stage, over the same period as the requests."""
    rows = [
        {
            "event_id": event_id,
            "ts": _random_boundary_time(random, 130, 5),
            "model_id": random.choice([1, 1, 1, 2, 3, 7]),
            "model_version": random.randint(1, 6),
            "stage": random.choice(
                [
                    "None",
                    "Staging",
                    "Staging",
                    "Production",
                    "Production",
                    "Archived",
                    "staging",
                ]
            ),
            "run_id": random.choice(
                [None, f"run-{random.randrange(220)}", f"run-{random.randrange(220)}"]
            ),
        }
        for event_id in random.sample(range(1000), 180)
    ]
    return _with_duplicates(random, rows)


def deployments(random: Random) -> list[dict]:
    """Generate deployments with invalid version-like directory names and many kinds of malformed state JSON."""
    dir_names = [
        "1",
        "2",
        "3",
        "002",
        "7",
        "9" * 18,
        "9" * 19,
        "3 ",
        "4\n",
        "-5",
        "+6",
        "٣",
        "",
        "latest",
        None,
    ]
    versions = ["1", '"2"', '"007"', "99", "null", "1.0", "-1", "true", '" 1"', "[1]"]
    states = [
        f'{{"last_good_prod_dir_version": {value}, "last_prod_registry_version": 4}}'
        for value in versions
    ]
    states += [
        None,
        "",
        "{}",
        f"[{states[0]}]",
        states[0][:-1],
        states[0] + "x",
        states[0].replace('"', "'"),
    ]

    def sample_dirs() -> list | None:
        return random.choice(
            [None, [], *[random.choices(dir_names, k=random.randint(1, 6))] * 6]
        )

    return [
        {
            "model_id": model_id,
            "model_name": f"model {model_id}",
            "promote_approved": (
                "TRUE"
                if model_id == 1
                else random.choice(["true", " true", "yes", None])
            ),
            "canary_dirs": sample_dirs(),
            "prod_dirs": sample_dirs(),
            "state_json": states[model_id % len(states)],
        }
        for model_id in range(1, 80)
    ]


def traffic_changes(random: Random) -> list[dict]:
    """Generate traffic changes that coincide with request timestamps, some with invalid percentages."""
    rows = [
        {
            "change_id": change_id,
            "ts": _random_boundary_time(random, 130, 5),
            "model_id": random.choice([1, 1, 1, 2, 500]),
            "canary_percent": random.choice([0, 10, 25, 50, 100, 101, -1, None]),
        }
        for change_id in random.sample(range(1000), 90)
    ]
    return _with_duplicates(random, rows)


TABLE_GENERATORS = (
    training_rows,
    batch_rows,
    csv_lines,
    prediction_log,
    score_requests,
    served_models,
    request_log,
    metric_samples,
    runs,
    stage_events,
    deployments,
    traffic_changes,
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate every table and write it to ``output_dir`` as Parquet."""
    for generator in TABLE_GENERATORS:
        write_records(
            output_dir / f"{generator.__name__}.parquet",
            generator.__name__,
            generator(Random(seed)),
        )
