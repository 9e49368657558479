"""Per-model inference dashboard panels, computed from the metric samples scraped in one period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.numeric import all_of
from modelkeel.functions.serving import ROUTES, is_success
from modelkeel.operators.scraped import get_latest_gauges

# Maps each single-value tile to the labels of the gauge it displays.
GAUGE_TILES = {
    "primary_version": {"metric": "model_version", "route": "primary"},
    "production_auc": {"metric": "model_test_auc", "stage": "Production"},
    "staging_auc": {"metric": "model_test_auc", "stage": "Staging"},
    "ks_mean": {"metric": "drift_ks_mean"},
    "psi_mean": {"metric": "drift_psi_mean"},
}


def tiles(samples: DataFrame, rates: DataFrame) -> DataFrame:
    """For each model in ``samples``, return each tile's latest value and each route's success count in ``rates``."""

    def get_latest_value(labels: dict[str, str]) -> Column:
        matches_labels = all_of(F.col(name) == value for name, value in labels.items())
        return F.max(F.when(matches_labels, F.struct("ts", "sample_value")))[
            "sample_value"
        ]

    def count_successes(route: str) -> Column:
        return F.sum(
            F.when(
                (F.col("route") == route) & is_success(), F.col("increase")
            ).otherwise(0.0)
        )

    metrics_df = (
        samples.select("model_id")
        .distinct()
        .unionByName(get_latest_gauges(samples), allowMissingColumns=True)
        .unionByName(rates, allowMissingColumns=True)
    )
    return metrics_df.groupBy("model_id").agg(
        *[get_latest_value(labels).alias(name) for name, labels in GAUGE_TILES.items()],
        *[count_successes(route).alias(f"{route}_ok") for route in ROUTES],
    )


def traffic_split(rates: DataFrame) -> DataFrame:
    """For each minute, return each route's successful request rate and its share of the model's total."""
    total_rps = F.sum("rps").over(Window.partitionBy("minute_start", "model_id"))
    return rates.filter(is_success()).select(
        "minute_start",
        "model_id",
        "route",
        F.col("rps").alias("ok_rps"),
        F.try_divide("rps", total_rps).alias("route_share"),
    )
