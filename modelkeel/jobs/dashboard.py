"""Refresh the tables behind the inference dashboard."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.clock import EPOCH, HOUR, in_trailing_window
from modelkeel.functions.numeric import is_finite
from modelkeel.operators import dashboard, drift, scraped
from modelkeel.session import run_concurrently
from modelkeel.sources.stored import VersionedTable
from modelkeel.sources.tables import get_max_timestamp
from modelkeel.sources.workspace import Workspace


def refresh_dashboard(
    samples: DataFrame, workspace: Workspace, period: timedelta = HOUR
) -> DataFrame:
    """Overwrite each panel table using the ``period`` ending at the latest sample, and return the tiles."""

    def write_panel(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(
            workspace / "dashboard" / name, df.schema.toDDL()
        ).replace(df)

    in_window = in_trailing_window(
        F.col("ts"), get_max_timestamp(samples) or EPOCH, period
    )
    recent_samples = samples.filter(in_window & is_finite("sample_value"))
    rates, *_ = run_concurrently(
        workspace.spark,
        lambda: write_panel(
            "request_rate", scraped.compute_counter_rate(recent_samples)
        ),
        lambda: write_panel(
            "latency", scraped.compute_histogram_latency(recent_samples)
        ),
        lambda: write_panel("drift", drift.pivot_drift_gauges(recent_samples)),
    )
    write_panel("traffic_split", dashboard.traffic_split(rates))
    return write_panel("tiles", dashboard.tiles(recent_samples, rates))
