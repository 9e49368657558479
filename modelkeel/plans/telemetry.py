"""Request rate, error rate, latency and gauge queries over the request log and scraped metrics."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.dashboard import refresh_dashboard
from modelkeel.operators import scraped, telemetry
from modelkeel.sources.tables import read_table
from modelkeel.sources.workspace import Workspace


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by model, route and status over a one-minute window sliding every ten seconds."""
    return telemetry.request_rate(read_table(spark, data_dir, "request_log"))


def traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's share of its model's successful requests per minute."""
    return telemetry.compute_traffic_share(read_table(spark, data_dir, "request_log"))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success and error rates by model and route over a five-minute window sliding every minute."""
    return telemetry.error_rate(read_table(spark, data_dir, "request_log"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50 and p90 latency by model and route in five-minute tumbling windows."""
    return telemetry.compute_exact_latency(read_table(spark, data_dir, "request_log"))


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of ``latency_quantiles`` from the service's fixed histogram buckets."""
    return telemetry.compute_bucketed_latency(
        read_table(spark, data_dir, "request_log")
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide hourly latency percentiles by route, more precisely than histogram buckets allow."""
    return telemetry.estimate_fleet_latency(read_table(spark, data_dir, "request_log"))


def request_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide hourly requests, instances and latency by route and status, with subtotals."""
    return telemetry.compute_fleet_rollup(read_table(spark, data_dir, "request_log"))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second from scraped counters, summing across replicas and handling counter resets."""
    return scraped.compute_counter_rate(read_table(spark, data_dir, "metric_samples"))


def scraped_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p90 latency from scraped histogram buckets."""
    return scraped.compute_histogram_latency(
        read_table(spark, data_dir, "metric_samples")
    )


def gauge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge."""
    return scraped.get_latest_gauges(read_table(spark, data_dir, "metric_samples"))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every model's dashboard panels for the last hour and return the tiles."""
    return refresh_dashboard(
        read_table(spark, data_dir, "metric_samples"),
        Workspace.scratch(spark, "dashboard"),
    )
