"""Schemas and readers for the platform's input tables. Schemas are explicit, never inferred."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.clock import EPOCH, MICROSECOND

FEATURES = tuple(f"f{i}" for i in range(20))


def feature_fields(data_type: str, features: Iterable[str] = FEATURES) -> str:
    """Return a DDL schema fragment that declares every feature as ``data_type``."""
    return ", ".join(f"`{name}` {data_type}" for name in features)


SCHEMAS = {
    "training_rows": f"row_id bigint, {feature_fields('double')}, target int",
    "batch_rows": (
        "record_id bigint, batch_ts timestamp, row_id bigint, event_ts timestamp, "
        f"{feature_fields('double')}, target int"
    ),
    "csv_lines": "file_name string, line_no bigint, folder string, line_text string",
    "prediction_log": (
        "prediction_id bigint, ts timestamp, model_id bigint, model_version int, route string, "
        "row_id bigint, probability double, target int"
    ),
    "score_requests": "request_id bigint, ts timestamp, body string",
    "served_models": (
        "route string, feature_order array<string>, scaler_mean array<double>, scaler_scale array<double>, "
        "layers array<struct<activation: string, kernel: array<array<double>>, bias: array<double>>>"
    ),
    "request_log": (
        "request_id bigint, ts timestamp, logged_at timestamp, model_id bigint, route string, "
        "status string, latency_ms double, batch_size int"
    ),
    "metric_samples": (
        "model_id bigint, ts timestamp, replica string, metric string, route string, status string, "
        "stage string, le double, sample_value double"
    ),
    "runs": (
        "run_id string, experiment string, model_id bigint, run_name string, start_time timestamp, "
        "end_time timestamp, status string, params map<string, string>, metrics map<string, double>, "
        "tags map<string, string>"
    ),
    "stage_events": "event_id bigint, ts timestamp, model_id bigint, model_version int, stage string, run_id string",
    "deployments": (
        "model_id bigint, model_name string, promote_approved string, canary_dirs array<string>, "
        "prod_dirs array<string>, state_json string"
    ),
    "traffic_changes": "change_id bigint, ts timestamp, model_id bigint, canary_percent int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_validated_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema for ``table_name``, checking that all declared columns exist.

    With an explicit schema, Spark silently reads missing columns as null; this raises an error listing them.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file at ``path`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum = (
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
        or 0
    )
    return f"files-{checksum % 2**64:016x}"


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the same table as ``read_table``, but as a stream."""
    return stream_files(spark, table_path(data_dir, table_name), table_name)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``InputError`` listing any of ``columns`` that are missing from ``df``."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in actual_cols]
    if missing_cols:
        raise InputError(
            f"Columns absent from {source_name}: {', '.join(missing_cols)}."
        )


def get_time_range(df: DataFrame, column: str = "ts") -> list[datetime | None]:
    """Return the min and max timestamps (both None if empty). As filter literals, they let Spark prune scans."""
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return [
        None if micros is None else EPOCH + micros * MICROSECOND for micros in bounds
    ]


def get_max_timestamp(df: DataFrame, column: str = "ts") -> datetime | None:
    """Return the upper bound of ``get_time_range``."""
    return get_time_range(df, column)[1]
