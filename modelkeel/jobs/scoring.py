"""Offline jobs for batch scoring and request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.serving import is_success
from modelkeel.operators.requests import validate
from modelkeel.operators.scoring import Model, score_rows
from modelkeel.session import materialize
from modelkeel.sources.deliveries import batch_partition_spec
from modelkeel.sources.stored import VersionedTable
from modelkeel.sources.tables import SCHEMAS
from modelkeel.sources.workspace import Workspace


def score_batches(
    batches_df: DataFrame, model: Model, workspace: Workspace
) -> DataFrame:
    """Score every row, write the scores partitioned by batch, and return the persisted scores."""
    schema = "record_id bigint, batch_ts timestamp, row_id bigint, probability double, predicted int"
    return VersionedTable(workspace / "scores", schema, batch_partition_spec()).replace(
        score_rows(batches_df, model)
    )


def rejected_requests(workspace: Workspace) -> VersionedTable:
    """Return the table of requests rejected by the latest validation run, with their body and status."""
    return VersionedTable(
        workspace / "rejected_requests", f"{SCHEMAS['score_requests']}, status string"
    )


def validate_requests(
    requests_df: DataFrame, model: Model, workspace: Workspace
) -> DataFrame:
    """Return the response status each distinct request would receive, and persist the rejected requests."""
    validated_df = validate(requests_df, len(model.scaler.feature_order)).drop(
        "instances"
    )
    # Null out valid request bodies before deduplicating, so little more than IDs is shuffled.
    results_df = materialize(
        validated_df.withColumn("body", F.when(~is_success(), F.col("body"))).distinct()
    )
    rejected_requests(workspace).replace(results_df.filter(~is_success()))
    return results_df.select("request_id", "status", "n_instances", "n_wrong_length")
