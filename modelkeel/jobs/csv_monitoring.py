"""Drift monitoring for incoming CSV files. Each file is a batch, and there may be too many to list on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs.monitoring import (
    NO_BATCH_MESSAGE,
    build_drift_check,
    drift_checks_to_runs,
)
from modelkeel.operators.csv_checks import check_lines
from modelkeel.operators.drift import DriftCheck, summarise_scores
from modelkeel.session import materialize, repartition_across_cores, run_concurrently
from modelkeel.settings import DriftRule, Tracking
from modelkeel.sources.stored import VersionedTable, hash_partition_spec
from modelkeel.sources.workspace import Workspace

# Drift checks ignore labels, so lines with an invalid target are still usable.
USABLE_LINE_STATUSES = ("ok", "bad_target")
FILE_BUCKETS = 8


class FileMonitor:
    """Track drift results per file and PSI bin count, along with per-feature scores and quarantined lines."""

    def __init__(
        self,
        workspace: Workspace,
        rule: DriftRule = DriftRule(),
        tracking: Tracking = Tracking(),
    ) -> None:
        def build_table(name: str, columns_ddl: str) -> VersionedTable:
            folder = workspace / "drift/files" / name
            return VersionedTable(
                folder,
                f"file_name string, {columns_ddl}",
                hash_partition_spec("file_name", FILE_BUCKETS),
            )

        self.workspace = workspace
        self.rule = rule
        self.tracking = tracking
        self.quarantine = build_table(
            "quarantine",
            "line_no bigint, verdict string, bad_column string, line_text string",
        )
        self.scores = build_table(
            "scores", "n_bins int, feature string, ks double, psi double"
        )
        self.checks = build_table(
            "checks",
            "n_bins int, n_rows bigint, n_rejected bigint, n_features int, ks_mean double, psi_mean double, "
            "drift_detected boolean",
        )

    def check(
        self,
        reference_df: DataFrame,
        lines_df: DataFrame,
        bin_counts: Sequence[int] = (),
        reference_version: str | None = None,
    ) -> DataFrame:
        """Check each new or appended file in full for drift and return the stored results for all input files.

        ``bin_counts`` defaults to the rule's ``psi_bins``. Results are written last, so a rerun completes an
        interrupted run. The reference data is read only on the first run for a ``reference_version`` and bin counts.
        """
        psi_bin_counts = sorted(
            {DriftRule(psi_bins=n_bins).psi_bins for n_bins in bin_counts}
            or {self.rule.psi_bins}
        )
        line_counts_df = lines_df.groupBy("file_name").agg(
            F.count_if(F.col("line_no") != 1).alias("n_lines")
        )
        requested_df = materialize(
            line_counts_df.withColumn("n_bins", F.explode(F.lit(psi_bin_counts)))
        )
        keys = ["file_name", "n_bins"]
        if requested_df.isEmpty():
            raise InputError(NO_BATCH_MESSAGE)
        processed_df = self.checks.read().selectExpr(
            *keys, "n_rows + n_rejected AS n_judged"
        )
        pending_df = requested_df.join(processed_df, keys, "left").filter(
            "n_lines IS DISTINCT FROM n_judged"
        )
        truncated_file = F.min(
            F.when(F.col("n_lines") < F.col("n_judged"), F.col("file_name"))
        )
        truncated_file, checksum, n_lines = pending_df.agg(
            truncated_file,
            F.bit_xor(F.xxhash64(*requested_df.columns)),
            F.sum("n_lines"),
        ).first()
        if truncated_file:
            raise InputError(
                f"{truncated_file} has fewer lines than before; give all its parts, or none."
            )
        if checksum is not None:
            pending_lines_df = repartition_across_cores(
                lines_df.join(pending_df, "file_name", "left_semi"),
                n_lines // len(psi_bin_counts),
            )
            drift_check = build_drift_check(
                reference_df, reference_version, self.workspace, *psi_bin_counts
            )
            self._judge(drift_check, pending_lines_df, pending_df, f"files{checksum}")
        return self.checks.read().join(requested_df, keys, "left_semi")

    def _judge(
        self,
        drift_check: DriftCheck,
        lines_df: DataFrame,
        pending_df: DataFrame,
        load_id: str,
    ) -> None:
        keys = ["file_name", "n_bins"]
        is_usable = F.col("verdict").isin(*USABLE_LINE_STATUSES)
        parsed_df = check_lines(lines_df, drift_check.features, USABLE_LINE_STATUSES)
        parsed_df = materialize(
            parsed_df.withColumn("line_text", F.when(~is_usable, F.col("line_text")))
        )
        scores_df = materialize(
            drift_check.scores(parsed_df.filter(is_usable), "file_name")
        )
        results_df = materialize(
            pending_df.join(
                parsed_df.groupBy("file_name").agg(
                    F.count_if(is_usable).alias("n_rows")
                ),
                "file_name",
                "left",
            )
            .join(summarise_scores(scores_df, self.rule, "file_name"), keys, "left")
            .fillna({"n_rows": 0, "n_features": 0, "drift_detected": False})
            .withColumn("n_rejected", F.col("n_lines") - F.col("n_rows"))
        )
        runs_df = drift_checks_to_runs(
            results_df,
            self.tracking,
            file_name=F.col("file_name"),
            n_bins=F.col("n_bins"),
        )
        run_concurrently(
            self.workspace.spark,
            lambda: self.quarantine.upsert(
                parsed_df.filter(~is_usable), ["file_name", "line_no"], load_id
            ),
            lambda: self.scores.upsert(scores_df, keys, load_id),
            lambda: self.workspace.revised_runs.upsert(runs_df, ["run_id"], load_id),
        )
        self.checks.upsert(results_df, keys, load_id)
