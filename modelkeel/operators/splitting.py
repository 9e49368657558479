"""Train/validation/test splitting, dense row IDs and related data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.hashing import percent_bucket
from modelkeel.functions.labels import is_binary_label
from modelkeel.operators.ordered import Ordering, running_sum
from modelkeel.settings import SplitPercentages
from modelkeel.sources.tables import FEATURES

SPLITS = ("train", "val", "test")


def with_split(
    df: DataFrame, ratios: SplitPercentages = SplitPercentages()
) -> DataFrame:
    """Add a ``split`` column based on a hash of ``row_id``, so assignments stay stable as the table grows."""
    train_end = round(100 * ratios.train)
    val_end = round(100 * (ratios.train + ratios.val))
    bucket = F.col("_bucket")
    split = (
        F.when(bucket < train_end, "train")
        .when(bucket < val_end, "val")
        .otherwise("test")
    )
    return (
        df.withColumn("_bucket", percent_bucket("row_id"))
        .withColumn("split", split)
        .drop("_bucket")
    )


def train_rows(
    df: DataFrame, ratios: SplitPercentages = SplitPercentages()
) -> DataFrame:
    """Return the rows in the train split."""
    return df.filter(percent_bucket("row_id") < round(100 * ratios.train))


def with_dense_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``row_id`` ordered by ``order_by``, which must have no ties."""
    numbered = Ordering.balanced(df, [], order_by).scan(
        df, row_id=running_sum(F.lit(1))
    )
    return numbered.withColumn("row_id", F.col("row_id") - 1)


def require_disjoint(examples: DataFrame) -> None:
    """Raise ``InputError`` if a ``row_id`` appears in more than one split."""
    split_flags = [F.max((F.col("split") == name).cast("int")) for name in SPLITS]
    overlap = (
        examples.groupBy("row_id")
        .agg(sum(split_flags).alias("n_splits"))
        .filter(F.col("n_splits") > 1)
        .first()
    )
    if overlap:
        raise InputError(f"row_id {overlap.row_id} lies in {overlap.n_splits} splits.")


def audit_splits(examples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Report the size, class balance and data leakage of each split.

    A row is leaked if another split contains a row with identical features. Duplicates are counted per
    split in one aggregation instead of a self-join, so heavily duplicated examples add no extra cost.
    """
    count_conditions = {
        "rows": F.lit(True),
        "labelled": is_binary_label(),
        "positive": F.col("target") == 1,
    }
    counts_by_features = examples.groupBy(*features).agg(
        *[
            F.count_if((F.col("split") == split) & condition).alias(f"{split}_{kind}")
            for split in SPLITS
            for kind, condition in count_conditions.items()
        ]
    )
    total_count = sum(F.col(f"{split}_rows") for split in SPLITS)

    def summarize_split(split: str):
        split_count = F.col(f"{split}_rows")
        return F.struct(
            F.lit(split).alias("split"),
            F.sum(split_count).alias("n_rows"),
            F.try_divide(F.sum(split_count), F.sum(total_count)).alias("row_share"),
            F.try_divide(F.sum(f"{split}_positive"), F.sum(f"{split}_labelled")).alias(
                "positive_rate"
            ),
            F.sum(F.when(split_count < total_count, split_count).otherwise(0)).alias(
                "n_leaked"
            ),
        )

    summaries = counts_by_features.agg(
        F.array(*map(summarize_split, SPLITS)).alias("splits")
    )
    return summaries.select(F.inline("splits")).filter(F.col("n_rows") > 0)
