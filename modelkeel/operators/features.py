"""Selecting, reshaping and assembling feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.labels import is_binary_label
from modelkeel.functions.numeric import all_of, finite_test, is_finite, quoted
from modelkeel.sources.tables import FEATURES, require_columns

# Keys, timestamps, the split and the label describe an example but are never model inputs.
NON_FEATURE_COLUMNS = (
    "row_id",
    "record_id",
    "batch_ts",
    "event_ts",
    "file_name",
    "line_no",
    "split",
    "target",
)


def feature_columns(rows: DataFrame) -> list[str]:
    """Return the feature column names of ``rows`` in schema order."""
    return [name for name in rows.columns if name not in NON_FEATURE_COLUMNS]


def feature_name(features: Sequence[str] = FEATURES) -> Column:
    """Look up the ``feature`` name from ``feature_no``, so that only the index needs to be shuffled."""
    return F.get(F.lit(list(features)), "feature_no").alias("feature")


def unpivot_features(
    rows: DataFrame,
    ids: Sequence[Column | str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the ID columns, ``feature_no`` and ``value``."""
    values = F.expr(f"array({', '.join(map(quoted, features))})").cast("array<double>")
    return rows.select(*ids, F.posexplode(values).alias("feature_no", "value"))


def finite_values(
    rows: DataFrame,
    ids: Sequence[Column | str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Unpivot features to long format, dropping null, NaN and infinite values."""
    return unpivot_features(rows, ids, features).filter(is_finite("value"))


def unpivot(
    rows: DataFrame, ids: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to long format for analysis, keeping every value with its feature name and ``value_kind``."""
    value = F.col("feature_value")
    value_kind = (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(is_finite(value), "finite")
        .otherwise("infinite")
    )
    return rows.unpivot(
        list(ids), list(features), "feature", "feature_value"
    ).withColumn("value_kind", value_kind)


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Return whether every feature is finite."""
    return all_of([F.expr(" AND ".join(map(finite_test, features)))])


def is_trainable(features: Sequence[str] = FEATURES) -> Column:
    """Return whether a row has a binary label and only finite features."""
    return all_of([is_binary_label(), is_complete(features)])


def as_floats(features: Sequence[str]) -> list[str]:
    """Return ``selectExpr`` expressions that cast the features to 32-bit floats."""
    return [f"float({name}) AS {name}" for name in map(quoted, features)]


def assemble(rows: DataFrame, feature_order: Sequence[str]) -> DataFrame:
    """Assemble the model input: ``row_id``, a float32 feature vector in ``feature_order`` and the label.

    Values too large for float32 overflow to infinity, so their rows are dropped as incomplete.
    """
    require_columns(rows, feature_order, "the examples")
    trainable_df = rows.selectExpr(
        "row_id", *as_floats(feature_order), "target"
    ).filter(is_trainable(feature_order))
    return trainable_df.select(
        "row_id",
        F.array(*feature_order).alias("features"),
        F.col("target").alias("label"),
    )


def shifted_features(features: Sequence[str] = FEATURES) -> Sequence[str]:
    """Return the features that ``shift_features`` modifies: those at even indices."""
    return features[::2]


def shift_features(
    rows: DataFrame, shift: Column | float, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``shift`` to every other feature to inject synthetic drift for testing a drift check."""
    return rows.withColumns(
        {name: F.col(name) + shift for name in shifted_features(features)}
    )
