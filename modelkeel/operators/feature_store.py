"""Feature view definition, record history and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, TimestampType

from modelkeel.errors import InputError
from modelkeel.functions.clock import DAY, seconds_between, shift_time, utc_date
from modelkeel.operators.asof import History
from modelkeel.operators.features import as_floats
from modelkeel.operators.ordered import running_max
from modelkeel.sources.tables import FEATURES, feature_fields, require_columns

# Sort columns for deduplicating an entity's records; the record with the highest values is kept.
PRECEDENCE = ("event_ts", "batch_ts", "record_id")


@dataclass(frozen=True)
class FeatureView:
    """Features for the entity key ``row_id``, stored as 32-bit floats and valid for ``ttl``."""

    features: Sequence[str] = FEATURES
    ttl: timedelta = DAY

    @property
    def schema(self) -> str:
        """The schema of stored records."""
        return (
            "row_id bigint, event_ts timestamp, batch_ts timestamp, record_id bigint, "
            f"{feature_fields('float', self.features)}, target bigint"
        )

    def check(self, df: DataFrame) -> None:
        """Raise an error unless ``df`` has every column of the view with a compatible type."""
        expected_types = (
            dict.fromkeys(("row_id", "record_id", "target"), IntegralType)
            | dict.fromkeys(("event_ts", "batch_ts"), TimestampType)
            | dict.fromkeys(self.features, NumericType)
        )
        require_columns(df, expected_types, "the feature records")
        invalid_columns = [
            name
            for name, dtype in expected_types.items()
            if not isinstance(df.schema[name].dataType, dtype)
        ]
        if invalid_columns:
            raise InputError(
                f"Columns whose type doesn't fit the feature view: {', '.join(invalid_columns)}."
            )

    def records(self, df: DataFrame) -> DataFrame:
        """Return the rows that have an entity key and an event timestamp, in the view's schema."""
        value_exprs = [*as_floats(self.features), "bigint(target) AS target"]
        return df.filter(_has_entity_key_and_timestamp()).selectExpr(
            "row_id", *PRECEDENCE, *value_exprs
        )

    def expires_at(self) -> Column:
        """Return the last timestamp at which a record is valid."""
        return shift_time("event_ts", self.ttl)


def _has_entity_key_and_timestamp() -> Column:
    return F.col("row_id").isNotNull() & F.col("event_ts").isNotNull()


def get_rejected_records(df: DataFrame) -> DataFrame:
    """Return the rows missing an entity key or event timestamp, with a rejection ``reason``."""
    reason = F.when(F.col("row_id").isNull(), "no_entity").otherwise("no_event_time")
    return df.filter(~_has_entity_key_and_timestamp()).withColumn("reason", reason)


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key according to ``PRECEDENCE``, with all its columns.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, PRECEDENCE))
    )
    return records.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def join_point_in_time_features(
    predictions: DataFrame, features_df: DataFrame, view: FeatureView = FeatureView()
) -> DataFrame:
    """Join each prediction to its entity's valid feature record as of ``ts``, or nulls if there is none.

    Values from after the prediction are never used, which prevents leakage into training data.
    """
    value_columns = ["record_id", "event_ts", *view.features]
    lookups = predictions.select("prediction_id", "row_id", "ts", "target")
    records = view.records(features_df).withColumn("ts", F.col("event_ts"))
    history = History(
        records, ["row_id"], value_columns, tie_breakers=["batch_ts", "record_id"]
    )
    joined_df = history.look_up(lookups, "prediction_id", distinct=True)
    unexpired_record = F.when(
        F.col("ts") <= view.expires_at(), F.struct(*value_columns)
    )
    return joined_df.withColumn("record", unexpired_record).select(
        *lookups.columns, "record.*"
    )


def compute_lookup_freshness(
    predictions: DataFrame, features_df: DataFrame, view: FeatureView = FeatureView()
) -> DataFrame:
    """Count the online lookups that found fresh, expired or no features, per model and day.

    A record becomes visible at the later of its event time and delivery time. A lookup gets the
    latest visible event time, so a late-arriving record never makes an entity look more stale.
    """
    arrivals = view.records(features_df).withColumn(
        "ts", F.greatest("event_ts", "batch_ts")
    )
    history = History(
        arrivals, ["row_id"], ["event_ts"], tie_breakers=["record_id"], pick=running_max
    )
    lookups = predictions.select("prediction_id", "model_id", "row_id", "ts")
    joined_df = history.look_up(lookups, "prediction_id", distinct=True)
    is_fresh = F.col("ts") <= view.expires_at()
    return joined_df.groupBy("model_id", utc_date("ts").alias("lookup_date")).agg(
        F.count("*").alias("n_lookups"),
        F.count_if(is_fresh).alias("n_fresh"),
        F.count_if(~is_fresh).alias("n_expired"),
        F.count_if(is_fresh.isNull()).alias("n_absent"),
        F.avg(F.when(is_fresh, seconds_between("event_ts", "ts"))).alias(
            "mean_age_seconds"
        ),
    )
