"""Logistic regression: a baseline for the neural network and an interpretable view of feature effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.scaling import Scaler, fit_statistics
from modelkeel.session import create_local_df
from modelkeel.sources.tables import FEATURES

TERMS_SCHEMA = "term string, coefficient double, objective double, n_train bigint"


def fit_logistic(
    train_df: DataFrame, features: Sequence[str] = FEATURES, l2_penalty: float = 0.005
) -> DataFrame:
    """The intercept and the weight of each standardised feature, fitted on complete, labelled examples.

    ``objective`` is what was minimised: the mean cross-entropy plus ``penalty`` times the sum of the
    squared weights. With only one class there is no minimum, and the result is empty.
    """
    spark = train_df.sparkSession
    stats_df = fit_statistics(train_df, [*features, "target"])
    label_stats = stats_df.filter(F.col("feature") == "target").first()
    if label_stats.mean in (None, 0, 1):
        return create_local_df(spark, [], TERMS_SCHEMA)
    scaler = Scaler.from_statistics(stats_df.filter(F.col("feature") != "target"))
    vectors_df = scaler.standardise(train_df).select(
        array_to_vector(F.array(*features)).alias("features"), "target"
    )
    # Spark ML halves its L2 term, so double the penalty to compensate.
    estimator = LogisticRegression(
        labelCol="target",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    model = estimator.fit(vectors_df)
    terms = {"intercept": model.intercept} | dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    fit_summary = {
        "objective": model.summary.objectiveHistory[-1],
        "n_train": label_stats.n,
    }
    records = (
        {"term": term, "coefficient": value} | fit_summary
        for term, value in terms.items()
    )
    return create_local_df(spark, records, TERMS_SCHEMA)
