"""Column expressions for class labels, probabilities and cross-entropy loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.numeric import as_column

DECISION_THRESHOLD = 0.5
PROBABILITY_EPSILON = 1e-7


def is_binary_label(target: Column | str = "target") -> Column:
    """Check whether the target is 0 or 1."""
    return as_column(target).isin(0, 1)


def is_probability(probability: Column | str = "probability") -> Column:
    """Check whether the value is in [0, 1]; false for NaN."""
    return as_column(probability).between(0.0, 1.0)


def predicted_label(probability: Column | str = "probability") -> Column:
    """Return 1 at or above the decision threshold, 0 below it, and null for a null probability."""
    return (as_column(probability) >= DECISION_THRESHOLD).cast("int")


def cross_entropy(
    probability: Column | str = "probability", target: Column | str = "target"
) -> Column:
    """Compute per-row binary cross-entropy, clipping the probability away from 0 and 1 to keep the loss finite."""
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return -F.log(F.when(as_column(target) == 1, clipped).otherwise(1 - clipped))
