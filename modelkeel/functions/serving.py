"""Constants and column expressions for the scoring service's routes, status codes and metric labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTES = ("primary", "canary")
# HTTP status codes for a successful request, wrongly shaped instances, and a malformed body.
OK, BAD_SHAPE, MALFORMED = "200", "400", "422"


def is_routed() -> Column:
    """Check whether ``route`` exactly matches one of ``ROUTES``."""
    return F.col("route").isin(*ROUTES)


def is_success() -> Column:
    """Check whether ``status`` is ``OK``; false for a null status."""
    return F.col("status").eqNullSafe(OK)


def label_or_none(name: str) -> Column:
    """Return the label column with nulls replaced by the string ``none``."""
    return F.coalesce(name, F.lit("none")).alias(name)


def value_for_route(route: str, column: str) -> Column:
    """Return an aggregate that selects ``column`` from the group's single row for ``route``."""
    return F.max(F.when(F.col("route") == route, F.col(column)))
