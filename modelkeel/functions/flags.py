"""Helpers for boolean flags stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true_string(text: Column) -> Column:
    """Check whether the entire string matches ``true``, ignoring case."""
    return text.rlike(r"(?i)\Atrue\z")


def to_boolean_string(condition: Column) -> Column:
    """Convert a condition to the string ``True`` or ``False``."""
    return F.when(condition, "True").otherwise("False")
