"""Arithmetic and comparisons with well-defined handling of null, NaN and infinite values.

Spark orders NaN above every number, so a plain ``x > limit`` would be true for NaN. The
comparisons here are false for NaN and null for null, and treat values within ``TOLERANCE`` as equal.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Per-feature expressions are built as SQL strings, which takes one JVM call instead of
    dozens through the Column API.
    """
    return "`" + name.replace("`", "``") + "`"


def double_literal(number: float | None) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def double_array_sql(numbers: Iterable[float]) -> str:
    """Format numbers as a SQL array of doubles."""
    return f"array({', '.join(map(double_literal, numbers))})"


def finite_test(name: str) -> str:
    """Build the SQL predicate equivalent to ``is_finite`` for the named column."""
    return f"abs({quoted(name)}) < double('inf')"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinite values, and null for null."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, treating null as false."""
    return F.coalesce(
        reduce(lambda left, right: left & right, conditions), F.lit(False)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def at_least(value: Column, limit: Column | float) -> Column:
    """Check whether ``value >= limit`` within ``TOLERANCE``."""
    return limit - value <= TOLERANCE


def at_most(value: Column, limit: Column | float) -> Column:
    """Check whether ``value <= limit`` within ``TOLERANCE``."""
    return value - limit <= TOLERANCE


def exceeds(value: Column, limit: Column | float) -> Column:
    """Check whether ``value`` exceeds ``limit`` by more than ``TOLERANCE``."""
    return limit - value < -TOLERANCE
