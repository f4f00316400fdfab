"""Null-safe comparisons and conditional expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_in(value: ColumnOrName, *choices: str) -> Column:
    """Check whether a value exactly matches one of ``choices``, returning false for null."""
    return is_true(as_column(value).isin(*choices))


def null_safe_not_equal(value: ColumnOrName, other: Column | str) -> Column:
    """Check inequality against a string literal or column, treating two nulls as equal."""
    return ~as_column(value).eqNullSafe(other)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
