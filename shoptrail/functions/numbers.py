"""Exact arithmetic on counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    min_by,
    negative,
    struct,
    when,
)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)


def rounded_ratio(count: Column, total: Column) -> Column:
    """Return ``count / total`` rounded half up to two decimal places, or 0.0 if ``total`` is 0."""
    return when(
        total > 0, integer_divide(count * 200 + total, total * 2) / 100
    ).otherwise(0.0)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def argmax(value: str, score: Column | str) -> Column:
    """Return the group's ``value`` with the highest score, breaking ties by lowest value."""
    return min_by(value, struct(negative(score), value))
