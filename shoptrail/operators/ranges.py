"""Range joins on string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    col,
    explode,
    left,
    lit,
    sequence,
    transform,
)


def join_text_ranges(
    points: DataFrame, ranges: DataFrame, point_col: str, low_col: str, high_col: str
) -> DataFrame:
    """Join short strings, such as dates, to the ranges where ``low_col <= point_col <= high_col``.

    Any string that sorts between two bounds starts with their longest common prefix, which allows
    an equi-join on that prefix instead of a nested loop join.
    """
    common_prefix = array_max(array_intersect(_prefixes(low_col), _prefixes(high_col)))
    return (
        points.withColumn("_prefix", explode(_prefixes(point_col)))
        .join(ranges.withColumn("_prefix", common_prefix), "_prefix")
        .filter(col(point_col).between(col(low_col), col(high_col)))
        .drop("_prefix")
    )


def _prefixes(column: str) -> Column:
    return transform(
        sequence(lit(0), F.length(column)), lambda length: left(column, length)
    )
