"""Upsert and join helpers for merging incoming rows with a keyed table. Keys must be non-null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def upsert_counts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new keys and increment existing ones. All non-key columns are summed as counts."""
    totals = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return (
        stored.unionByName(incoming).groupBy(*keys).agg(*totals).select(*stored.columns)
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``."""
    return left.join(right.select(*keys), list(keys), "left_anti").select(*left.columns)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, without duplicating them."""
    return left.join(right.select(*keys), list(keys), "left_semi").select(*left.columns)


def with_stored_counts(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``stored_count`` (0 for keys missing from ``stored``) and ``is_stored`` to ``df``."""
    joined = df.join(
        stored.select(*keys, col(count_col).alias("stored_count")), list(keys), "left"
    )
    return joined.withColumns(
        {
            "stored_count": coalesce("stored_count", lit(0)),
            "is_stored": col("stored_count").isNotNull(),
        }
    )
