"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.workspace import materialize, get_shuffle_partitions

# The top MAX_HOT_KEYS keys with at least MIN_HOT_KEY_ROWS rows are each split over NUM_SALTS salts.
MAX_HOT_KEYS = 200
NUM_SALTS = 512
MIN_HOT_KEY_ROWS = 2000


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    A lookup table within the broadcast threshold is joined directly, without shuffling ``df``.
    Otherwise a sketch finds the hot keys, and only their lookup rows are replicated and salted.
    This costs an extra scan of the keys of ``df``. Spark's own skew handling is free, but skips
    joins against an aggregate and joins whose partitioning a later step reuses. A stream cannot be
    sketched, so join its micro-batches instead where possible.
    """
    join_keys = list(join_keys)
    if df.isStreaming or is_broadcastable(lookup):
        return df.join(lookup, join_keys, how)
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    _, hot_keys = count_rows_and_find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup, join_keys, how)
    salt = when(key_hash.isin(hot_keys), spark_partition_id() % NUM_SALTS).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(key_hash.isin(hot_keys), NUM_SALTS - 1).otherwise(0))
    )
    replicated = lookup.withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", salt)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    allow_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left or semi join, salting every key with a hash of the ``salt_by`` column.

    Each ``lookup`` row is replicated once per salt that its key uses, so a rare key costs one copy
    and a hot key is spread across all tasks. Hot keys need not be known in advance. ``df`` is read
    twice, the second time for the key and ``salt_by`` columns only, and should be materialized.

    Broadcasts go through the driver, so disable ``allow_broadcast`` in loops with many iterations.
    """
    join_keys = list(join_keys)
    if allow_broadcast and is_broadcastable(lookup):
        return df.join(lookup, join_keys, how)

    def apply_hint(side: DataFrame) -> DataFrame:
        return side if allow_broadcast else side.hint("merge")

    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = (
        salted.select(*join_keys, "_salt")
        .distinct()
        .join(apply_hint(lookup), join_keys)
    )
    return salted.join(apply_hint(replicated), [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`salted_join`, materializing ``df`` only if ``lookup`` cannot be broadcast."""
    left = df if is_broadcastable(lookup) else materialize(df)
    return salted_join(left, lookup, join_keys, salt_by, how)


def count_rows_and_find_hot_keys(
    df: DataFrame, key: Column, min_rows: int | None = None
) -> tuple[int, list[int]]:
    """Return the row count and the hot values of the integer ``key``, found by a top-k sketch."""
    sketch = call_function(
        "approx_top_k", key, lit(MAX_HOT_KEYS), lit(10 * MAX_HOT_KEYS)
    )
    num_rows, top_keys = df.agg(F.count("*"), sketch).first()
    return num_rows, [
        item for item, count in top_keys if count >= (min_rows or MIN_HOT_KEY_ROWS)
    ]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
