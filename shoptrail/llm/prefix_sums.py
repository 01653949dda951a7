"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from shoptrail.workspace import get_shuffle_partitions


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tiebreakers: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over preceding rows with the same ``group_col``.

    Rows are ordered by ``sort_hash``, a 64-bit hash, and then by ``tiebreakers``. The leading hash
    bits split each group into evenly sized buckets that are summed in parallel; only the bucket
    totals are combined in a single task. The result does not depend on the number of buckets.
    ``group_col`` must not contain nulls, and ``df`` is read twice.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    bucketed = df.withColumns({"_draw": sort_hash, "_amount": amount.cast("bigint")})
    bucketed = bucketed.withColumn("_lane", shiftright("_draw", 64 - bucket_bits))

    def sum_preceding(window: Window) -> Column:
        running_total = F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_amount")

    bucket_totals = bucketed.groupBy(group_col, "_lane").agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offset = sum_preceding(Window.partitionBy(group_col).orderBy("_lane"))
    with_offsets = bucketed.join(
        bucket_totals.select(group_col, "_lane", bucket_offset.alias("_start")),
        [group_col, "_lane"],
    )
    local_prefix_sum = sum_preceding(
        Window.partitionBy(group_col, "_lane").orderBy("_draw", *tiebreakers)
    )
    return with_offsets.select(
        *df.columns, (col("_start") + local_prefix_sum).alias(output_col)
    )
