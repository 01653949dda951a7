"""Best-fit decreasing bin packing of indivisible groups of rows into shards.

Best fit is sequential, but groups of equal size are interchangeable. Spark therefore builds a
histogram of group sizes, the driver computes a packing plan from it, and Spark uses that plan to
assign each group to a shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from shoptrail.llm import documents
from shoptrail.llm.batches import Batches, lengths_to_offsets
from shoptrail.llm.prefix_sums import with_exclusive_prefix_sum
from shoptrail.llm.search_tree import SearchTree
from shoptrail.operators.lookups import salted_join
from shoptrail.workspace import TempTables, materialize

# (size, number of groups) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]

# Sizes with the same leading SIZE_BITS bits are rounded up to the largest of them. This wastes
# under 0.05% of a shard and keeps the histogram below 110,000 rows for any input.
SIZE_BITS = 12


@dataclass(frozen=True)
class PackingPlan:
    """Run-length encoded shard assignments.

    With groups sorted by descending size, the next ``counts[i]`` groups go to shard ``shards[i]``.
    """

    shards: list[int]
    counts: list[int]

    @property
    def shard_count(self) -> int:
        return max(self.shards, default=-1) + 1


def best_fit_decreasing(histogram: Histogram, capacity: int) -> PackingPlan:
    """Assign each group to the fullest shard that can hold it, or to a new shard if none can.

    A group larger than ``capacity`` gets its own shard.
    """
    open_shards, next_shard = SearchTree(), 0
    shards, counts = [], []
    for size, num_remaining in histogram:
        while num_remaining:
            if best_fit := open_shards.ceiling((size, 0)):
                open_shards.remove(best_fit)
                free_space, shard = best_fit
            else:
                free_space = max(capacity, size)
                shard = next_shard
                next_shard = next_shard + 1
            # A shard remains the best fit as long as it can hold another group of this size.
            num_assigned = (
                min(num_remaining, free_space // size) if size else num_remaining
            )
            open_shards.add((free_space - num_assigned * size, shard))
            shards.append(shard)
            counts.append(num_assigned)
            num_remaining -= num_assigned
    return PackingPlan(shards, counts)


def pack_into_shards(histogram: Histogram, shard_count: int) -> PackingPlan:
    """Pack into at most ``shard_count`` shards, raising capacity from an even split as needed."""
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shard_count
    for size, count in histogram:
        if size * remaining_shards > remaining_size:
            remaining_size = remaining_size - size * count
            remaining_shards = remaining_shards - count
    base_capacity = -(-remaining_size // remaining_shards)
    slack = 0
    while (
        plan := best_fit_decreasing(histogram, base_capacity + slack)
    ).shard_count > shard_count:
        slack = max(slack + 1, slack * 3 // 2, base_capacity >> 16)
    return plan


def assign_shards(
    items: DataFrame, capacity: int | None = None, shard_count: int | None = None
) -> DataFrame:
    """Add ``shard`` and a contiguous per-shard ``slot`` index to rows with ``group`` and ``size``.

    Pass ``capacity`` to use as few shards of that size as best fit can, or ``shard_count`` for that
    many shards of roughly equal size. Groups are never split: an oversized group gets its own
    shard, and the other groups share the rest. With fewer groups than shards, some stay empty.

    Null is treated as a regular group key, and a null or negative size counts as 0. Duplicate rows
    each get their own slot. Existing ``shard`` and ``slot`` columns are replaced. Empty input
    produces empty output. The result does not depend on how the input is partitioned.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("give either a positive capacity or a positive shard_count")
    items = items.drop("shard", "slot")
    with TempTables() as temp_tables:
        rows = temp_tables.save(
            items.select(
                struct("*").alias("item"),
                struct("group").alias("group"),
                greatest(col("size").cast("bigint"), lit(0)).alias("size"),
            )
        )
        groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
        groups = temp_tables.save(groups.withColumn("size_class", _size_class()))
        assignments = temp_tables.save(
            _assign_groups_to_shards(groups, capacity, shard_count)
        )
        hashed = rows.withColumn("draw", xxhash64(to_json("item")))
        sharded = materialize(
            salted_join(hashed, assignments, ["group"], "draw").drop("group", "size")
        )
    with_slots = with_exclusive_prefix_sum(
        sharded, "shard", col("draw"), [], lit(1), "slot"
    )
    return with_slots.select("item.*", "shard", "slot")


def shard_documents(
    docs: DataFrame, capacity: int | None = None, shard_count: int | None = None
) -> DataFrame:
    """Shard documents with :func:`assign_shards`, keeping identical texts in the same shard.

    Returns ``doc_id``, ``text_hash``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``,
    ``shard`` and ``slot``. Null text is treated as an empty string.
    """
    items = docs.select(
        documents.doc_id(),
        documents.text_hash(),
        (octet_length(documents.text()).cast("bigint") + 1).alias("size"),
        crc32(documents.text()).alias("text_crc32"),
        documents.sha256(documents.text()).alias("group"),
    )
    return assign_shards(items, capacity, shard_count).drop("group")


def _size_class() -> Column:
    truncated_bits = greatest(length(F.bin("size")) - SIZE_BITS, lit(0))
    leading_bits = call_function("shiftright", col("size"), truncated_bits)
    return call_function("shiftleft", leading_bits, truncated_bits)


def _assign_groups_to_shards(
    groups: DataFrame, capacity: int | None, shard_count: int | None
) -> DataFrame:
    class_stats = groups.groupBy("size_class").agg(F.max("size"), F.count("*"))
    size_classes = sorted(map(tuple, class_stats.collect()), reverse=True)
    histogram = [(size, count) for _, size, count in size_classes]
    if capacity:
        plan = best_fit_decreasing(histogram, capacity)
    else:
        plan = pack_into_shards(histogram, shard_count)
    negated_classes = -np.array(
        [size_class for size_class, _, _ in size_classes], np.int64
    )
    class_offsets = lengths_to_offsets([count for _, count in histogram])
    run_offsets = lengths_to_offsets(plan.counts)
    shards = np.array(plan.shards, np.int32)

    def look_up_shards(batches: Batches) -> Batches:
        for batch in batches:
            class_index = np.searchsorted(
                negated_classes, -batch["size_class"].to_numpy()
            )
            position = class_offsets[class_index] + batch["rank"].to_numpy()
            shard = shards[np.searchsorted(run_offsets, position, "right") - 1]
            yield pa.record_batch({"group": batch["group"], "shard": shard})

    sort_hash = xxhash64("group")
    ranked = with_exclusive_prefix_sum(
        groups, "size_class", sort_hash, ["group"], lit(1), "rank"
    )
    return ranked.mapInArrow(
        look_up_shards, groups.select("group", lit(0).alias("shard")).schema
    )
