"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are shuffled into a circular word sequence with a random start offset, both
determined by the seed. Every shard gets the same number of blocks, allocated to sources by highest
quotient. Each shard then reads its quota from each source, continuing where the previous shard
stopped. A source is exhausted before any of it repeats, and all but two documents per source are
sampled a whole number of times.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    regexp_count,
    try_divide,
    xxhash64,
)

from shoptrail.llm import documents
from shoptrail.llm.batches import (
    Batches,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shoptrail.llm.prefix_sums import with_exclusive_prefix_sum
from shoptrail.workspace import materialize

Source = str | None
# A mapping from source to weight, or a function that takes the sources (sorted by code point, nulls
# last) and returns their weights.
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# Limits the size of the plan, which is broadcast and holds one quota per source and shard.
MAX_QUOTAS = 2_000_000
# The block size is reduced until the smallest target spans this many blocks, which bounds its
# rounding error.
MIN_BLOCKS_PER_TARGET = 256

_MIX_SCHEMA = (
    "doc_id bigint, text_hash bigint, source string, size bigint, source_size bigint, "
    "target double, taken bigint, spans array<struct<shard:int,first_word:bigint,words:bigint>>"
)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with a block quota for each source and shard.

    Each shard reads ``quotas[source, shard]`` blocks of ``block_words`` words. Sampling of a source
    begins at word offset ``starts[source]``.
    """

    sizes: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    quotas: np.ndarray
    block_words: int


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def compute_capped_shares(
    weights: Sequence[Fraction], caps: Sequence[Fraction | int], total: Fraction | int
) -> list[Fraction]:
    """Split ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total = total - shares[index]
        remaining_weight = remaining_weight - weights[index]
    return shares


def apportion_sainte_lague(
    weights: np.ndarray, total: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` units by highest quotient ``weights / (2 * allocated + 1)``.

    Ties go to the lowest index. No entry exceeds its cap, and zero-weight entries get nothing. All
    quotients above a common divisor are allocated at once, so runtime does not depend on ``total``.
    """
    caps = np.where(weights > 0, caps, 0)
    if total >= caps.sum():
        return caps

    def allocate(scale: float) -> np.ndarray:
        return np.minimum(np.ceil(weights * scale - 0.5), caps).astype(np.int64)

    low = 0.0
    high = float(np.max((caps + 1)[weights > 0] / weights[weights > 0]))
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if allocate(middle).sum() <= total else (low, middle)
    # Reallocate each entry's last unit by comparing quotients directly to avoid rounding errors.
    allocated = np.maximum(allocate(low) - 1, 0)

    def make_heap_entry(index: int) -> tuple[float, int]:
        return -weights[index] / (2 * allocated[index] + 1), index

    heap = [
        make_heap_entry(index) for index in np.flatnonzero(allocated < caps).tolist()
    ]
    heapq.heapify(heap)
    for _ in range(total - allocated.sum()):
        _, index = heapq.heappop(heap)
        allocated[index] += 1
        if allocated[index] < caps[index]:
            heapq.heappush(heap, make_heap_entry(index))
    return allocated


def plan_mix(
    sizes: Sequence[int],
    weights: Sequence[float],
    share: float,
    max_epochs: int,
    shards: int,
    block_words: int,
    seed: int,
) -> MixPlan:
    """Compute per-shard quotas by apportioning blocks cumulatively over the shards.

    With a divisor method, allocations never decrease as the total grows. Successive differences are
    therefore valid quotas, and every prefix of the shards also matches the target mix.
    """
    if len(weights) != len(sizes) or min(weights, default=0) < 0:
        raise ValueError("each source needs one weight that is not negative")
    caps = [max_epochs * size for size in sizes]
    exact_targets = compute_capped_shares(
        [*map(Fraction, weights)], caps, Fraction(share) * sum(sizes)
    )
    min_target = min(filter(None, exact_targets), default=0)
    block_words = max(1, min(block_words, min_target // MIN_BLOCKS_PER_TARGET))
    targets = np.array(exact_targets, float)
    total_blocks = math.floor(sum(exact_targets) / block_words + Fraction(1, 2))
    block_caps = np.array(caps, np.int64) // block_words
    cumulative_quotas = [
        apportion_sainte_lague(targets, total_blocks * n // shards, block_caps)
        for n in range(shards + 1)
    ]
    rng = random.Random(seed)
    starts = np.array(
        [rng.randrange(0, max(size, 1), block_words) for size in sizes], np.int64
    )
    quotas = np.diff(cumulative_quotas, axis=0).T
    return MixPlan(np.array(sizes, np.int64), targets, starts, quotas, block_words)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 16,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Sample ``share`` times the word count of ``docs``, split across sources by ``weights``.

    No source or word is sampled more than ``max_epochs`` times. Returns one row per input row with
    ``doc_id``, ``text_hash``, ``source``, ``size`` (in words), the source's ``source_size`` and
    ``target``, ``taken`` (the number of words sampled) and ``spans`` (the word ranges per shard).

    Null is treated as a separate source, and sources without a weight are not sampled. Null and
    empty texts have size 0 and are never sampled. Duplicate rows count separately. Empty input
    yields empty output. The result depends on the seed, but not on the input partitioning.
    """
    if min(max_epochs, shards, block_words) < 1 or share < 0:
        raise ValueError(
            "max_epochs, shards and block_words must be positive, share not negative"
        )
    spark = docs.sparkSession
    size = word_count(documents.text()).alias("size")
    source = col("source").cast("string")
    doc_sizes = materialize(
        docs.select(documents.doc_id(), documents.text_hash(), source, size)
    )
    source_sizes = _collect_source_sizes(doc_sizes, MAX_QUOTAS // shards)
    sources = list(source_sizes)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    plan = plan_mix(
        list(source_sizes.values()),
        source_weights,
        share,
        max_epochs,
        shards,
        block_words,
        seed,
    )
    source_lookup = spark.createDataFrame(
        pa.table(
            {"name": pa.array(sources, pa.string()), "ring": np.arange(len(sources))}
        )
    )
    indexed_df = doc_sizes.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    ).drop("name")
    key_columns = ["doc_id", "text_hash"]
    random_sort_key = xxhash64(lit(seed), *key_columns)

    def sample_batches(batches: Batches) -> Batches:
        return (_select_spans(batch, plan) for batch in batches)

    offsets_df = with_exclusive_prefix_sum(
        indexed_df, "ring", random_sort_key, key_columns, col("size"), "offset"
    )
    return offsets_df.mapInArrow(sample_batches, _MIX_SCHEMA)


def get_mixed_documents(
    docs: DataFrame, weights: Weights, **options: object
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`mix_sources` samples it.

    Texts are never split: the two documents at the boundaries of a source's sampled range are
    rounded to a whole number of copies.
    """
    copy_count = F.round(try_divide("taken", "size"))
    return documents.select_documents(
        docs, mix_sources(docs, weights, **options), copy_count
    )


def _collect_source_sizes(doc_sizes: DataFrame, max_sources: int) -> dict[Source, int]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    source_sizes = dict(totals.orderBy(asc_nulls_last("source")).take(max_sources + 1))
    if len(source_sizes) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources: merge some, or use fewer shards"
        )
    return source_sizes


def _select_spans(batch: pa.RecordBatch, plan: MixPlan) -> pa.RecordBatch:
    """Intersect each copy of a document (one per epoch) with the word ranges assigned to shards.

    The sampled ranges are concatenated into one global offset space, ordered by source, then shard.
    """
    source_idx, size, offset = (
        batch[name].to_numpy() for name in ("ring", "size", "offset")
    )
    shards = plan.quotas.shape[1]
    epoch_words = np.maximum(plan.sizes[source_idx], 1)
    range_offsets = lengths_to_offsets(plan.quotas.ravel() * plan.block_words)
    source_start = range_offsets[source_idx * shards]
    source_stop = range_offsets[(source_idx + 1) * shards]
    # Offset of the first copy that ends after ``source_start``; the copy may start before it.
    first_copy_offset = (
        source_start
        + (offset + size - 1 - plan.starts[source_idx]) % epoch_words
        - (size - 1)
    )
    copy_counts = np.where(
        (size > 0) & (source_stop > source_start),
        np.maximum(-((first_copy_offset - source_stop) // epoch_words), 0),
        0,
    )

    row_idx = np.repeat(np.arange(len(batch)), copy_counts)
    copy_offsets = (
        first_copy_offset[row_idx]
        + concat_ranges(np.zeros_like(copy_counts), copy_counts) * epoch_words[row_idx]
    )
    clipped_start = np.maximum(copy_offsets, source_start[row_idx])
    clipped_stop = np.minimum(copy_offsets + size[row_idx], source_stop[row_idx])
    first_range = np.searchsorted(range_offsets, clipped_start, "right") - 1
    range_counts = np.searchsorted(range_offsets, clipped_stop, "left") - first_range

    copy_idx = np.repeat(np.arange(len(row_idx)), range_counts)
    range_idx = concat_ranges(first_range, range_counts)
    copy_idx = copy_idx[range_offsets[range_idx] < range_offsets[range_idx + 1]]
    range_idx = range_idx[range_offsets[range_idx] < range_offsets[range_idx + 1]]
    start = np.maximum(clipped_start[copy_idx], range_offsets[range_idx])
    stop = np.minimum(clipped_stop[copy_idx], range_offsets[range_idx + 1])
    spans = pa.StructArray.from_arrays(
        [
            (range_idx % shards).astype(np.int32),
            start - copy_offsets[copy_idx],
            stop - start,
        ],
        ["shard", "first_word", "words"],
    )
    list_offsets = np.searchsorted(row_idx[copy_idx], np.arange(len(batch) + 1))
    computed_columns = {
        "source_size": plan.sizes[source_idx],
        "target": plan.targets[source_idx],
        "taken": np.diff(lengths_to_offsets(stop - start)[list_offsets]),
        "spans": build_list_array(spans, list_offsets),
    }
    input_columns = {
        name: batch[name] for name in ("doc_id", "text_hash", "source", "size")
    }
    return pa.record_batch(input_columns | computed_columns)
