"""Tests for bin packing against a naive best-fit reference, and for shard invariants."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jobs
from shoptrail.llm.search_tree import SearchTree
from shoptrail.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    pack_into_shards,
    shard_documents,
)
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows
from tests.support import get_data_dir, make_dataframe

SIZES = st.lists(st.integers(0, 60), max_size=80)


def naive_best_fit(sizes: list[int], capacity: int) -> list[int]:
    free_space, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(max(capacity, size))
        shards.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[shards[-1]] -= size
    return shards


def build_histogram(sizes: list[int]) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def validate_and_get_shard_sizes(rows: list, group_col: str) -> list[int]:
    """Assert that no group spans shards and slots are contiguous, then return the shard sizes."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        shards_by_group[row[group_col]].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 100))
def test_histogram_packing_matches_naive_best_fit(sizes, capacity):
    packing = best_fit_decreasing(build_histogram(sizes), capacity)
    shards = [
        shard
        for shard, count in zip(packing.shards, packing.counts)
        for _ in range(count)
    ]
    assert shards == naive_best_fit(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 9))
def test_packing_never_exceeds_shard_count(sizes, shard_count):
    packing = pack_into_shards(build_histogram(sizes), shard_count)
    assert packing.shard_count <= shard_count and sum(packing.counts) == len(sizes)


def test_tree_stays_balanced_after_sorted_inserts_and_deletes():
    tree = SearchTree()
    for key in range(4000):
        tree.add(key)
    for key in range(3000):
        tree.remove(key)
    assert tree.height <= 1.45 * math.log2(1002)
    assert [tree.ceiling(key) for key in (-1, 3500, 4000)] == [3000, 3500, None]


def test_fixed_capacity_sharding_matches_naive_best_fit(spark):
    rows = [(f"g{n % 70}", n % 13) for n in range(200)] + [(None, 5), (None, None)]
    totals = Counter()
    for group, size in rows:
        totals[group] += size or 0
    expected = Counter()
    for size, shard in zip(
        sorted(totals.values())[::-1], naive_best_fit([*totals.values()], 50)
    ):
        expected[shard] += size
    assignments = assign_shards(
        make_dataframe(spark, "group string, size bigint", rows), capacity=50
    ).collect()
    assert len(assignments) == len(rows) and validate_and_get_shard_sizes(
        assignments, "group"
    ) == list(expected.values())


def test_hot_key_gets_own_shard_and_others_stay_balanced(spark, no_broadcasts):
    rows = [(n, "hot text" if n % 3 == 0 else f"text {n}") for n in range(1500)]
    assignments = shard_documents(documents(spark, rows), shard_count=8).collect()
    hot_size, *other_sizes = validate_and_get_shard_sizes(assignments, "text_crc32")
    assert (
        hot_size == 500 * 9
        and len(other_sizes) == 7
        and max(other_sizes) < 1.05 * min(other_sizes)
    )


def test_sharding_edge_cases_is_independent_of_partitioning(spark):
    baseline, repartitioned = (
        shard_documents(
            documents(spark, build_edge_case_rows(), num_partitions), shard_count=16
        ).collect()
        for num_partitions in (1, 5)
    )
    assert (
        sort_rows(baseline) == sort_rows(repartitioned)
        and len(validate_and_get_shard_sizes(baseline, "text_crc32")) <= 16
    )
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in build_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32) for row in baseline
    ) == sort_rows(expected)


def test_empty_input_and_invalid_arguments(spark):
    assert shard_documents(documents(spark, []), shard_count=16).count() == 0
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []), capacity=10, shard_count=2)


def test_job_produces_sixteen_balanced_shards(spark):
    assignments = jobs.document_shards(spark, get_data_dir("sf0.01"))
    shard_sizes = validate_and_get_shard_sizes(assignments.collect(), "text_crc32")
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.01 * min(shard_sizes)
