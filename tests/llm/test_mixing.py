"""Tests for apportionment against a naive reference, and for source mixing invariants."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jobs
from shoptrail.llm.mixing import (
    compute_capped_shares,
    mix_sources,
    get_mixed_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows, generate_text
from tests.support import get_data_dir


def assert_valid_mixture(rows: list) -> None:
    """Assert that each source meets its target and its words are sampled almost equally often."""
    sampled_words = Counter()
    targets = {}
    repeat_counts = {}
    for row in rows:
        coverage = np.zeros(row.size, int)
        for span in row.spans:
            assert span.words > 0 and 0 <= span.first_word <= row.size - span.words
            coverage[span.first_word : span.first_word + span.words] += 1
        assert coverage.sum() == row.taken
        sampled_words[row.source] += row.taken
        targets[row.source] = row.target
        repeat_counts.setdefault(row.source, set()).update(coverage)
    assert all(
        max(counts) <= min(3, min(counts) + 1)
        for counts in repeat_counts.values()
        if counts
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01, abs=1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=7),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            n for n, (votes, cap) in enumerate(parties) if votes and expected[n] < cap
        ]
        if eligible:
            expected[
                max(
                    eligible,
                    key=lambda n: (Fraction(parties[n][0], 2 * expected[n] + 1), -n),
                )
            ] += 1
    votes, caps = np.array(parties, int).reshape(-1, 2).T
    assert apportion_sainte_lague(votes.astype(float), seats, caps).tolist() == expected


def test_capped_shares_redistribute_excess():
    assert compute_capped_shares(
        [*map(Fraction, (1, 2, 3, 0))], [900, 57, 10, 50], 100
    ) == [33, 57, 10, 0]


def test_large_plan_has_target_mix_in_every_shard():
    plan = plan_mix([10**13] * 3, [1, 2, 3], 1.0, 3, shards=7, block_words=2048, seed=0)
    assert np.ptp(plan.quotas.sum(0)) <= 1
    assert np.abs(plan.quotas - plan.targets[:, None] / 7 / 2048).max() < 2


def test_mixing_edge_cases_is_independent_of_partitioning(
    spark, settings, no_broadcasts
):
    baseline = mix_sources(
        documents(spark, build_edge_case_rows(), 1), jobs.cycling_weights
    ).collect()
    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned = mix_sources(
        documents(spark, build_edge_case_rows(), 5), jobs.cycling_weights
    ).collect()
    assert sort_rows(baseline) == sort_rows(repartitioned)
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in build_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.size) for row in baseline) == sort_rows(sizes)
    assert_valid_mixture(baseline)


def test_mixing_supports_named_weights_seeds_and_whole_documents(spark):
    docs = documents(
        spark, [(n, generate_text(n, 50), "en", "aab_"[n % 4]) for n in range(400)]
    )
    baseline, reseeded = (
        mix_sources(docs, {"a": 1, "b": 2}, seed=seed).collect() for seed in (1, 2)
    )
    assert_valid_mixture(baseline)
    assert {row.doc_id for row in baseline if row.taken} != {
        row.doc_id for row in reseeded if row.taken
    }
    mixed = get_mixed_documents(docs, {"a": 1, "b": 2})
    assert mixed.dtypes == docs.dtypes
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts == pytest.approx({"a": 400 / 3, "b": 800 / 3}, abs=2)


def test_empty_input_and_blank_document(spark):
    assert mix_sources(documents(spark, []), jobs.cycling_weights).count() == 0
    (row,) = mix_sources(documents(spark, [(1, " ")]), jobs.cycling_weights).collect()
    assert (row.size, row.target, row.taken) == (0, 0, 0)


def test_job_assigns_weights_in_source_name_order(spark):
    grouped = jobs.source_mix(spark, get_data_dir("sf0.01")).groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, sampled_words = zip(*sorted(grouped.sum("taken").collect()))
    weights = np.arange(len(sizes)) % 3 + 1
    assert targets == pytest.approx(sum(sizes) * weights / weights.sum())
    assert sampled_words == pytest.approx(targets, rel=0.005)
