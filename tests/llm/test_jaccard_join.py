"""Tests for the LSH forest Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import logging

import pyarrow as pa
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.jaccard_join import LshForestConfig, jaccard_join
from shoptrail.llm.shingles import Shingles
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    brute_force_components,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_data_dir


def expected(rows: list[tuple]) -> list[tuple]:
    words = [(text or "").lower().split() for _, text, *_ in rows]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))} for w in words
    ]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    return brute_force_components([row[0] for row in rows], is_similar)


def test_label_collision_rate_matches_jaccard_similarity():
    text = generate_text(1, 200)
    shingles = Shingles.of(pa.array([text, replace_words(text, 20, 60, 100, 140)]), 5)
    similarity = shingles.jaccard(slice(0, 1), slice(1, 2)).item()
    left, right = shingles.labels(trees=1000, depth=4, seed=0)
    assert similarity == 176 / 216
    assert (left == right).mean() == pytest.approx(similarity, abs=0.02)
    assert (left == right).all(1).mean() == pytest.approx(similarity**4, abs=0.05)
    assert (shingles.labels(trees=1000, depth=2, seed=0)[0] == left[:, :2]).all()


def test_handles_edge_cases_exact_threshold_chains_and_tiled_group(
    spark, no_broadcasts
):
    base_words = generate_text(10, 104).split()
    hot_text = generate_text(11, 90)
    prefix = generate_text(12, 60)
    chain_words = generate_text(13, 400).split()
    rows = [
        *build_edge_case_rows(),
        *[
            (200 + n, " ".join(base_words[:length]))
            for n, length in enumerate((104, 84, 83, 67))
        ],
        *[(300 + n, replace_words(hot_text, n % 90, n * n % 90)) for n in range(150)],
        *[(500 + n, hot_text) for n in range(40)],
        *[(600 + n, f"{prefix} {generate_text(600 + n, 10)}") for n in range(60)],
        *[(700 + n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)],
        *[(800, "Two words"), (801, " two\nWORDS "), (802, "two words more")],
    ]
    result_df = jaccard_join(documents(spark, rows), LshForestConfig(block_texts=25))
    assert sort_rows(row[:4] for row in result_df.collect()) == expected(rows)


def test_shortens_prefixes_while_estimated_recall_is_below_target(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(LshForestConfig, "first_depth", lambda _: 5)
    texts = [generate_text(n, 54) for n in range(150)]
    rows = list(enumerate([*texts, *[replace_words(text, 25) for text in texts]]))
    with caplog.at_level(logging.INFO, "shoptrail.llm.jaccard_join"):
        result_df = jaccard_join(
            documents(spark, rows), LshForestConfig(trees=8, target_recall=0.99)
        )
    assert caplog.text.count("prefixes of") > 1
    assert result_df.filter("NOT kept").count() >= 147


def test_matches_pair_split_across_range_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Each tree has 40 entries and each partition about 27, so the first boundary splits a pair.
    texts = [generate_text(n, 1000) for n in range(20)]
    rows = list(enumerate([*texts, *[f"{text} more" for text in texts]]))
    result_df = jaccard_join(documents(spark, rows))
    assert sort_rows(row[:4] for row in result_df.collect()) == expected(rows)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_job_finds_all_similar_pairs(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    result_df = jobs.similar_documents(spark, get_data_dir("sf0.01"))
    assert sort_rows(result_df.collect()) == expected(rows)
