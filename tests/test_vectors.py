"""Correctness and shuffle size tests for product embeddings and nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, xxhash64

from shoptrail.models import vectors
from shoptrail.operators.neighbours import find_nearest_neighbours
from tests.support import make_dataframe, collect_sorted_rows

CLICKS_SCHEMA = "session_id string, click_product_id bigint"


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_blockwise_embeddings_match_power_iteration_with_crawler_session(spark):
    rng = np.random.default_rng(3)
    rows = [
        (f"s{n}", int(product))
        for n in range(150)
        for product in rng.integers(0, 60, 3)
    ]
    rows += [("crawler", product) for product in range(2500)] + [("stray", 2500)]
    actions_df = make_dataframe(spark, CLICKS_SCHEMA, rows)
    hashed_clicks = collect_sorted_rows(
        actions_df.select(xxhash64(lit(1), "session_id"), "click_product_id")
    )
    session_hashes, session_indices = np.unique(
        [digest for digest, _ in hashed_clicks], return_inverse=True
    )
    click_matrix = np.zeros((2501, len(session_hashes)))
    click_matrix[[product for _, product in hashed_clicks], session_indices] = 1
    frequent_products = np.flatnonzero(click_matrix.sum(axis=1) >= 5)
    click_matrix = click_matrix[frequent_products]
    session_vectors = (session_hashes[:, None] >> np.arange(32) & 1) * 2.0 - 1
    session_counts = click_matrix.sum(axis=1)
    for _ in range(3):
        expected = click_matrix @ session_vectors
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
        weighted_vectors = expected / np.sqrt(session_counts)[:, None]
        session_vectors = (
            click_matrix.T
            @ weighted_vectors
            / click_matrix.sum(axis=0).clip(1)[:, None]
        )
    actual = collect_sorted_rows(vectors.train_product_embeddings(actions_df))
    assert [row[:2] for row in actual] == list(zip(frequent_products, session_counts))
    assert np.array([row[2] for row in actual]) == pytest.approx(expected, abs=1e-6)


def test_training_pass_shuffles_less_than_one_vector_per_session(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actions_df = spark.range(60_000).selectExpr(
        "string(id div 3) AS session_id", "pmod(xxhash64(id), 100) AS click_product_id"
    )
    shuffle_bytes = []
    for passes in (0, 1):
        bytes_before = get_shuffle_write_bytes(spark)
        vectors.train_product_embeddings(actions_df, passes=passes)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 20_000 * 32 * 4


def test_neighbour_search_shuffles_compact_vectors_and_returns_exact_cosine_similarity(
    spark,
):
    unit_vectors = np.random.default_rng(4).normal(size=(4096, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    vectors_df = make_dataframe(
        spark, "key bigint, vector array<double>", enumerate(unit_vectors.tolist())
    )
    bytes_before = get_shuffle_write_bytes(spark)
    keys, neighbour_keys, similarities = map(
        list,
        zip(*collect_sorted_rows(find_nearest_neighbours(vectors_df, "key", effort=8))),
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 24 * unit_vectors.nbytes * 0.8
    )
    assert similarities == pytest.approx(
        (unit_vectors[keys] * unit_vectors[neighbour_keys]).sum(axis=1), abs=1e-14
    )
