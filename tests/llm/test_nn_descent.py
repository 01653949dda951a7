"""Tests for NN-descent against a brute-force all-pairs search."""

from __future__ import annotations

import numpy as np

from shoptrail.llm.nn_descent import NnDescentConfig, find_near_duplicate_vectors
from tests.llm.corpus import sort_rows, brute_force_components, with_conflicting_columns
from tests.support import make_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def search(spark, rows: list[tuple], **options: object) -> list:
    df = with_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, rows).repartition(3)
    )
    return find_near_duplicate_vectors(df, NnDescentConfig(**options)).collect()


def expected(rows: list[tuple]) -> list[tuple]:
    def normalize(values: list | None) -> np.ndarray | None:
        vector = np.array(values or [], float)
        if not (vector.any() and np.isfinite(vector).all()):
            return None
        vector /= np.abs(vector).max()
        return vector / np.linalg.norm(vector)

    unit_vectors = [normalize(values) for _, values, _ in rows]
    group_keys = [
        None if u is None or r[2] is None else (r[2], len(u))
        for r, u in zip(rows, unit_vectors)
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        return (
            group_keys[i]
            and group_keys[i] == group_keys[j]
            and unit_vectors[i] @ unit_vectors[j] >= 0.93
        )

    return brute_force_components([row[0] for row in rows], is_near_duplicate)


def test_matches_brute_force_on_edge_cases_and_oversized_clusters(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=24) + rng.normal(0, spread, (size, 24))
        for size, spread in (
            (300, 10),
            (150, 0.2),
            (12, 0.05),
            (7, 0.22),
            (2, 0.1),
            (2, 0.1),
        )
    ]
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate(np.concatenate(clusters))
    ]
    rows += [
        (1000 + n, rows[-1][1], label) for n, label in enumerate((1, 1, 2, None, None))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(2000 + n, vector, 3) for n, vector in enumerate(invalid_vectors * 2)]
    angles = np.arccos(0.9301), -np.arccos(0.9299)
    rows += [
        (3000 + n, [np.cos(angle), np.sin(angle)], 3) for n, angle in enumerate(angles)
    ]
    rows += [
        (None, [1e300, 0.0], 3),
        (5000, [1e-300, 0.0], 3),
        (5000, [1e-300, 0.0], 3),
    ]
    rows += [(5000, [1.0, 0.0, 0.0], 3), (None, [-1.0, 0.0], 3)]
    actual = search(
        spark, rows, list_size=4, max_list_size=16, leaf_size=32, block_size=40
    )
    assert sort_rows(row[:4] for row in actual) == expected(rows)


def test_descent_improves_recall_and_audit_estimates_it(spark):
    vectors = np.random.default_rng(1).normal(size=(1200, 6))
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    true_links = sum(row[1] for row in expected(rows))
    recalls = []
    for rounds in (0, 6):
        actual = search(
            spark, rows, trees=2, leaf_size=6, max_passes=1, max_rounds=rounds
        )
        recalls.append(sum(row.n_links for row in actual) / true_links)
        assert abs(actual[0].audited_recall - recalls[-1]) < 0.05
    assert recalls[0] < 0.6 and 0.99 < recalls[1] <= 1


def test_dense_clusters_link_to_vectors_outside_their_neighbor_lists(
    spark, no_broadcasts
):
    rng = np.random.default_rng(2)
    clusters = []
    angle = np.arccos(0.94)
    for _ in range(8):
        plane = np.linalg.qr(rng.normal(size=(24, 2)))[0]
        for theta, size in ((0, 24), (angle, 24), (-angle, 1)):
            clusters.append(
                plane @ [np.cos(theta), np.sin(theta)] + rng.normal(0, 0.01, (size, 24))
            )
    vectors = np.concatenate(
        [*clusters, clusters[0][:3], clusters[2], rng.normal(size=(900, 24))]
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    rows.append((-1, rows[0][1], 1))
    size_options = {
        "list_size": 4,
        "max_list_size": 8,
        "leaf_size": 16,
        "block_size": 20,
    }
    actual = search(spark, rows, trees=2, max_passes=1, **size_options)
    assert sort_rows(row[:4] for row in actual) == expected(rows)
    assert actual[0].audited_recall == 1


def test_full_neighbor_lists_do_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(3)
    scattered = [
        (n, vector.tolist(), 0) for n, vector in enumerate(rng.normal(size=(150, 6)))
    ]
    cluster = [
        (1000 + n, v.tolist(), 1) for n, v in enumerate(rng.normal(1, 0.01, (600, 6)))
    ]
    size_options = {"list_size": 4, "max_list_size": 4, "leaf_size": 5}
    actual = search(
        spark, scattered + cluster, trees=1, max_passes=1, max_rounds=0, **size_options
    )
    true_links = {row[0]: row[1] for row in expected(scattered) if row[1]}
    recalls = [
        row.n_links / true_links[row.vec_id]
        for row in actual
        if row.vec_id in true_links
    ]
    # The cluster's first and last leaves are too small to fill a neighbor list, and are never
    # compared with each other.
    recalls += [
        row.n_links / 599 for row in actual if row.vec_id >= 1000 and row.n_links < 599
    ]
    assert np.mean(recalls) < 0.7
    assert np.isclose(actual[0].audited_recall, np.mean(recalls))


def test_empty_input(spark):
    assert search(spark, []) == []
