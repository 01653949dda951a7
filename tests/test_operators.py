"""Test the generic operators against brute force on random data with ties, duplicates and skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shoptrail.operators import neighbours, overlaps, ranking, timelines, walks
from shoptrail.operators.components import connected_components
from shoptrail.operators.lookups import lookup_join, salted_join
from shoptrail.operators.ranges import join_text_ranges
from tests.support import at, make_dataframe, collect_sorted_rows

EVENTS_SCHEMA = "key bigint, time timestamp, value bigint"
MEMBERS_SCHEMA = "group bigint, item bigint, weight bigint"
EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


def make_random_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate events within 1 ms of the hour boundaries around the Unix epoch."""
    choice = Random(seed).choice
    epoch = at("1970-01-01")
    events = [
        (
            choice((0, choice(range(30)))),
            epoch
            + timedelta(hours=choice(range(-6, 9)), milliseconds=choice((-1, 0, 0, 1))),
            choice(range(3)),
        )
        for _ in range(count)
    ]
    return events + [events[0]] * 50


@pytest.mark.parametrize("depth", [1, 3])
def test_with_next_events_matches_per_key_sort(spark, depth):
    events = make_random_events(depth)
    expected = Counter()
    for key in {event[0] for event in events}:
        timeline = sorted(event for event in events if event[0] == key)
        values = [event[2] for event in timeline] + [None] * depth
        expected.update(
            (*event, *values[n + 1 : n + 1 + depth]) for n, event in enumerate(timeline)
        )

    df = make_dataframe(spark, EVENTS_SCHEMA, events)
    result = timelines.with_next_events(df, ["key"], ["time", "value"], depth)
    lead_cols = [f"value_{offset}" for offset in range(1, depth + 1)]
    actual = Counter()
    for *row, weight in collect_sorted_rows(
        result.select("key", "time", "value", *lead_cols, "weight")
    ):
        actual[tuple(row)] += weight
    assert actual == expected
    first_events = {event[0]: event for event in sorted(events, reverse=True)}.values()
    assert collect_sorted_rows(
        result.filter("is_first").select("key", "time", "value")
    ) == sorted(first_events)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_match_agrees_with_brute_force(spark, forward):
    rng = Random(4)
    events = [
        (k, t, v if rng.random() < 0.15 else None) for k, t, v in make_random_events(2)
    ]
    expected = []
    for key, time, value in events:
        candidates = [
            (abs(t - time), v, t)
            for k, t, v in events
            if k == key and v is not None and (t >= time if forward else t <= time)
        ]
        expected.append(
            (key, time, value, *min(candidates, default=(0, None, None))[1:])
        )
    df = make_dataframe(spark, EVENTS_SCHEMA, events)
    actual = timelines.asof_match(df, ["key"], "time", col("value"), forward)
    assert {
        (*row[:3], *row[4:]): row[3] for row in collect_sorted_rows(actual)
    } == Counter(expected)


def test_forward_range_join_matches_brute_force(spark):
    probes = make_random_events(5)
    events = [(k, t, v + 1) for k, t, v in make_random_events(6, 150)]
    expected = []
    for key, time, value in probes:
        matches = [
            e
            for e in events
            if e[0] == key and time <= e[1] <= time + timedelta(hours=1)
        ]
        if matches:
            expected.append(
                (key, time, value, sum(e[2] for e in matches), min(matches)[1])
            )
    weighted_df = make_dataframe(spark, EVENTS_SCHEMA, events).withColumnRenamed(
        "value", "weight"
    )
    probes_df = make_dataframe(spark, EVENTS_SCHEMA, probes)
    actual = timelines.forward_range_join(probes_df, weighted_df, ["key"], "time", 3600)
    assert Counter(collect_sorted_rows(actual)) == Counter(expected)


def test_multi_century_span_joins_each_event_once(spark):
    bounds = at("1900-01-01 00:00:00"), at("2200-01-01 05:00:00")
    events = [*make_random_events(7), (0, bounds[0], 0), (0, bounds[1], 0)]
    spans = make_dataframe(
        spark, "key bigint, start_time timestamp, end_time timestamp", [(0, *bounds)]
    )
    joined = timelines.join_to_spans(
        make_dataframe(spark, EVENTS_SCHEMA, events), spans, ["key"], "time"
    )
    assert collect_sorted_rows(joined.select("key", "time", "value")) == sorted(
        e for e in events if e[0] == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_avoids_skew_without_broadcast(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(6000, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(3 if how == "anti" else 0, 6000, step=3).selectExpr(
        "id AS key", "id"
    )
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partition_sizes = Counter(collect_sorted_rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(6000).selectExpr("IF(id % 2 = 0, 0, nullif(id, 1)) AS key", "id")
    lookup_df = spark.range(0, 6000, step=3).selectExpr("id AS key", "-id AS value")
    joined = salted_join(df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partition_sizes = Counter(collect_sorted_rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(spark, limit):
    df = spark.range(3000, numPartitions=2).withColumn(
        "group", (col("id") > 1).cast("int")
    )
    actual = collect_sorted_rows(
        ranking.top_n_per_group(df, ["group"], [desc("id")], limit, "rank")
    )
    assert actual == [
        (0, 0, 2),
        (1, 0, 1),
        *[(n, 1, 3000 - n) for n in range(3000 - limit, 3000)],
    ]


def test_global_rank_is_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked = ranking.with_global_rank(spark.range(5000), [desc("id")], "rank")
    assert collect_sorted_rows(ranked) == [(n, 5000 - n) for n in range(5000)]


def test_join_text_ranges_handles_arbitrary_strings(spark):
    texts = [
        "",
        "2",
        "2020-12",
        "2020-12-1x",
        "2020-12-10",
        "2020-12-31",
        "2021-01-03",
        "日",
    ]
    ranges = [(low, high) for low in texts for high in texts]
    points = make_dataframe(spark, "point string", [(text,) for text in texts])
    spans = make_dataframe(spark, "low string, high string", ranges)
    expected = [
        (text, low, high)
        for text in texts
        for low, high in ranges
        if low <= text <= high
    ]
    assert collect_sorted_rows(
        join_text_ranges(points, spans, "point", "low", "high")
    ) == sorted(expected)


def make_random_members(seed: int, weights: tuple[int, ...] = (1,)) -> list[tuple]:
    """Generate rows for many small groups, a few medium ones and three with most or all items."""
    rng = Random(seed)
    sizes = [rng.randint(1, 5) for _ in range(60)] + [9, 12, 20, 20, 70, 75, 80]
    groups = [(rng.sample(range(80), size), rng.choice(weights)) for size in sizes]
    return [
        (group, item, weight)
        for group, (items, weight) in enumerate(groups)
        for item in items
    ]


def brute_force_overlaps(members: list[tuple]) -> list[tuple]:
    groups_by_item = defaultdict(dict)
    for group, item, weight in members:
        groups_by_item[item][group] = weight
    return [
        (
            a,
            b,
            sum(w for g, w in groups_a.items() if g in groups_b),
            sum(groups_a.values()),
            sum(groups_b.values()),
        )
        for (a, groups_a), (b, groups_b) in combinations(
            sorted(groups_by_item.items()), 2
        )
    ]


@pytest.fixture(params=[6, 1000], ids=["with large groups", "all groups small"])
def group_limit(request, monkeypatch) -> None:
    monkeypatch.setattr(overlaps, "SMALL_GROUP", request.param)
    monkeypatch.setattr(overlaps, "SHARD_ROWS", request.param)


@pytest.mark.parametrize("min_shared", [1, 3, 6])
def test_frequent_pairs_match_brute_force(spark, group_limit, min_shared):
    members = make_random_members(min_shared, weights=(1, 1, 2, 3))
    pairs = overlaps.find_frequent_pairs(
        make_dataframe(spark, MEMBERS_SCHEMA, members), min_shared
    )
    actual = collect_sorted_rows(
        pairs.select("item_a", "item_b", "shared", "total_a", "total_b")
    )
    assert actual == [
        pair for pair in brute_force_overlaps(members) if pair[2] >= min_shared
    ]


def test_top_similar_items_match_brute_force(spark, group_limit):
    members = make_random_members(1)
    candidates = defaultdict(list)
    for a, b, shared, total_a, total_b in brute_force_overlaps(members):
        for item, partner in ((a, b), (b, a)) if shared >= 2 else ():
            candidates[item].append(
                (-shared / (total_a + total_b - shared), partner, shared)
            )
    expected = [
        (item, partner, shared, -score, rank)
        for item, entries in candidates.items()
        for rank, (score, partner, shared) in enumerate(sorted(entries)[:3], start=1)
    ]
    actual = overlaps.find_top_similar_items(
        make_dataframe(spark, MEMBERS_SCHEMA, members), min_shared=2, limit=3
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_top_similar_items_avoid_quadratic_work_on_large_groups(spark):
    size = 100_000
    members = spark.range(2 * size).selectExpr(
        "id % 2 AS group", "id DIV 2 AS item", "1 AS weight"
    )
    actual = (
        overlaps.find_top_similar_items(members, min_shared=2, limit=2)
        .groupBy("partner")
        .count()
    )
    assert collect_sorted_rows(actual) == [(0, size - 1), (1, size - 1), (2, 2)]


@pytest.mark.parametrize(("min_shared", "min_similarity"), [(5, 0.5), (2, 1 / 3)])
def test_similar_pairs_match_brute_force(
    spark, group_limit, min_shared, min_similarity
):
    members = make_random_members(2)
    scored = [
        (a, b, n, n / (total_a + total_b - n))
        for a, b, n, total_a, total_b in brute_force_overlaps(members)
    ]
    expected = [
        pair for pair in scored if pair[2] >= min_shared and pair[3] >= min_similarity
    ]
    actual = overlaps.find_similar_pairs(
        make_dataframe(spark, MEMBERS_SCHEMA, members), min_shared, min_similarity
    )
    assert expected and collect_sorted_rows(actual) == expected


def test_similar_pairs_are_exact_for_large_sets_near_threshold(spark):
    rng, members = Random(3), []
    for item in range(90):
        pool = range(item % 3 * 50, item % 3 * 50 + 90)
        members += [(group, item, 1) for group in rng.sample(pool, rng.randint(30, 75))]
    scored = [
        (a, b, n, n / (total_a + total_b - n))
        for a, b, n, total_a, total_b in brute_force_overlaps(members)
    ]
    expected = [pair for pair in scored if pair[3] >= 0.5]
    assert len(expected) > 100
    assert (
        collect_sorted_rows(
            overlaps.find_similar_pairs(
                make_dataframe(spark, MEMBERS_SCHEMA, members), 5, 0.5
            )
        )
        == expected
    )


def test_lsh_finds_pairs_at_threshold_without_quadratic_candidates(spark):
    # Items 2n and 2n + 1 share 10 of their 20 groups, and all items share group -1.
    members = []
    for item in range(2000):
        first_group = item // 2 * 100 + item % 2 * 5
        members += [
            (group, item, 1) for group in (-1, *range(first_group, first_group + 14))
        ]
    df = make_dataframe(spark, MEMBERS_SCHEMA, members)
    actual = collect_sorted_rows(overlaps.approx_similar_pairs(df, 5, 0.5))
    assert set(actual) <= {(item, item + 1, 10, 0.5) for item in range(0, 2000, 2)}
    assert len(actual) == len(set(actual)) >= 980
    assert overlaps.find_band_collisions(df, 5, 0.5, recall=0.99).count() < 10 * 2000


def test_connected_components_handles_long_chain_and_large_group(spark):
    chain = Random(1).sample(range(100, 600), 500)
    members = [(link, node) for link in range(499) for node in chain[link : link + 2]]
    members += [(-1, node) for node in range(1000, 4000)] + [
        (-2, -7),
        (-2, -7),
        (-3, -7),
    ]
    df = make_dataframe(spark, "link bigint, node bigint", members)
    actual = connected_components(df, ["link"], "node")
    assert collect_sorted_rows(actual) == [
        (-7, -7, 1),
        *[(node, 100, 500) for node in range(100, 600)],
        *[(node, 1000, 3000) for node in range(1000, 4000)],
    ]


def make_random_graph(num_nodes: int = 25) -> np.ndarray:
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.12
    )
    weights[-3:] = 0
    return weights


def to_edge_rows(weights: np.ndarray) -> list[tuple]:
    return [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]


def test_page_rank_matches_power_iteration_with_sharded_hubs(spark, monkeypatch):
    monkeypatch.setattr(walks, "SHARD_LINKS", 2)
    weights = make_random_graph()
    out_weights = weights.sum(axis=1)
    scores = np.full(25, 1 / 25)
    transition_matrix = weights / np.maximum(out_weights, 1)[:, None]
    for _ in range(7):
        scores = 0.15 / 25 + 0.85 * (
            scores @ transition_matrix + scores[out_weights == 0].sum() / 25
        )
    edges = make_dataframe(spark, EDGES_SCHEMA, to_edge_rows(weights))
    actual = walks.page_rank(spark.range(25).toDF("node"), edges, passes=7)
    assert [score for _, score in collect_sorted_rows(actual)] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("directions", [64, 5], ids=["ample", "restarted"])
def test_hitting_probabilities_match_direct_linear_solve(
    spark, monkeypatch, directions
):
    monkeypatch.setattr(walks, "KRYLOV_DIRECTIONS", directions)
    weights = make_random_graph()
    goal = 7
    exit_weight = 20
    transition_matrix = weights / (weights.sum(axis=1) + exit_weight)[:, None]
    transition_matrix[goal] = 0
    expected = np.linalg.solve(np.eye(25) - transition_matrix, np.eye(25)[goal])
    edges = to_edge_rows(weights) + [(node, None, exit_weight) for node in range(25)]
    probabilities = walks.compute_hitting_probabilities(
        make_dataframe(spark, EDGES_SCHEMA, edges), goal
    )
    actual = [prob for _, prob in collect_sorted_rows(probabilities)]
    assert actual == pytest.approx(expected, abs=1e-10)
    assert (actual[goal], actual[-1]) == (1, 0)


@pytest.mark.parametrize("pages", [3, 2000])
def test_hitting_probabilities_converge_quickly_on_high_weight_cycle(
    spark, monkeypatch, pages
):
    step_calls, original_step = [], walks._step
    monkeypatch.setattr(
        walks, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    edges = [(0, 1, 10_000), (1, 0, 9998), (1, 2, 1), (1, None, 1), (2, None, 1)]
    edges += [(page, page + 1, 1) for page in range(3, pages)]
    probabilities = collect_sorted_rows(
        walks.compute_hitting_probabilities(
            make_dataframe(spark, EDGES_SCHEMA, edges), goal=2
        )
    )
    assert [prob for _, prob in probabilities] == pytest.approx(
        [0.5, 0.5, 1, *[0] * (pages - 3)]
    )
    assert len(step_calls) <= 8


def test_hop_distances_use_shortest_path_and_break_ties_by_node_id(spark):
    edges = [
        (1, 5, 1),
        (1, 3, 1),
        (5, 9, 1),
        (3, 9, 1),
        (9, 1, 1),
        (9, 2, 1),
        (2, 5, 1),
        (8, 1, 1),
    ]
    actual = collect_sorted_rows(
        walks.compute_hop_distances(make_dataframe(spark, EDGES_SCHEMA, edges), 1)
    )
    assert actual == [(1, 0, None), (2, 3, 9), (3, 1, 1), (5, 1, 1), (9, 2, 3)]


def test_blocked_nearest_neighbour_search_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(30, 16)), 20, axis=0) + rng.normal(
        0, 0.2, (600, 16)
    )
    vectors[400:] = vectors[400]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 9 * np.eye(600)
    df = make_dataframe(
        spark, "key bigint, vector array<double>", enumerate(vectors.tolist())
    )
    keys, neighbour_keys, similarities = map(
        list, zip(*collect_sorted_rows(neighbours.find_nearest_neighbours(df, "key")))
    )
    assert keys == list(range(600))
    assert similarities == pytest.approx(cosines[keys, neighbour_keys])
    assert np.isclose(similarities, cosines.max(axis=1)).mean() >= 0.95
