"""Brute-force checks for samples, estimates, patterns and scores that have no SQL equivalent."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from shoptrail.analysis import sampling
from shoptrail.plans.ads.reports import approx_ad_reach
from shoptrail.plans.categories import jobs as category_jobs
from shoptrail.plans.pages.jobs import page_goal_probability
from shoptrail.plans.sessions import jobs as session_jobs
from shoptrail.plans.users.jobs import approx_frequent_keywords
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import ACTIONS, AD_MESSAGES
from tests.support import (
    action,
    at,
    get_data_dir,
    query_duckdb_rows,
    make_dataframe,
    collect_sorted_rows,
)


@pytest.fixture(params=["shop data", "awkward rows"])
def data(request, awkward_shop) -> str:
    return get_data_dir("sf0.01") if request.param == "shop data" else awkward_shop


@pytest.fixture(params=["shop data", "awkward rows"])
def large(request, awkward_shop) -> str:
    """Like ``data``, but with enough distinct users to fill the sketches to capacity."""
    return get_data_dir("sf0.1") if request.param == "shop data" else awkward_shop


def assert_within_tolerance(
    estimates: list[int], exact_values: list[int], scales: list[int] | None = None
) -> None:
    """Assert that at least 95% of errors are within max(5%, 2) and all are within max(15%, 4)."""
    errors = np.abs(np.subtract(estimates, exact_values))
    scales = np.array(scales or exact_values)
    assert (errors <= np.maximum(0.05 * scales, 2)).mean() >= 0.95
    assert (errors <= np.maximum(0.15 * scales, 4)).all()


def assert_estimate_columns_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    for column in (-2, -1):
        assert_within_tolerance(
            [row[column] for row in actual], [row[column] for row in expected]
        )


def test_sample_meets_stratum_quotas_and_detail_includes_all_actions(
    spark, data, output_dir
):
    detail_df = session_jobs.sampled_session_detail(
        spark, data, run=JobRun(spark, output_dir, "t")
    )
    sample = collect_sorted_rows(session_jobs.session_sample_report(spark, data))
    written_df = spark.read.parquet(f"{output_dir}/session_random_extract/task-t")
    assert collect_sorted_rows(written_df.drop("task_id")) == sample

    quotas = collect_sorted_rows(session_jobs.sample_quotas(spark, data))
    expected_draws = [
        (day, hour, draw + 1)
        for day, hour, *_, quota in quotas
        for draw in range(quota)
    ]
    assert [row[:3] for row in sample] == expected_draws
    summaries = {
        row[0]: row
        for row in collect_sorted_rows(session_jobs.session_summary(spark, data))
    }
    for day, hour, _, session_id, start_time, *keywords_and_categories in sample:
        _, _, expected_start, _, _, keywords, categories, age, *_ = summaries.pop(
            session_id
        )
        assert (day, hour, start_time) == (
            expected_start.date(),
            expected_start.hour,
            expected_start,
        )
        assert keywords_and_categories == [keywords, categories] and 20 <= age <= 50

    strata = {row[3]: row[:2] for row in sample}
    columns = ", ".join(session_jobs.DETAIL_COLUMNS).replace("action_time", "ts")
    action_rows = query_duckdb_rows(
        data, f"SELECT {columns} FROM usable WHERE in_range"
    )
    expected = Counter(
        (*strata[row[0]], *row) for row in action_rows if row[0] in strata
    )
    assert Counter(collect_sorted_rows(detail_df)) == expected


def test_seeded_sample_is_uniform_and_independent_of_row_order(spark):
    rows = [
        (f"{n:04d}", at("2020-12-01 10:00:00") + timedelta(seconds=n))
        for n in range(3000)
    ]

    def sample_session_ids(
        input_rows: list[tuple], num_partitions: int, seed: int
    ) -> list[int]:
        sessions_df = make_dataframe(
            spark, "session_id string, start_time timestamp", input_rows
        )
        sample_df = sampling.draw_stratified_sample(
            sessions_df.repartition(num_partitions), 1200, seed
        )
        return [
            int(session_id)
            for (session_id,) in collect_sorted_rows(sample_df.select("session_id"))
        ]

    sample = sample_session_ids(rows, 1, seed=1)
    assert len(set(sample)) == 1200
    assert (
        sample
        == sample_session_ids(rows[::-1], 7, seed=1)
        != sample_session_ids(rows, 1, seed=2)
    )
    assert np.histogram(sample, bins=4)[0] == pytest.approx(300, abs=50)


def test_session_quantile_rank_error_is_within_one_percent(spark, large):
    lengths = defaultdict(list)
    for day, seconds, steps in query_duckdb_rows(
        large,
        """SELECT min(ts)::DATE, date_diff('second', min(ts), max(ts)), count(*)
        FROM usable GROUP BY session_id""",
    ):
        lengths[day, "visit_length"].append(seconds)
        lengths[day, "step_length"].append(steps)
    actual = collect_sorted_rows(session_jobs.approx_session_quantiles(spark, large))
    expected_keys = [
        (*key, percentile) for key in sorted(lengths) for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for day, measure, percentile, count, estimate in actual:
        values = np.array(lengths[day, measure])
        assert count == len(values) and estimate in values
        assert (values < estimate).mean() <= (percentile + 1) / 100
        assert (values <= estimate).mean() >= (percentile - 1) / 100


def test_category_visitor_estimates_are_within_tolerance(spark, large):
    expected_sql = """SELECT action_date, click_category_id, count(*), count(DISTINCT account),
        count(DISTINCT nullif(session_id, ''))
        FROM logged WHERE click_category_id <> -1 GROUP BY ALL"""
    actual = collect_sorted_rows(category_jobs.approx_category_visitors(spark, large))
    assert_estimate_columns_close(actual, query_duckdb_rows(large, expected_sql))


def test_ad_reach_estimates_are_within_tolerance(spark, large):
    expected_sql = """SELECT ad_id, click_date, count(*), count(DISTINCT user_id), (
            SELECT count(DISTINCT user_id) FROM genuine_clicks
            WHERE ad_id = today.ad_id AND click_date <= today.click_date)
        FROM genuine_clicks today GROUP BY ad_id, click_date"""
    assert_estimate_columns_close(
        collect_sorted_rows(approx_ad_reach(spark, large)),
        query_duckdb_rows(large, expected_sql),
    )


def test_total_reach_includes_dates_no_longer_in_source(
    spark, awkward_shop, shop, output_dir
):
    shop.add(AD_MESSAGES, [(1, at("2020-01-01"), "1577836800000 a b 123456 1")])
    approx_ad_reach(spark, shop.path, JobRun(spark, output_dir))
    reach_df = approx_ad_reach(spark, awkward_shop, JobRun(spark, output_dir)).filter(
        "ad_id = 1"
    )
    first_day, second_day, *_ = collect_sorted_rows(
        reach_df.select("click_date", "day_reach", "total_reach")
    )
    assert first_day == ("2020-01-01", 1, 1) and second_day[2] == second_day[1] + 1


def test_category_overlap_estimates_are_within_tolerance(spark, large):
    category_users_sql = """SELECT click_category_id, list(user_id) FROM logged
        WHERE user_id <> -1 AND click_category_id <> -1 GROUP BY 1"""
    users_by_category = {
        category: set(ids)
        for category, ids in query_duckdb_rows(large, category_users_sql)
    }
    actual = collect_sorted_rows(category_jobs.approx_category_overlap(spark, large))
    pairs = list(combinations(users_by_category, 2))
    union_sizes = [len(users_by_category[a] | users_by_category[b]) for a, b in pairs]
    assert [row[:2] for row in actual] == pairs
    assert_within_tolerance(
        [row[2] for row in actual],
        [len(users_by_category[a] & users_by_category[b]) for a, b in pairs],
        union_sizes,
    )
    assert_within_tolerance([row[3] for row in actual], union_sizes)


def test_frequent_keywords_are_detected_when_long_tail_exceeds_capacity(spark, shop):
    counts = {"top": 30_000, "just enough": 200, "too few": 99}
    counts |= {f"rare {n}": 1 for n in range(100_000 - sum(counts.values()))}
    searches = [
        action(None, None, search_keyword=keyword)
        for keyword in Counter(counts).elements()
    ]
    actual = collect_sorted_rows(
        approx_frequent_keywords(spark, shop.add(ACTIONS, searches).path)
    )
    assert [row[0] for row in actual] == ["just enough", "top"]
    assert all(
        abs(estimate - counts[keyword]) <= 100 and total == 100_000
        for keyword, estimate, total in actual
    )


def mine_frequent_patterns(sequences: list[list[int]]) -> dict[tuple, int]:
    """Return support counts for subsequences found in at least five and at least 0.2% of sequences.

    Assumes that items are unique within each sequence.
    """
    min_support = max(5, math.ceil(len(sequences) / 500))
    patterns = {}

    def extend_prefix(prefix: tuple, suffixes: list[list[int]]) -> None:
        for item, count in Counter(
            item for suffix in suffixes for item in suffix
        ).items():
            if count >= min_support:
                patterns[(*prefix, item)] = count
                extend_prefix(
                    (*prefix, item),
                    [s[s.index(item) + 1 :] for s in suffixes if item in s],
                )

    extend_prefix((), sequences)
    return patterns


def test_frequent_itemsets_match_exhaustive_search(spark, data):
    baskets_sql = "SELECT list_sort(list_distinct(order_categories)) AS ids FROM logged WHERE ids <> []"
    baskets = [ids for (ids,) in query_duckdb_rows(data, baskets_sql)]
    expected = [
        (",".join(map(str, ids)), len(ids), count, count / len(baskets))
        for ids, count in mine_frequent_patterns(baskets).items()
    ]
    assert collect_sorted_rows(
        category_jobs.frequent_category_sets(spark, data)
    ) == sorted(expected)


def test_frequent_sequences_match_exhaustive_search(spark, data):
    first_clicks_sql = """SELECT list(category ORDER BY first, category) FROM (
        SELECT session_id, click_category_id AS category, min(ts) AS first
        FROM usable WHERE category <> -1 GROUP BY ALL) GROUP BY session_id"""
    patterns = mine_frequent_patterns(
        [ids for (ids,) in query_duckdb_rows(data, first_clicks_sql)]
    )
    expected = [
        ("_".join(map(str, ids)), len(ids), n) for ids, n in patterns.items() if ids[1:]
    ]
    assert collect_sorted_rows(
        category_jobs.frequent_category_sequences(spark, data)
    ) == sorted(expected)


def test_goal_probabilities_match_absorbing_markov_chain_solution(spark, data):
    transitions = query_duckdb_rows(data, "SELECT page_id, next_page FROM moves")
    view_counts = Counter(page for page, _ in transitions)
    page_index = {page: i for i, page in enumerate(view_counts)}
    coefficients = np.eye(len(view_counts))
    for page, next_page in transitions:
        if page != 7 and next_page is not None:
            coefficients[page_index[page], page_index[next_page]] -= (
                1 / view_counts[page]
            )
    expected = np.linalg.solve(coefficients, np.equal(list(view_counts), 7))
    actual = collect_sorted_rows(page_goal_probability(spark, data))
    assert [row[:2] for row in actual] == list(view_counts.items())
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-10)
