"""Model tests covering held-out evaluation, baseline comparisons and save/load round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from shoptrail.models import propensity
from shoptrail.models.forecast import ClickForecast
from shoptrail.models.keywords import KeywordModel
from shoptrail.models.next_page import NextPageModel
from shoptrail.models.tastes import CategoryPreferenceModel
from shoptrail.plans import inputs
from shoptrail.plans.learning import jobs
from shoptrail.sinks.reports import JobRun
from tests.support import (
    assert_results_equal,
    get_data_dir,
    query_duckdb_rows,
    make_dataframe,
    collect_sorted_rows,
)

DATA_DIR = get_data_dir("sf0.01")
BOT_USER_ID = 7_000_000_000


def get_main_category_by_product() -> dict[int, int]:
    return dict(
        query_duckdb_rows(
            DATA_DIR,
            """SELECT DISTINCT ON (1) click_product_id, click_category_id FROM logged
            WHERE session_id <> '' AND click_product_id <> -1 AND click_category_id <> -1
            GROUP BY 1, 2 ORDER BY 1, count(*) DESC, 2""",
        )
    )


def roc_auc(scored_pdf: pd.DataFrame) -> float:
    positives = scored_pdf["label"].sum()
    negatives = (~scored_pdf["label"]).sum()
    rank_sum = scored_pdf["score"].rank()[scored_pdf["label"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def log_loss(labels: pd.Series, scores: pd.Series | float) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def test_order_model_beats_baseline_on_held_out_sessions(spark):
    scored_pdf = jobs.session_order_model(spark, DATA_DIR).toPandas()
    expected_sql = """SELECT session_id, coalesce(bool_or(len(order_products) > 0), false)
        FROM usable GROUP BY 1 HAVING min(ts) >= '2020-12-24'"""
    assert sorted(
        zip(scored_pdf["session_id"], scored_pdf["label"])
    ) == query_duckdb_rows(DATA_DIR, expected_sql)
    assert roc_auc(scored_pdf) >= 0.8
    labels = scored_pdf["label"]
    assert log_loss(labels, scored_pdf["score"]) < log_loss(labels, labels.mean())


def test_fraud_model_beats_baseline_and_reproduces_scores_after_reload(
    spark, output_dir
):
    result_df = jobs.ad_fraud_model(spark, DATA_DIR, JobRun(spark, output_dir, "first"))
    held_out_pdf = result_df.where("is_held_out").toPandas()
    assert roc_auc(held_out_pdf) >= 0.8
    labels = held_out_pdf["label"]
    assert log_loss(labels, held_out_pdf["score"]) < log_loss(labels, labels.mean())

    model = LogisticRegressionModel.load(f"{output_dir}/models/ad_fraud/task-first")
    rescored_df = propensity.score_examples(
        model, propensity.build_clicker_examples(inputs.ad_clicks(spark, DATA_DIR))
    )
    assert_results_equal(rescored_df, result_df.select("user_id", "score"))


def test_next_page_accuracy_is_comparable_to_first_order_markov_baseline(spark):
    examples_cte = """WITH cases AS (
        SELECT page_id AS a, next_page AS b, lead(next_page) OVER w AS c,
            lead(next_ts) OVER w >= '2020-12-24' AS held_out
        FROM moves WINDOW w AS (PARTITION BY session_id ORDER BY view_no))"""
    ((baseline_hits,),) = query_duckdb_rows(
        DATA_DIR,
        f"""{examples_cte} SELECT count(*) FROM cases SEMI JOIN (
            SELECT DISTINCT ON (b) b, c FROM cases WHERE NOT held_out
            GROUP BY b, c ORDER BY b, count(*) DESC, c) USING (b, c) WHERE held_out""",
    )
    held_out_rows = query_duckdb_rows(
        DATA_DIR, f"{examples_cte} SELECT a, b, c FROM cases WHERE held_out"
    )
    triple_counts = Counter(held_out_rows)
    pair_counts = Counter(row[:2] for row in held_out_rows)
    result = collect_sorted_rows(jobs.next_page_model(spark, DATA_DIR))
    assert {(a, b): count for a, b, count, _, _ in result} == pair_counts
    assert all(
        hits == triple_counts[a, b, prediction] for a, b, _, prediction, hits in result
    )
    assert sum(row[-1] for row in result) >= 0.98 * baseline_hits


def test_next_page_model_uses_previous_page_only_with_sufficient_evidence(spark):
    training_rows = [(1, 2, 3, 500), (9, 2, 4, 100), (8, 2, 5, 2), (1, 6, 7, 10)]
    schema = "previous_page bigint, page_id bigint"
    model = NextPageModel.fit(
        make_dataframe(
            spark, f"{schema}, next_page bigint, cases bigint", training_rows
        )
    )
    input_df = make_dataframe(spark, schema, [(9, 2), (8, 2), (0, 6), (0, 0)])
    assert collect_sorted_rows(model.predict(input_df)) == [
        (0, 0, 3),
        (0, 6, 7),
        (8, 2, 3),
        (9, 2, 4),
    ]


def test_keyword_model_is_at_least_as_accurate_as_lookup_baseline(spark):
    examples_cte = """WITH cases AS (
        SELECT keyword, click_category_id AS category, usable.ts >= '2020-12-24' AS held_out
        FROM usable ASOF JOIN (
            SELECT session_id, ts, min(search_keyword) AS keyword FROM usable
            WHERE search_keyword <> '' GROUP BY ALL) USING (session_id, ts)
        WHERE category <> -1)"""
    ((baseline_hits,),) = query_duckdb_rows(
        DATA_DIR,
        f"""{examples_cte} SELECT count(*) FROM cases SEMI JOIN (
            SELECT DISTINCT ON (1) keyword, category FROM cases WHERE NOT held_out
            GROUP BY 1, 2 ORDER BY 1, count(*) DESC, 2) USING (keyword, category) WHERE held_out""",
    )
    held_out_counts = Counter(
        query_duckdb_rows(
            DATA_DIR,
            f"{examples_cte} SELECT keyword, category FROM cases WHERE held_out",
        )
    )
    result = collect_sorted_rows(jobs.keyword_category_model(spark, DATA_DIR))
    assert {row[0]: row[1] for row in result} == Counter(
        keyword for keyword, _ in held_out_counts.elements()
    )
    assert all(
        hits == held_out_counts[keyword, prediction]
        for keyword, _, prediction, hits in result
    )
    assert sum(row[-1] for row in result) >= baseline_hits


def test_keyword_model_handles_unseen_variants_without_truncation(spark):
    training_rows = [("green tea", 1, 9), ("laptop", 2, 30), ("砚岚棠", 3, 8)]
    schema = "keyword string, category_id bigint, cases bigint"
    model = KeywordModel.fit(make_dataframe(spark, schema, training_rows))
    expected = {
        " GREEN  Tea": 1,
        "greentea": 1,
        "砚岚棠套装": 3,
        "?": 2,
        "x " * 3000 + "tea": 1,
    }
    input_df = make_dataframe(
        spark, "keyword string", [(keyword,) for keyword in expected]
    )
    assert dict(collect_sorted_rows(model.predict(input_df))) == expected


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    training_clicks = defaultdict(set)
    held_out_clicks = defaultdict(set)
    for user, product, is_held_out in query_duckdb_rows(
        data_dir,
        """SELECT DISTINCT user_id, product_id, action_date >= '2020-12-24'
        FROM logged JOIN product_info ON product_id = click_product_id WHERE user_id <> -1""",
    ):
        (held_out_clicks if is_held_out else training_clicks)[user].add(product)
    popularity = Counter(
        product for products in training_clicks.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recommendations = defaultdict(list)
    for user, _, product, score in collect_sorted_rows(
        jobs.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append((-score, product))
    assert recommendations.keys() == training_clicks.keys()
    model_hits = baseline_hits = 0
    for user, entries in recommendations.items():
        products = {product for _, product in entries}
        assert entries == sorted(entries) and len(products) == 10
        assert not products & (training_clicks[user] | set(ranked_products[:20]))
        baseline_products = [
            p
            for p in ranked_products[20 : 30 + len(training_clicks[user])]
            if p not in training_clicks[user]
        ][:10]
        model_hits += bool(products & held_out_clicks[user])
        baseline_hits += bool(held_out_clicks[user].intersection(baseline_products))
    assert model_hits > 1.2 * baseline_hits


@pytest.mark.parametrize("best_sellers", [3, 34])
def test_recommendations_match_brute_force_scoring(spark, best_sellers):
    rng = np.random.default_rng(3)
    interactions = {
        (int(rng.integers(25)), int(rng.zipf(1.2) % 40)) for _ in range(400)
    }
    interactions |= {(99, product) for product in range(36)}
    category_by_product = {product: product % 4 or None for product in range(40)}
    schema = "user_id bigint, click_product_id bigint, click_category_id bigint"
    clicks_df = make_dataframe(
        spark,
        schema,
        [(u, p, category_by_product[p]) for u, p in interactions]
        + [(1, 77, 1), (77, 77, 1)],
    )
    model = CategoryPreferenceModel.fit(clicks_df, spark.range(40).toDF("product_id"))

    popularity = Counter(p for _, p in interactions)
    category_counts = Counter(category_by_product[p] for _, p in interactions)
    user_category_counts = Counter((u, category_by_product[p]) for u, p in interactions)
    candidates = sorted(popularity, key=lambda p: (-popularity[p], p))[best_sellers:]
    expected = []
    for user in sorted({u for u, _ in interactions}):
        scores = [
            (
                -popularity[p]
                * (
                    user_category_counts[user, category_by_product[p]]
                    / category_counts[category_by_product[p]]
                    + 5 / len(interactions)
                ),
                p,
            )
            for p in candidates
            if (user, p) not in interactions
        ]
        expected += [
            (user, rank, p) for rank, (_, p) in enumerate(sorted(scores)[:5], start=1)
        ]
    assert (
        collect_sorted_rows(model.recommend(5, best_sellers).drop("score")) == expected
    )


def test_clusters_are_compact_and_non_empty(spark, output_dir):
    users_pdf = jobs.user_behaviour_clusters(
        spark, DATA_DIR, JobRun(spark, output_dir, "first")
    ).toPandas()
    features = np.log1p(users_pdf.filter(like="_count").to_numpy())

    def squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[assignments == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    clusters = users_pdf["cluster"].to_numpy()
    row_indices = np.arange(len(users_pdf))
    quintiles = features.sum(axis=1).argsort().argsort() * 5 // len(users_pdf)
    assert set(clusters) == set(range(5))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.97
    inertia, baseline_inertia = (
        squared_distances(labels)[row_indices, labels].sum()
        for labels in (clusters, quintiles)
    )
    assert inertia <= baseline_inertia
    assert Path(output_dir, "models/behaviour_segments/task-first/centres").is_dir()


def test_forecast_beats_seasonal_naive_baseline(spark):
    forecast_pdf = jobs.category_click_forecast(spark, DATA_DIR).toPandas()
    total_abs_error = (
        forecast_pdf[["forecast", "last_week_clicks"]]
        .sub(forecast_pdf["actual_clicks"], axis=0)
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 7 * forecast_pdf["category_id"].nunique()
    assert total_abs_error["forecast"] < total_abs_error["last_week_clicks"]
    assert [
        (forecast_pdf["actual_clicks"].sum(), forecast_pdf["last_week_clicks"].sum())
    ] == query_duckdb_rows(
        DATA_DIR,
        """SELECT count(*) FILTER (action_date >= '2020-12-28'),
            count(*) FILTER (action_date BETWEEN '2020-12-21' AND '2020-12-27')
        FROM logged WHERE click_category_id <> -1""",
    )


def test_forecast_ignores_outliers_and_data_after_training_window(spark):
    monday_clicks = {2: 10, 9: 900, 16: 10, 23: 5000}
    rows = [(7, date(2020, 11, day), clicks) for day, clicks in monday_clicks.items()]
    daily_clicks_df = make_dataframe(
        spark, "category_id bigint, day date, clicks bigint", rows
    )
    model = ClickForecast.fit(daily_clicks_df, date(2020, 11, 2), date(2020, 11, 22))
    monday = date(2020, 11, 23)
    tuesday = date(2020, 11, 24)
    assert collect_sorted_rows(model.predict(monday, tuesday)) == [
        (7, monday, 10.0),
        (7, tuesday, 0.0),
    ]


def test_product_nearest_neighbours_mostly_share_a_category(spark, output_dir):
    result = collect_sorted_rows(
        jobs.product_vectors(spark, DATA_DIR, JobRun(spark, output_dir, "first"))
    )
    assert [row[:2] for row in result] == query_duckdb_rows(
        DATA_DIR,
        """SELECT click_product_id, count(DISTINCT session_id) AS sessions FROM logged
        WHERE session_id <> '' AND click_product_id <> -1 GROUP BY 1 HAVING sessions >= 5""",
    )
    vectors_pdf = pd.read_parquet(f"{output_dir}/product_vector/task-first")
    vector_by_product = dict(zip(vectors_pdf["product_id"], vectors_pdf["vector"]))
    category_by_product = get_main_category_by_product()
    for product, _, neighbour, cosine_similarity in result:
        assert neighbour != product and len(vector_by_product[product]) == 32
        assert cosine_similarity == pytest.approx(
            vector_by_product[product] @ vector_by_product[neighbour]
        )
    assert (
        np.mean(
            [
                category_by_product[row[0]] == category_by_product[row[2]]
                for row in result
            ]
        )
        >= 0.7
    )


def test_bot_sessions_are_flagged_with_low_false_positive_rate(spark):
    scored_pdf = jobs.robot_session_scores(spark, DATA_DIR).toPandas()
    is_bot_account = scored_pdf["user_id"] == BOT_USER_ID
    assert scored_pdf["robot_score"].between(0, 1).all()
    assert scored_pdf["robot_score"].idxmax() == scored_pdf["step_length"].idxmax()
    bot_sessions_pdf = scored_pdf[is_bot_account]
    assert len(bot_sessions_pdf) > 100 and bot_sessions_pdf["is_robot"].all()
    assert scored_pdf["is_robot"][~is_bot_account].mean() <= 0.005
    assert (
        roc_auc(
            pd.DataFrame({"label": is_bot_account, "score": scored_pdf["robot_score"]})
        )
        > 0.95
    )


def test_human_top_categories_excludes_only_flagged_sessions(spark):
    flagged_df = (
        jobs.robot_session_scores(spark, DATA_DIR)
        .where("is_robot")
        .select("session_id")
    )
    bot_session_ids = [session_id for (session_id,) in collect_sorted_rows(flagged_df)]
    expected_sql = f"""SELECT category_id, count(*) FILTER (kind = 'click'),
            count(*) FILTER (kind = 'order'), count(*) FILTER (kind = 'pay')
        FROM category_events
        WHERE session_id <> '' AND ts IS NOT NULL AND NOT list_contains({bot_session_ids}, session_id)
        GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 4 DESC, 1 LIMIT 10"""
    top_categories_df = jobs.human_top_categories(spark, DATA_DIR).drop("category_rank")
    assert collect_sorted_rows(top_categories_df) == query_duckdb_rows(
        DATA_DIR, expected_sql
    )
