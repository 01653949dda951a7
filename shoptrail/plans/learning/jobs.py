"""Jobs that train a model, save it under the run's ``models`` directory, and apply it.

Jobs that use a holdout set exclude it from training and return the predictions alongside the
actual values.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from shoptrail.analysis import ads, categories, users
from shoptrail.functions import times
from shoptrail.functions.numbers import sum_if
from shoptrail.models import forecast, keywords, next_page, propensity, robots
from shoptrail.models.segments import BehaviourSegments
from shoptrail.models.tables import TableModel
from shoptrail.models.tastes import CategoryPreferenceModel
from shoptrail.models.vectors import train_product_embeddings
from shoptrail.operators.neighbours import find_nearest_neighbours
from shoptrail.plans import inputs
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.tables import AD_BLACKLIST
from shoptrail.tasks import DEFAULT_TASK, Task
from shoptrail.workspace import materialize

# Default first day of the holdout period.
HOLDOUT_START_DATE = date(2020, 12, 24)

Model = TypeVar("Model", bound=TableModel)


def session_order_model(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train an order propensity model on browsing features and score the holdout sessions."""
    actions = inputs.actions(spark, data_dir)
    examples = materialize(
        propensity.build_session_examples(actions, DEFAULT_TASK.page_flow)
    )
    is_held_out = times.utc_date("start_time") >= held_out_from
    model = propensity.fit(examples.filter(~is_held_out))
    (run or JobRun(spark)).save_model("session_order", model.save)
    return propensity.score_examples(model, examples.filter(is_held_out)).drop(
        "start_time"
    )


def ad_fraud_model(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Train a click fraud model on blacklist labels and score every user who clicked an ad.

    Users whose id is a multiple of 5 are held out for evaluation: scored, but not trained on.
    """
    user_features = propensity.build_clicker_examples(inputs.ad_clicks(spark, data_dir))
    labelled = ads.with_blacklist_flag(
        user_features, AD_BLACKLIST.read(spark, data_dir), "label"
    )
    examples = materialize(labelled.withColumn("is_held_out", col("user_id") % 5 == 0))
    model = propensity.fit(examples.filter(~col("is_held_out")))
    (run or JobRun(spark)).save_model("ad_fraud", model.save)
    return propensity.score_examples(model, examples)


def next_page_model(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a model that predicts a visitor's next page from the last two, for prefetching."""
    examples = next_page.build_page_examples(inputs.actions(spark, data_dir))
    train_df, test_df = _train_test_split(examples, held_out_from)
    model = _save_and_reload(
        spark, run, "next_page", next_page.NextPageModel.fit(train_df)
    )
    return _count_correct_predictions(
        model.predict(test_df), next_page.CONTEXT_COLUMNS, "predicted_page", "next_page"
    )


def keyword_category_model(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a model on clicks to predict a keyword's category, even for unseen spellings."""
    examples = keywords.build_keyword_examples(inputs.actions(spark, data_dir))
    train_df, test_df = _train_test_split(examples, held_out_from)
    model = _save_and_reload(
        spark, run, "keyword_category", keywords.KeywordModel.fit(train_df)
    )
    return _count_correct_predictions(
        model.predict(test_df), ["keyword"], "predicted_category", "category_id"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit category preferences and recommend ten unseen, non-best-selling products per user."""
    actions = inputs.all_actions(spark, data_dir)
    train_df = actions.filter(col("action_date") < held_out_from.isoformat())
    model = CategoryPreferenceModel.fit(train_df, inputs.products(spark, data_dir))
    return _save_and_reload(spark, run, "tastes", model).recommend()


def user_behaviour_clusters(
    spark: SparkSession, data_dir: str, run: JobRun | None = None, segments: int = 5
) -> DataFrame:
    """Cluster users by their search, click, order and payment counts."""
    counts = materialize(users.count_user_actions(inputs.all_actions(spark, data_dir)))
    model = BehaviourSegments.fit(counts, segments)
    return _save_and_reload(spark, run, "behaviour_segments", model).assign(counts)


def category_click_forecast(
    spark: SparkSession,
    data_dir: str,
    run: JobRun | None = None,
    first_day: date = date(2020, 12, 28),
    history_days: int = 28,
) -> DataFrame:
    """Forecast each category's clicks for the week from ``first_day`` and join the actuals."""
    history_start = first_day - timedelta(history_days)
    last_day = first_day + timedelta(6)
    date_range = Task(history_start.isoformat(), last_day.isoformat())
    daily_clicks = materialize(
        forecast.count_daily_clicks(inputs.all_actions(spark, data_dir, date_range))
    )
    model = forecast.ClickForecast.fit(
        daily_clicks, history_start, first_day - timedelta(1)
    )
    join_keys = ["category_id", "day"]
    last_week_clicks = daily_clicks.withColumn("day", date_add("day", 7))
    return (
        _save_and_reload(spark, run, "click_forecast", model)
        .predict(first_day, last_day)
        .join(daily_clicks.toDF(*join_keys, "actual_clicks"), join_keys, "left")
        .join(last_week_clicks.toDF(*join_keys, "last_week_clicks"), join_keys, "left")
        .fillna(0, ["actual_clicks", "last_week_clicks"])
        .withColumnRenamed("day", "forecast_date")
    )


def product_vectors(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Train product embeddings on browsing sessions and find each product's nearest neighbour."""
    embeddings = train_product_embeddings(inputs.session_actions(spark, data_dir))
    vectors = (run or JobRun(spark)).export("product_vector", embeddings)
    return vectors.drop("vector").join(
        find_nearest_neighbours(vectors, "product_id"), "product_id"
    )


def robot_session_scores(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Score every session for bot-like behaviour and report why each bot was flagged."""
    signals = robots.compute_session_signals(inputs.actions(spark, data_dir))
    return _save_and_reload(
        spark, run, "robot_scorer", robots.RobotScorer.fit(signals)
    ).score(signals)


def human_top_categories(
    spark: SparkSession, data_dir: str, run: JobRun | None = None
) -> DataFrame:
    """Rank the top ten categories, excluding bot sessions."""
    human_sessions = robot_session_scores(spark, data_dir, run).filter(~col("is_robot"))
    counts = categories.count_session_category_events(
        inputs.actions(spark, data_dir), human_sessions
    )
    return categories.get_top_categories(categories.sum_category_counts(counts))


def _save_and_reload(
    spark: SparkSession, run: JobRun | None, name: str, model: Model
) -> Model:
    """Save and reload the model so that inference does not recompute the fit."""
    return model.load(spark, (run or JobRun(spark)).save_model(name, model.save))


def _train_test_split(
    examples: DataFrame, held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_held_out = col("day") >= held_out_from
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def _count_correct_predictions(
    df: DataFrame, group_cols: list[str], prediction_col: str, label_col: str
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("cases").alias("case_count"),
        F.max(prediction_col).alias(prediction_col),
        sum_if(col(prediction_col) == col(label_col), "cases").alias("hit_count"),
    )
