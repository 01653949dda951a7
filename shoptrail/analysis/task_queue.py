"""Batch processing of a queue of analysis tasks.

Tasks stay in a DataFrame. Only the dates they cover are scanned, at most twice regardless of queue
size, and tasks with the same date range share session aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lag,
    lit,
    ntile,
    nullif,
    posexplode,
    transform,
    when,
)

from shoptrail.analysis import categories, pages
from shoptrail.analysis.sessions import join_user_profiles
from shoptrail.functions import lists
from shoptrail.functions.json_text import parse_top_level_fields
from shoptrail.operators.lookups import (
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
)
from shoptrail.operators.ranges import join_text_ranges
from shoptrail.workspace import materialize

_TASK_PARAM_FIELDS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "sex",
    "professionals",
    "cities",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)
_FLOW_PATTERN = rf"\A{lists.ID_PATTERN}(?:,{lists.ID_PATTERN})++\z"

# Maximum number of date ranges pushed down to the scan; beyond this, adjacent ranges are merged.
_MAX_SCAN_RANGES = 32


def parse_tasks(queue: DataFrame, needs_flow: bool = False) -> DataFrame:
    """Parse each task into a typed row. ``problem`` is the validation error, or null if valid.

    Unset filters are null. Tasks with the same date range share a ``period_id``.
    """

    def get_field(name: str) -> Column:
        return nullif(col("fields")[name], lit(""))

    def parse_list_field(name: str) -> Column:
        items = lists.parse_words(get_field(name))
        return when(lists.has_items(items), items)

    def is_invalid_age(name: str) -> Column:
        return get_field(name).isNotNull() & get_field(name).try_cast("double").isNull()

    category_ids = transform(
        parse_list_field("categoryIds"), lambda item: item.try_cast("bigint")
    )
    has_valid_flow = coalesce(
        get_field("targetPageFlow").rlike(_FLOW_PATTERN), lit(False)
    )
    error_reason = when(col("fields").isNull(), "bad_json").when(
        get_field("startDate").isNull() | get_field("endDate").isNull(), "missing_date"
    )
    if needs_flow:
        error_reason = error_reason.when(~has_valid_flow, "bad_page_flow")
    else:
        error_reason = error_reason.when(
            is_invalid_age("startAge") | is_invalid_age("endAge"), "bad_age"
        )

    tasks = queue.withColumn(
        "fields", parse_top_level_fields(col("task_params"), _TASK_PARAM_FIELDS)
    ).select(
        "task_id",
        "task_params",
        error_reason.alias("problem"),
        get_field("startDate").alias("start_date"),
        get_field("endDate").alias("end_date"),
        get_field("startAge").try_cast("double").alias("min_age"),
        get_field("endAge").try_cast("double").alias("max_age"),
        get_field("sex").alias("wanted_sex"),
        parse_list_field("professionals").alias("professionals"),
        parse_list_field("cities").alias("cities"),
        parse_list_field("keywords").alias("keywords"),
        array_compact(category_ids).alias("category_ids"),
        when(has_valid_flow, lists.parse_ids(get_field("targetPageFlow"))).alias(
            "page_flow"
        ),
    )
    periods = tasks.groupBy("start_date", "end_date").agg(
        F.min("task_id").alias("period_id")
    )
    return tasks.join(periods, ["start_date", "end_date"], "left")


def get_valid_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(col("problem").isNull())


def get_invalid_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(col("problem").isNotNull()).select(
        "task_id", "task_params", "problem"
    )


def build_date_pushdown_filter(tasks: DataFrame) -> Column:
    """Build a pushdown predicate on ``action_date`` that covers every task's date range."""
    bucket = ntile(_MAX_SCAN_RANGES).over(Window.orderBy("start_date", "end_date"))
    buckets = (
        tasks.select("start_date", "end_date")
        .distinct()
        .withColumn("lot", bucket)
        .groupBy("lot")
    )
    ranges = []
    for _, start, end in sorted(
        buckets.agg(F.min("start_date"), F.max("end_date")).collect()
    ):
        if ranges and start <= ranges[-1][1]:
            start = ranges[-1][0]
            end = max(end, ranges.pop()[1])
        ranges.append((start, end))
    return reduce(
        or_, [col("action_date").between(*bounds) for bounds in ranges], lit(False)
    )


def get_period_dates(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Map each task period to the action dates it covers."""
    dates = actions.select(col("action_date").cast("string")).distinct()
    periods = tasks.select("period_id", "start_date", "end_date").distinct()
    period_dates = join_text_ranges(
        dates, periods, "action_date", "start_date", "end_date"
    )
    return materialize(period_dates.select("action_date", "period_id"))


def segments(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each task's matching sessions, with their action counts within its date range."""
    interests = _count_interests(actions)
    aggs = [
        F.min("user_id").alias("user_id"),
        F.sum("step_length").alias("step_length"),
    ]
    daily_sessions = interests.groupBy("session_id", "action_date").agg(*aggs)
    with_periods = salted_join(
        daily_sessions,
        get_period_dates(interests, tasks),
        ["action_date"],
        "session_id",
    )
    sessions = with_periods.groupBy("period_id", "session_id").agg(*aggs)
    filters = {
        "min_age": col("age") >= col("min_age"),
        "max_age": col("age") <= col("max_age"),
        "wanted_sex": col("sex") == col("wanted_sex"),
        "professionals": array_contains("professionals", col("professional")),
        "cities": array_contains("cities", col("city")),
        "keywords": col("has_keyword"),
        "category_ids": col("has_category"),
    }
    task_sessions = salted_join(
        join_user_profiles(sessions, users), tasks, ["period_id"], "session_id"
    )
    candidates = task_sessions.join(
        _match_interests(interests, tasks), ["task_id", "session_id"], "left"
    )
    for setting, predicate in filters.items():
        candidates = candidates.filter(col(setting).isNull() | predicate)
    return candidates.select("task_id", "session_id", "user_id", "step_length")


def top_categories(
    actions: DataFrame, task_sessions: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return each task's top ten categories, given its sessions from :func:`segments`."""
    periods = tasks.select("task_id", "start_date", "end_date")
    session_periods = salted_join(
        task_sessions.select("task_id", "session_id"),
        periods,
        ["task_id"],
        "session_id",
    )
    counts = categories.count_item_events(
        actions, "category", ["session_id", "action_date"]
    )
    period_counts = counts.join(session_periods, "session_id").filter(_is_in_period())
    return categories.get_top_categories(
        categories.sum_category_counts(period_counts, ["task_id"]), ["task_id"]
    )


def compute_flow_conversion(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute the conversion rate at each step of each task's page flow."""
    counts = _count_transitions_by_period(actions, tasks).withColumnRenamed(
        "to_page", "reached"
    )

    # Step 0 represents views of the first page: all transitions from it, regardless of destination.
    step = col("step")
    steps = tasks.select(
        "*", posexplode("page_flow").alias("step", "to_page")
    ).withColumn("from_page", get("page_flow", greatest(step - 1, lit(0))))
    matched_weight = when(
        (step == 0) | (col("reached") == col("to_page")), col("weight")
    )
    previous_count = lag("transition_count").over(
        Window.partitionBy("task_id").orderBy("step")
    )
    return pages.with_conversion_rate(
        steps.join(counts, ["period_id", "from_page"], "left")
        .groupBy("task_id", "step", "from_page", "to_page")
        .agg(coalesce(F.sum(matched_weight), lit(0)).alias("transition_count"))
        .withColumn("base_count", previous_count)
        .filter(step > 0)
    )


def _count_transitions_by_period(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count page transitions within each period.

    A single-day session is identical in every period that covers it, so it is sorted once and only
    the daily totals are joined to the periods. Multi-day sessions can cross a period boundary, so
    their page views are sorted once per period.
    """
    views = materialize(
        actions.select("session_id", "action_date", *pages.PAGE_VIEW_ORDER)
    )
    dates = get_period_dates(views, tasks)
    session_dates = views.select("session_id", "action_date").distinct()
    multi_day_sessions = materialize(
        session_dates.groupBy("session_id").count().filter("count > 1")
    )
    single_day, multi_day = (
        lookup_join(views, multi_day_sessions, ["session_id"], how)
        for how in ("anti", "semi")
    )
    daily_counts = pages.count_transitions(
        pages.page_moves(single_day, within=["action_date"]), ["action_date"]
    )
    transitions = pages.page_moves(
        lookup_join(multi_day, dates, ["action_date"]), within=["period_id"]
    )
    single_day_counts = broadcast_or_salted_join(
        daily_counts, dates, ["action_date"], "from_page"
    ).drop("action_date")
    return pages.count_transitions(transitions, ["period_id"]).unionByName(
        single_day_counts
    )


def _count_interests(actions: DataFrame) -> DataFrame:
    """Count actions by session, date, keyword and category, so segmentation needs only one scan."""
    group_keys = ["session_id", "action_date", "search_keyword", "click_category_id"]
    aggs = [F.min("user_id").alias("user_id"), count("*").alias("step_length")]
    return materialize(actions.groupBy(*group_keys).agg(*aggs))


def _match_interests(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Flag keyword and category filter matches per task and session."""
    columns = {"keywords": "search_keyword", "category_ids": "click_category_id"}
    task_columns = ["task_id", "start_date", "end_date"]
    action_columns = ["session_id", "action_date"]
    filter_values = (
        tasks.select(
            *task_columns, *[col(setting).cast("array<string>") for setting in columns]
        )
        .unpivot(task_columns, list(columns), "setting", "value")
        .withColumn("value", explode("value"))
    )
    value_columns = [
        col(column).cast("string").alias(setting) for setting, column in columns.items()
    ]
    action_values = (
        actions.select(*action_columns, *value_columns)
        .unpivot(action_columns, list(columns), "setting", "value")
        .filter(col("value").isNotNull())
    )
    return (
        lookup_join(action_values, filter_values, ["setting", "value"])
        .filter(_is_in_period())
        .groupBy("task_id", "session_id")
        .agg(
            bool_or(col("setting") == "keywords").alias("has_keyword"),
            bool_or(col("setting") == "category_ids").alias("has_category"),
        )
    )


def _is_in_period() -> Column:
    return col("action_date").cast("string").between(col("start_date"), col("end_date"))
