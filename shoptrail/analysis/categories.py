"""Click, order and payment metrics by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rank,
    struct,
    try_divide,
    unix_date,
    when,
)

from shoptrail.functions import times
from shoptrail.operators.merges import semi_join
from shoptrail.operators.ranking import top, top_n_per_group

EVENT_TYPES = ("click", "order", "pay")
COUNT_COLUMNS = tuple(f"{kind}_count" for kind in EVENT_TYPES)


def explode_item_events(
    actions: DataFrame, item_type: str, keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid item, with its event ``kind``.

    ``item_type`` is 'category' or 'product' and determines the id column. Duplicate ids in a list
    produce duplicate rows, and one action may produce rows of all three event types.
    """
    id_arrays = (
        array(f"click_{item_type}_id"),
        col(f"order_{item_type}_ids"),
        col(f"pay_{item_type}_ids"),
    )
    event_structs = [
        struct(lit(kind).alias("kind"), ids.alias("ids"))
        for kind, ids in zip(EVENT_TYPES, id_arrays)
    ]
    return (
        actions.select(*keep_cols, inline(array(*event_structs)))
        .withColumn(f"{item_type}_id", explode("ids"))
        .filter(col(f"{item_type}_id").isNotNull())
        .drop("ids")
    )


def count_item_events(
    actions: DataFrame, item_type: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count clicks, orders and payments per category or product in one scan and one shuffle."""
    count_aggs = [
        count_if(col("kind") == kind).alias(name)
        for kind, name in zip(EVENT_TYPES, COUNT_COLUMNS)
    ]
    return (
        explode_item_events(actions, item_type, group_cols)
        .groupBy(*group_cols, f"{item_type}_id")
        .agg(*count_aggs)
    )


def get_active_categories(actions: DataFrame) -> DataFrame:
    """Return the categories with at least one click, order or payment."""
    return explode_item_events(actions, "category").select("category_id").distinct()


def count_session_category_events(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count events per session and category for the given sessions.

    Aggregating before the join limits skew: even a huge session has only one row per category.
    """
    return semi_join(
        count_item_events(actions, "category", ["session_id"]), sessions, ["session_id"]
    )


def sum_category_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained counts by ``group_cols`` and category."""
    return counts.groupBy(*group_cols, "category_id").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def get_top_categories(
    totals: DataFrame, group_cols: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the top categories by clicks, then orders, then payments; ties go to the lower id."""
    order_by = [*map(desc, COUNT_COLUMNS), "category_id"]
    if group_cols:
        top_categories = top_n_per_group(
            totals, group_cols, order_by, limit, "category_rank"
        )
    else:
        top_categories = top(totals, order_by, limit, "category_rank")
    return top_categories.select(
        *group_cols, "category_id", "category_rank", *COUNT_COLUMNS
    )


def get_top_sessions(
    session_counts: DataFrame, top_categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the sessions with the most clicks in each top category; ties go to the lower id."""
    clicks = session_counts.filter(col("click_count") > 0).select(
        "category_id", "session_id", col("click_count").alias("session_clicks")
    )
    order_by = [desc("session_clicks"), "session_id"]
    candidates = semi_join(clicks, top_categories, ["category_id"])
    return top_n_per_group(candidates, ["category_id"], order_by, limit, "session_rank")


def compute_daily_rank_changes(actions: DataFrame) -> DataFrame:
    """Compute daily clicks and rank per category, with prior-day values and a rolling 7-day sum."""
    daily_clicks = (
        actions.filter(col("click_category_id").isNotNull())
        .groupBy(
            times.utc_date("action_time").alias("action_day"),
            col("click_category_id").alias("category_id"),
        )
        .agg(count("*").alias("click_count"))
    )
    rank_window = Window.partitionBy("action_day").orderBy(desc("click_count"))
    category_window = Window.partitionBy("category_id").orderBy(unix_date("action_day"))
    previous_day_window = category_window.rangeBetween(-1, -1)
    return daily_clicks.withColumn("day_rank", rank().over(rank_window)).withColumns(
        {
            "previous_count": coalesce(
                F.max("click_count").over(previous_day_window), lit(0)
            ),
            "previous_rank": F.max("day_rank").over(previous_day_window),
            "week_count": F.sum("click_count").over(
                category_window.rangeBetween(-6, 0)
            ),
        }
    )


def compute_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions per category that click, then order, then pay. Equal timestamps qualify."""
    join_keys = ["session_id", "category_id"]
    action_time = col("action_time")
    kind = col("kind")
    click_sessions = (
        explode_item_events(actions, "category", ["session_id", "action_time"])
        .filter(kind != "order")
        .groupBy(*join_keys)
        .agg(
            F.min(when(kind == "click", action_time)).alias("first_click"),
            F.max(when(kind == "pay", action_time)).alias("last_pay"),
        )
        .filter(col("first_click").isNotNull())
    )
    orders = actions.select(
        "session_id", explode("order_category_ids").alias("category_id"), "action_time"
    ).distinct()
    session_progress = (
        click_sessions.join(orders, join_keys, "left")
        .groupBy(*join_keys, "last_pay")
        .agg(
            F.min(when(action_time >= col("first_click"), action_time)).alias(
                "first_order"
            )
        )
    )
    return (
        session_progress.groupBy("category_id")
        .agg(
            count("*").alias("click_sessions"),
            count("first_order").alias("order_sessions"),
            count_if(col("last_pay") >= col("first_order")).alias("pay_sessions"),
        )
        .withColumns(
            {
                "order_rate": try_divide("order_sessions", "click_sessions"),
                "pay_rate": try_divide("pay_sessions", "order_sessions"),
            }
        )
    )
