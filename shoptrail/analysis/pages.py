"""Page transition, funnel and path analysis.

Every action is a page view. A session's views are ordered by time and then by page id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    format_string,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.analysis import sessions
from shoptrail.functions import labels, lists, times
from shoptrail.functions.numbers import sum_if
from shoptrail.operators import walks
from shoptrail.operators.lookups import broadcast_or_salted_join
from shoptrail.operators.ranking import top
from shoptrail.operators.timelines import SLICE_SECONDS, with_next_events
from shoptrail.tasks import InvalidTask

PAGE_VIEW_ORDER = ("action_time", "page_id")


def validate_flow(flow: Sequence[int]) -> None:
    if len(flow) < 2:
        raise InvalidTask("a page flow needs at least two pages")


def page_moves(
    actions: DataFrame, within: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Convert views to transitions from ``from_page`` to ``to_page``, which is null at session end.

    Sum ``weight`` to count transitions. Columns in ``within`` further partition each session, and
    those in ``ties`` break ties between views with the same timestamp and page.
    """
    views = with_next_events(
        actions, ["session_id", *within], [*PAGE_VIEW_ORDER, *ties]
    )
    transitions = views.withColumnsRenamed(
        {"page_id": "from_page", "page_id_1": "to_page"}
    )
    return transitions.withColumn(
        "dwell_seconds", times.seconds_between("action_time", "action_time_1")
    )


def count_transitions(
    transitions: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count transitions per page pair. Rows with a null ``to_page`` count session exits."""
    return transitions.groupBy(*group_cols, "from_page", "to_page").agg(
        F.sum("weight").alias("weight")
    )


def compute_flow_conversion(
    transitions: DataFrame, flow: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the conversion rate of each flow step, optionally grouped by ``group_cols``.

    A step's rate is its transition count divided by the previous step's; the first step is divided
    by the first page's view count. Steps are counted independently, so a rate can exceed 1.
    """
    validate_flow(flow)
    steps = list(pairwise(flow))
    source = col("from_page")
    target = col("to_page")
    conditions = [source == flow[0], *[(source == a) & (target == b) for a, b in steps]]
    totals = transitions.groupBy(*group_cols).agg(
        array(*[sum_if(c, "weight") for c in conditions]).alias("totals")
    )
    step_structs = [
        struct(
            lit(step).alias("step"),
            lit(a).cast("long").alias("from_page"),
            lit(b).cast("long").alias("to_page"),
            col("totals")[step].alias("transition_count"),
            col("totals")[step - 1].alias("base_count"),
        )
        for step, (a, b) in enumerate(steps, start=1)
    ]
    return with_conversion_rate(
        totals.select(*group_cols, inline(array(*step_structs)))
    )


def with_conversion_rate(steps: DataFrame) -> DataFrame:
    return steps.withColumn("rate", try_divide("transition_count", "base_count"))


def format_conversion_rates(conversion: DataFrame) -> DataFrame:
    """Format one flow's rates as a single string in step order, such as ``1_2=0.5|2_3=0.25``."""
    entry = format_string(
        "%d_%d=%s", "from_page", "to_page", col("rate").cast("string")
    )
    sorted_entries = sort_array(collect_list(struct("step", entry.alias("entry"))))
    return conversion.agg(
        lists.join_items(sorted_entries["entry"], "|").alias("convert_rate")
    )


def compute_conversion_by_area(
    actions: DataFrame, cities: DataFrame, flow: Sequence[int]
) -> DataFrame:
    """Compute flow conversion per area, attributing each transition to the area it started in."""
    city_counts = count_transitions(page_moves(actions, ties=["city_id"]), ["city_id"])
    return compute_flow_conversion(city_counts.join(cities, "city_id"), flow, ["area"])


def compute_conversion_by_demographic(
    actions: DataFrame, users: DataFrame, flow: Sequence[int]
) -> DataFrame:
    """Compute flow conversion by the age band and sex of each session's user, where known."""
    demographics = {
        "age_band": labels.age_band(col("age")),
        "sex": labels.normalize_sex(col("sex")),
    }
    summaries = sessions.summarize_sessions(actions)
    profiles = users.select("user_id", "age", "sex")
    enriched_sessions = broadcast_or_salted_join(
        summaries, profiles, ["user_id"], "session_id", "left"
    ).withColumns(demographics)
    transitions = sessions.join_session_summaries(
        page_moves(actions), enriched_sessions
    )
    return compute_flow_conversion(transitions, flow, list(demographics))


def compute_ordered_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each flow step in order, allowing other pages in between.

    Each hour of a session is reduced to a small state transition table mapping the steps completed
    at the start of the hour to those completed at its end. Composing these tables gives the
    session's progress, so no task holds more than one hour of a session's distinct views.
    """
    validate_flow(flow)
    flow_pages = lit(list(flow)).cast("array<bigint>")
    views = (
        actions.filter(col("page_id").isin(*flow))
        .groupBy("session_id", *PAGE_VIEW_ORDER)
        .agg(least(count("*"), lit(len(flow))).cast("int").alias("copies"))
        .withColumn("seen", array_repeat("page_id", "copies"))
    )

    def advance_funnel(completed: Column, page: Column) -> Column:
        return when(get(flow_pages, completed) == page, completed + 1).otherwise(
            completed
        )

    hourly_outcomes = (
        views.groupBy(
            "session_id", times.period_index("action_time", SLICE_SECONDS).alias("hour")
        )
        .agg(flatten(_collect_ordered("seen", PAGE_VIEW_ORDER)).alias("seen"))
        .withColumn(
            "outcome",
            transform(
                sequence(lit(0), lit(len(flow))),
                lambda completed: aggregate("seen", completed, advance_funnel),
            ),
        )
    )
    progress = aggregate(
        _collect_ordered("outcome", ["hour"]), lit(0), lambda acc, outcome: outcome[acc]
    )
    session_progress = hourly_outcomes.groupBy("session_id").agg(progress.alias("done"))

    step_aggs = [count_if(col("done") > step) for step in range(len(flow))]
    counts = session_progress.agg(array(*step_aggs).alias("counts"))
    return counts.select(
        "counts", posexplode("counts").alias("before", "session_count")
    ).select(
        (col("before") + 1).alias("step"),
        "session_count",
        try_divide("session_count", get("counts", col("before") - 1)).alias(
            "step_rate"
        ),
        try_divide("session_count", get("counts", 0)).alias("overall_rate"),
    )


def build_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions per page pair.

    ``share`` is the pair's fraction of its source page's outgoing transitions.
    """
    pair_counts = (
        transitions.filter(col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("weight").alias("transition_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_page"))
    return pair_counts.withColumn("share", col("transition_count") / outgoing_total)


def get_top_paths(actions: DataFrame, length: int = 4, limit: int = 100) -> DataFrame:
    """Return the top paths of ``length`` consecutive pages, ranked by distinct sessions."""
    views = with_next_events(actions, ["session_id"], PAGE_VIEW_ORDER, depth=length - 1)
    page_cols = ["page_id", *[f"page_id_{step}" for step in range(1, length)]]
    paths = (
        views.filter(col(page_cols[-1]).isNotNull())
        .groupBy(*page_cols)
        .agg(
            count_distinct("session_id").alias("session_count"),
            F.sum("weight").alias("occurrence_count"),
        )
    )
    return top(paths, [desc("session_count"), *page_cols], limit, "path_rank").select(
        lists.join_items(array(*page_cols), "_").alias("path"),
        "path_rank",
        "session_count",
        "occurrence_count",
    )


def compute_entry_exit_stats(transitions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page."""
    is_entry = col("is_first")
    is_exit = col("to_page").isNull()
    total_dwell = F.sum(col("dwell_seconds") * col("weight"))
    return transitions.groupBy(col("from_page").alias("page_id")).agg(
        F.sum("weight").alias("view_count"),
        count_if(is_entry).alias("entry_count"),
        count_if(is_exit).alias("exit_count"),
        count_if(is_entry & is_exit).alias("bounce_count"),
        try_divide(total_dwell, sum_if(~is_exit, "weight")).alias("mean_dwell_seconds"),
    )


def compute_click_depth(
    counts: DataFrame, entry_page: int, min_percent: int = 1
) -> DataFrame:
    """Compute each page's hop distance from ``entry_page``, given :func:`count_transitions` output.

    Only edges with at least ``min_percent`` of their source page's transitions are followed.
    """
    outgoing_total = F.sum("weight").over(Window.partitionBy("from_page"))
    common_transitions = (
        counts.filter(col("to_page").isNotNull())
        .withColumn("is_common", col("weight") * 100 >= outgoing_total * min_percent)
        .filter("is_common")
    )
    depths = walks.compute_hop_distances(
        _to_edges(common_transitions), entry_page
    ).toDF("page_id", "depth", "via_page")
    pages = counts.select(col("from_page").alias("page_id")).distinct()
    return pages.join(depths, "page_id", "left")


def goal_probability(counts: DataFrame, goal_page: int) -> DataFrame:
    """Compute the probability of reaching ``goal_page`` from each page before the session ends.

    Navigation is modeled as a Markov chain, with transition and exit probabilities derived from
    :func:`count_transitions`.
    """
    probabilities = walks.compute_hitting_probabilities(_to_edges(counts), goal_page)
    view_counts = counts.groupBy(col("from_page").alias("page_id")).agg(
        F.sum("weight").alias("view_count")
    )
    return view_counts.join(
        probabilities.toDF("page_id", "goal_probability"), "page_id"
    )


def _to_edges(counts: DataFrame) -> DataFrame:
    return counts.select("from_page", "to_page", "weight").toDF(
        "source", "target", "weight"
    )


def _collect_ordered(value_col: str, order_by: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(*order_by, value_col)))[value_col]
