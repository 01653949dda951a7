"""Operators on the time-ordered events of a key, such as a session or a user.

A plain window sends all rows of a key to one task. These operators partition each timeline into
hourly slices, process the slices in parallel, and combine only a few rows per slice. A task
therefore handles one hour of a key at a time, however long its timeline is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    flatten,
    get,
    lead,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from shoptrail.functions import times
from shoptrail.operators.lookups import (
    MAX_HOT_KEYS,
    MIN_HOT_KEY_ROWS,
    is_broadcastable,
    lookup_join,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.workspace import materialize

SLICE_SECONDS = times.SECONDS_PER_HOUR

# Maximum number of salt values per timeline.
_NUM_JOIN_SALTS = 1024


def with_next_events(
    events: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], depth: int = 1
) -> DataFrame:
    """Return each event with the next ``depth`` events for the same key.

    ``order_by`` lists the time column followed by the tie-breakers; only the columns after the
    first may be null. The result has ``key_cols`` and the ``order_by`` columns, their lead values
    as ``<column>_1`` and so on (null past the end), ``is_first``, and a ``weight`` of 1 to be summed.

    The events are shuffled once, by key and slice, and one window runs over them. The last rows of
    each slice get their lead values from a small table of the first events per slice.
    """
    slice_cols = [*key_cols, "slice"]
    period = coalesce(times.period_index(order_by[0], SLICE_SECONDS), lit(0))
    # Apply the not-null filter that the joins would infer, so all branches reuse the same shuffle.
    has_key = reduce(and_, [col(name).isNotNull() for name in key_cols])
    sliced = (
        events.filter(has_key)
        .select(*key_cols, *order_by, period.alias("slice"))
        .repartition(*slice_cols)
    )
    key_window = Window.partitionBy(*key_cols).orderBy("slice")
    boundaries = _first_events_per_slice(sliced, slice_cols, order_by, depth).select(
        *slice_cols,
        flatten(collect_list("head").over(key_window.rowsBetween(1, depth))).alias(
            "ahead"
        ),
        (row_number().over(key_window) == 1).alias("opens"),
    )

    slice_window = Window.partitionBy(*slice_cols).orderBy(*order_by)
    offsets = range(1, depth + 1)
    leads = {
        f"{name}_{n}": lead(name, n).over(slice_window)
        for n in offsets
        for name in order_by
    }
    with_leads = sliced.withColumns(
        leads | {"position": row_number().over(slice_window)}
    )
    num_local_leads = sum(
        col(f"{order_by[0]}_{n}").isNotNull().cast("int") for n in offsets
    )
    next_event_cols = [
        coalesce(f"{name}_{n}", get("ahead", n - 1 - num_local_leads)[name]).alias(
            f"{name}_{n}"
        )
        for n in offsets
        for name in order_by
    ]
    is_first = (col("opens") & (col("position") == 1)).alias("is_first")
    weight = lit(1).cast("long").alias("weight")
    with_boundaries = with_leads.join(boundaries.hint("merge"), slice_cols)
    return with_boundaries.select(
        *key_cols, *order_by, *next_event_cols, is_first, weight
    )


def _first_events_per_slice(
    events: DataFrame, slice_cols: Sequence[str], order_by: Sequence[str], depth: int
) -> DataFrame:
    """Collect the first ``depth`` events of each slice into the array ``head``."""
    event = struct(*order_by)
    if depth > 1:
        first_events = top_n_per_group(
            events, slice_cols, order_by, depth, "position"
        ).groupBy(*slice_cols)
        return first_events.agg(sort_array(collect_list(event)).alias("head"))
    # min() on a struct needs a sort aggregate. A hash aggregate first picks any event with the
    # earliest timestamp as an upper bound, so only the few events up to that bound are sorted.
    bounds = [min_by(name, order_by[0]).alias(f"bound_{name}") for name in order_by]
    with_bounds = events.join(
        events.groupBy(*slice_cols).agg(*bounds).hint("shuffle_hash"), slice_cols
    )
    candidates = with_bounds.filter(
        event <= struct(*[f"bound_{name}" for name in order_by])
    )
    return candidates.groupBy(*slice_cols).agg(array(F.min(event)).alias("head"))


def asof_match(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    mark: Column,
    forward: bool = False,
) -> DataFrame:
    """As-of join each event to the latest marked event for its key at or before its time.

    An event is marked where ``mark`` is not null. With ``forward``, the match is the earliest at
    or after its time. Timestamp ties are broken by the smallest mark. Returns the distinct events
    with their count as ``weight``, and ``mark`` and ``mark_time``, both null without a match.
    """
    direction = 1 if forward else -1
    sliced = (
        _deduplicate_with_weight(events)
        .withColumn("_slice", times.period_index(time_col, SLICE_SECONDS) * direction)
        .withColumn("_instant", unix_micros(time_col) * direction)
        .withColumn(
            "_best", when(mark.isNotNull(), struct("_instant", mark.alias("mark")))
        )
    )

    key_window = Window.partitionBy(*key_cols).orderBy(desc("_slice"))
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Keeping the weight here too lets both branches reuse one shuffle and scan the input only once.
    carryover_marks = (
        sliced.groupBy(*key_cols, "_slice")
        .agg(F.min("_best").alias("_best"), F.sum("weight").alias("weight"))
        .withColumn("_best", F.min("_best").over(preceding_slices))
        .filter(col("_best").isNotNull())
    )

    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy(
        desc_nulls_first("_instant")
    )
    return (
        sliced.unionByName(carryover_marks, allowMissingColumns=True)
        .withColumn("_best", F.min("_best").over(slice_window))
        .filter(col("_instant").isNotNull())
        .select(
            *events.columns,
            "weight",
            col("_best.mark").alias("mark"),
            timestamp_micros(col("_best._instant") * direction).alias("mark_time"),
        )
    )


def forward_range_join(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    seconds: int,
) -> DataFrame:
    """Return the probes that have events 0 to ``seconds`` after them, without generating pairs.

    Both sides have ``key_cols`` and ``time_col``; ``events`` also has a ``weight``. Adds
    ``event_count`` and ``first_event_time``.

    Time is bucketed into periods as long as the range. A probe's range is then the rest of its own
    period plus the start of the next, up to the same offset, so it can be computed from two running
    totals in one window partition.
    """
    period = times.period_index(time_col, seconds) - coalesce("_ahead", lit(0))
    period_shift = explode(array(lit(0), lit(1))).alias("_ahead")
    combined = (
        probes.select(*key_cols, time_col)
        .distinct()
        .unionByName(
            events.select(*key_cols, time_col, "weight", period_shift),
            allowMissingColumns=True,
        )
        .withColumns(
            {"_period": period, "_offset": pmod(unix_micros(time_col), seconds * 10**6)}
        )
    )

    period_window = Window.partitionBy(*key_cols, "_period")
    segments = (
        (col("_ahead") == 0, period_window.orderBy(desc("_offset"))),
        (col("_ahead") == 1, period_window.orderBy("_offset")),
    )
    counts = [
        F.sum(when(cond, col("weight")).otherwise(0)).over(w) for cond, w in segments
    ]
    first_times = [F.min(when(cond, col(time_col))).over(w) for cond, w in segments]
    metrics = {"event_count": sum(counts), "first_event_time": least(*first_times)}
    probe_metrics = combined.withColumns(metrics).filter(
        col("_ahead").isNull() & (col("event_count") > 0)
    )
    matched = lookup_join(
        probes,
        probe_metrics.select(*key_cols, time_col, *metrics),
        [*key_cols, time_col],
    )
    return matched.select(*probes.columns, *metrics)


def sessionize_spans(
    spans: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Group time spans into sessions, starting a new one after a gap of more than ``gap_seconds``.

    ``spans`` has ``key_cols``, ``start_time``, ``end_time`` and ``weight``. Spans that start in the
    same gap-long period always share a session, so they are pre-aggregated before any window. The
    result has one row per key and such ``period``, with ``run_no`` numbering the sessions from 1.
    """
    periods = spans.groupBy(
        *key_cols, times.period_index("start_time", gap_seconds).alias("period")
    ).agg(*span_aggregates())
    key_window = Window.partitionBy(*key_cols).orderBy("period")
    max_prior_end = F.max("end_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        times.millis_between(max_prior_end, "start_time") <= gap_seconds * 1000
    )
    with_start_flag = periods.withColumn(
        "run_no", when(is_same_session, 0).otherwise(1)
    )
    return with_start_flag.withColumn("run_no", F.sum("run_no").over(key_window))


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge spans into one covering span."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("weight").alias("weight"),
    ]


def join_to_spans(
    events: DataFrame,
    spans: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    how: str = "inner",
    count_col: str | None = None,
) -> DataFrame:
    """Join events to the single row for their key in ``spans``, salted by the hour of the event.

    That row's ``start_time`` and ``end_time`` must cover the events. It is replicated once per
    hour it spans, so short timelines cost nothing extra and a long one is spread over many tasks.
    If ``count_col`` holds the number of events, hot keys are also salted by partition ID, which
    spreads a burst within one hour. Spans within the broadcast limit are joined without salting.
    """
    if is_broadcastable(spans) or is_broadcastable(spans := materialize(spans)):
        return events.join(spans, list(key_cols), how)
    is_hot = _is_hot_key(spans, key_cols, count_col) if count_col else lit(False)
    first_slice = times.period_index("start_time", SLICE_SECONDS)
    last_slice = when(~is_hot, times.period_index("end_time", SLICE_SECONDS))
    last_slice = least(last_slice, first_slice + (_NUM_JOIN_SALTS - 1))
    salted_spans = spans.withColumn("_salt", explode(sequence(first_slice, last_slice)))
    salted_spans = salted_spans.withColumn("_salt", pmod("_salt", _NUM_JOIN_SALTS))
    partition_salt = when(is_hot, spark_partition_id()).otherwise(0)
    salt = pmod(
        times.period_index(time_col, SLICE_SECONDS) + partition_salt, _NUM_JOIN_SALTS
    )
    return (
        events.withColumn("_salt", salt)
        .join(salted_spans, [*key_cols, "_salt"], how)
        .drop("_salt")
    )


def _is_hot_key(spans: DataFrame, key_cols: Sequence[str], count_col: str) -> Column:
    key_hash = xxhash64(*key_cols)
    hot_spans = (
        spans.filter(col(count_col) >= MIN_HOT_KEY_ROWS)
        .orderBy(desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    return key_hash.isin([value for (value,) in hot_spans.select(key_hash).collect()])


def _deduplicate_with_weight(events: DataFrame) -> DataFrame:
    return events.groupBy(*events.columns).agg(count("*").alias("weight"))
