"""Structured Streaming runner with exactly-once micro-batch processing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from shoptrail.files import HadoopPath
from shoptrail.functions import times
from shoptrail.session import COALESCE_CACHED_SETTING, apply_scale_defaults
from shoptrail.sinks import open_store
from shoptrail.sinks.database import Database
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.serving import Edit, ServingTable, Store
from shoptrail.sources.feeds import FeedConfig
from shoptrail.workspace import Cache, TempTables, caching, resolve_output_folder

log = logging.getLogger(__name__)

BatchHandler = Callable[["Batch"], Sequence[Edit]]

# A backlog step's commit id is its batch number times this, plus an offset for its last minute.
_STEPS_PER_BATCH = 2**36
_MINUTES_PER_DAY = times.SECONDS_PER_DAY // times.SECONDS_PER_MINUTE


@dataclass(frozen=True)
class StreamConfig:
    """State location and input settings for a streaming job.

    Restart a job with the same ``output_dir`` to resume it. If ``database`` is set, the serving
    tables are stored there instead of in Parquet directories; use a separate database per job.
    """

    output_dir: str | None = None
    feed: FeedConfig = FeedConfig()
    database: Database | None = None


# Process all available input into a new output directory, then stop.
DEFAULT_STREAM_CONFIG = StreamConfig()


class StreamJob:
    """Manages a stream's checkpoint, serving tables and append-only outputs under one directory.

    Spark replays a batch after a partial failure. Replays are idempotent because the serving tables
    are committed together with the batch number, and appended parts are named after it.
    """

    def __init__(self, spark: SparkSession, name: str, config: StreamConfig):
        apply_scale_defaults(spark)
        self._spark = spark
        self.name = name
        self.feed = config.feed
        self._database = config.database
        self._output_dir = resolve_output_folder(spark, config.output_dir)
        self._root = f"{self._output_dir}/{name}"
        self.store = open_store(spark, f"{self._root}/tables", config.database)

    def stores_beside(self, stream_names: Sequence[str]) -> list[Store]:
        """Return the stores of the batch jobs and named streams. A database holds them all."""
        if self._database:
            return [self.store]
        job_dirs = [
            self._output_dir,
            *[f"{self._output_dir}/{name}" for name in stream_names],
        ]
        return [open_store(self._spark, f"{job_dir}/tables") for job_dir in job_dirs]

    def output(self, name: str) -> AppendFolder:
        """Return an append-only output table that other streams can use as a source."""
        return AppendFolder(self._spark, f"{self._root}/{name}")

    def run(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Run the query until it terminates, committing the edits ``handler`` returns per batch."""
        checkpoint = HadoopPath(self._spark, f"{self._root}/checkpoint")
        if self.store.has_applied(self.name) and not checkpoint.exists():
            raise RuntimeError(
                f"the tables hold batches, but {checkpoint.url} is missing"
            )
        query = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**self.feed.trigger())
            .foreachBatch(
                lambda batch_df, batch_id: self._deliver(batch_df, batch_id, handler)
            )
            .start(checkpointLocation=checkpoint.url)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _deliver(
        self, batch_df: DataFrame, batch_id: int, handler: BatchHandler
    ) -> None:
        last_id = self.store.applied().get(self.name, -1)
        if batch_id == last_id:
            log.warning("%s: batch %d was already applied", self.name, batch_id)
            # In a stateful query, Spark's state store only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_id + 1:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, the tables at {last_id + 1}"
            )
        # Let small batches be cached in fewer partitions. Only affects the stream's cloned session.
        batch_df.sparkSession.conf.set(COALESCE_CACHED_SETTING, True)
        with caching() as cache:
            self.store.apply(
                self.name, handler(Batch(self, batch_id, batch_df, cache)), batch_id
            )
        log.info("%s: committed batch %d", self.name, batch_id)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Serving table reads return the state from before this batch.

    For a step within a batch, ``minute`` is its earliest arrival time in minutes since the epoch.
    """

    job: StreamJob
    number: int
    rows: DataFrame
    cache: Cache
    minute: int | None = None

    def append(self, output_name: str, df: DataFrame) -> None:
        """Write ``df`` as this batch's part of an append-only output, unless it is empty."""
        suffix = (
            ""
            if self.minute is None
            else f"-{self.minute + _STEPS_PER_BATCH // 2:011d}"
        )
        if not df.isEmpty():
            self.job.output(output_name).append(f"batch-{self.number:012d}{suffix}", df)

    def arrival_day(self) -> date:
        """Return the date of this step's earliest arrival."""
        return date(1970, 1, 1) + timedelta(days=self.minute // _MINUTES_PER_DAY)

    def in_arrival_steps(
        self, handler: BatchHandler, daily: bool = False
    ) -> Sequence[Edit]:
        """Process the batch with ``handler`` in size-bounded steps, ordered by ``arrived_at``.

        Each step is committed with its last minute, so a replayed batch resumes after that minute.
        A batch that fits in one step returns its edits for the caller to commit. If ``daily`` is
        set, each step contains rows from exactly one day.
        """
        store = self.job.store
        source = f"{self.job.name}:backlog"
        base_id = self.number * _STEPS_PER_BATCH + _STEPS_PER_BATCH // 2
        minute = coalesce(
            times.period_index("arrived_at", times.SECONDS_PER_MINUTE), lit(0)
        )
        pending_df = self.rows.filter(minute >= store.next_batch_no(source) - base_id)
        minute_counts = sorted(pending_df.groupBy(minute).count().collect())
        days = groupby(minute_counts, lambda row: daily and row[0] // _MINUTES_PER_DAY)
        limit = self.job.feed.messages_per_batch
        steps = [
            step
            for _, minutes in days
            for step in _group_minutes_into_ranges(minutes, limit)
        ]
        if not steps:
            return [] if daily else handler(replace(self, rows=pending_df))
        if len(steps) == 1:
            return handler(replace(self, rows=pending_df, minute=steps[0][0]))
        with TempTables() as temp_tables:
            # Range-partition by minute so that each step reads only its own files.
            minute_df = pending_df.withColumn("minute", minute)
            backlog_df = temp_tables.save(
                minute_df.repartitionByRange("minute", "message_id")
            )
            for start, end in steps:
                with caching() as cache:
                    step_df = backlog_df.filter(col("minute").between(start, end)).drop(
                        "minute"
                    )
                    edits = handler(
                        replace(self, rows=step_df, cache=cache, minute=start)
                    )
                    store.apply(source, edits, base_id + end)
        return []

    def stored(self, table: ServingTable) -> DataFrame:
        return self.job.store.read(table)

    def stored_for(
        self, table: ServingTable, df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Look up stored rows matching the keys in ``df``, reading only the dates in ``df``."""
        return self.job.store.look_up(table, df, key_cols or table.key, df)

    def stored_near(
        self,
        table: ServingTable,
        df: DataFrame,
        key_cols: Sequence[str],
        time_col: str,
        seconds: int,
    ) -> DataFrame:
        """Like :meth:`stored_for`, for dates within ``seconds`` (at most a day) of ``time_col``."""
        timestamps = [
            times.add_seconds(time_col, offset) for offset in (-seconds, 0, seconds)
        ]
        dates_df = df.select(explode(array(*timestamps)).alias(table.dated_by))
        return self.job.store.look_up(table, df, key_cols, dates_df)


def _group_minutes_into_ranges(
    counts: Iterable[tuple[int, int]], limit: int
) -> list[tuple[int, int]]:
    """Group consecutive minutes into ranges of up to ``limit`` rows; one minute may exceed it."""
    ranges, total = [], 0
    for minute, count in counts:
        if ranges and total + count <= limit:
            ranges[-1], total = (ranges[-1][0], minute), total + count
        else:
            ranges.append((minute, minute))
            total = count
    return ranges
