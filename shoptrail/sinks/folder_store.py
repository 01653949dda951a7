"""A serving store backed by Parquet folders."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptrail.files import HadoopPath, OwnedPath
from shoptrail.operators.merges import semi_join
from shoptrail.sinks.serving import Edit, EditKind, ServingTable, Store
from shoptrail.workspace import empty_table, run_concurrently

# Compact once a partition has this many segments of equal batch count, excluding its first segment.
MAX_WRITES_PER_DAY = 16

# Superseded files remain readable for this many further commits.
COMMITS_RETAINED = 20

_DAY_COLUMN = "stored_day"

# Each stored row carries its commit number. A row with is_gone set is a tombstone: it holds only a
# key and deletes that key's rows from earlier commits.
_CHANGELOG_SCHEMA = "commit_no bigint, is_gone boolean"


class DeltaSegment(NamedTuple):
    """Metadata for one write to a date partition: its batch count and change types."""

    write: str
    batches: int
    adds: bool
    drops: bool


PartitionLayout = dict[str, list[DeltaSegment]]


class FolderStore(Store):
    """Merge-on-read store: each batch writes a delta to a new folder, then commits a JSON manifest.

    The manifest lists every table's current folders and the batches applied so far, so a crash
    before it is published has no effect. Reads sum each key's increments and skip deleted rows.
    Files are immutable. A long-running writer deletes its own files once they expire, but never
    those of earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._commits = self._root / "commits"
        self._state = {"applied": {}, "tables": {}}
        self._commit_no = 0
        self._own_writes: dict[str, OwnedPath] = {}
        self._own_commits: deque[tuple[OwnedPath, set[str]]] = deque()

    def read(
        self, table: ServingTable, days: Collection[str] | None = None
    ) -> DataFrame:
        layout = self._layout(table, days)
        return _resolve_current_rows(table, self._changes(table, layout), layout)

    def read_days_of(self, table: ServingTable, rows: DataFrame) -> DataFrame:
        return self.read(table, self._stored_days_of(table, rows))

    def look_up(
        self,
        table: ServingTable,
        rows: DataFrame,
        key: Sequence[str],
        dates_df: DataFrame,
    ) -> DataFrame:
        """Look up rows, filtering by key before merging so only matching changes are shuffled."""
        if not set(key) <= set(table.key):
            return super().look_up(table, rows, key, dates_df)
        layout = self._layout(table, self._stored_days_of(table, dates_df))
        return _resolve_current_rows(
            table, semi_join(self._changes(table, layout), rows, key), layout
        )

    def days(self, table: ServingTable) -> set[str]:
        return set(self._layout(table))

    def applied(self) -> dict[str, int]:
        return dict(self._current()["applied"])

    def _commit(self, source: str, batch_no: int, edits: Sequence[Edit]) -> None:
        previous_state = self._current()
        commit_no = self._commit_no + 1
        layouts = run_concurrently(lambda edit: self._write(edit, commit_no), edits)
        tables = previous_state["tables"] | {
            edit.table.name: layout for edit, layout in zip(edits, layouts)
        }
        state = {
            "applied": previous_state["applied"] | {source: batch_no},
            "tables": tables,
        }
        manifest_file = OwnedPath(self._commits, "_draft")
        manifest_file.write_text(json.dumps(state))
        manifest_file.publish_as(self._commit_file(commit_no))
        self._state, self._commit_no = state, commit_no
        self._remove_outdated(manifest_file, tables.values())

    def _write(self, edit: Edit, commit_no: int) -> PartitionLayout:
        """Write the edit's delta and return the table layout to commit."""
        table = edit.table
        layout = {} if edit.kind is EditKind.REPLACE_ALL else self._layout(table)
        folder = OwnedPath(self._root / table.name, "write")
        self._own_writes[folder.name] = folder
        kind = edit.kind if layout else EditKind.APPEND
        new_segment = DeltaSegment(
            folder.name, 1, kind is EditKind.ADD, kind is EditKind.SWAP
        )

        df = edit.rows.to(table.struct).withColumn("is_gone", lit(False))
        if new_segment.drops:
            tombstones = self._leaving_keys(edit).withColumn("is_gone", lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        df = df.withColumn("commit_no", lit(commit_no).cast("bigint"))
        if to_compact := {
            day: selected
            for day, segments in layout.items()
            if (selected := _select_segments_to_compact(segments))
        }:
            combined_df = df.unionByName(self._changes(table, to_compact))
            df = _merge_changes(
                table, combined_df, [new_segment, *_list_segments(to_compact)]
            )
        rebalanced_df = df.withColumn(_DAY_COLUMN, table.day()).hint(
            "rebalance", _DAY_COLUMN
        )
        rebalanced_df.write.partitionBy(_DAY_COLUMN).parquet(folder.url)

        for day in (name.removeprefix(f"{_DAY_COLUMN}=") for name in folder.names()):
            retained = [
                segment
                for segment in layout.get(day, [])
                if segment not in to_compact.get(day, [])
            ]
            _, batches, adds, drops = zip(new_segment, *to_compact.get(day, []))
            layout[day] = [
                *retained,
                DeltaSegment(folder.name, sum(batches), any(adds), any(drops)),
            ]
        return layout

    def _leaving_keys(self, edit: Edit) -> DataFrame:
        table, rows_to_delete = edit.table, edit.leaving
        if edit.match != table.key:
            rows_to_delete = self.look_up(
                table, rows_to_delete, edit.match, rows_to_delete
            )
        return rows_to_delete.select(
            [c for c in table.columns if c in (*table.key, table.dated_by)]
        )

    def _changes(self, table: ServingTable, layout: PartitionLayout) -> DataFrame:
        schema = f"{table.schema}, {_CHANGELOG_SCHEMA}"
        root = f"{self._root.url}/{table.name}"
        paths = [
            f"{root}/{segment.write}/{_DAY_COLUMN}={day}"
            for day in layout
            for segment in layout[day]
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _remove_outdated(
        self, manifest_file: OwnedPath, layouts: Collection[PartitionLayout]
    ) -> None:
        active_writes = {
            write for layout in layouts for write, *_ in _list_segments(layout)
        }
        self._own_commits.append((manifest_file, active_writes))
        if len(self._own_commits) > COMMITS_RETAINED + 1:
            oldest_manifest, _ = self._own_commits.popleft()
            oldest_manifest.remove()
        for name in set(self._own_writes).difference(
            *[writes for _, writes in self._own_commits]
        ):
            self._own_writes.pop(name).remove()

    def _stored_days_of(self, table: ServingTable, rows: DataFrame) -> set[str]:
        stored_days = self.days(table)
        return stored_days & table.days_of(rows) if stored_days else stored_days

    def _layout(
        self, table: ServingTable, days: Collection[str] | None = None
    ) -> PartitionLayout:
        partitions = self._current()["tables"].get(table.name, {})
        selected_days = [day for day in partitions if days is None or day in days]
        return {
            day: [DeltaSegment(*segment) for segment in partitions[day]]
            for day in selected_days
        }

    def _current(self) -> dict:
        """Return the latest manifest, reloading it only if the cached copy is stale."""
        current_file, next_file = (
            self._commit_file(self._commit_no + offset) for offset in (0, 1)
        )
        if (next_file.exists() or not current_file.exists()) and (
            names := self._commits.names()
        ):
            self._state = json.loads((self._commits / names[-1]).read_text())
            self._commit_no = int(names[-1].removesuffix(".json"))
        return self._state

    def _commit_file(self, commit_no: int) -> HadoopPath:
        return self._commits / f"{commit_no:012d}.json"


def _list_segments(layout: PartitionLayout) -> list[DeltaSegment]:
    return [segment for segments in layout.values() for segment in segments]


def _select_segments_to_compact(segments: list[DeltaSegment]) -> list[DeltaSegment]:
    """Select a size tier to compact, so a change is rewritten once per 16x growth in batches."""
    same_tier = [
        segment for segment in segments[1:] if segment.batches == segments[-1].batches
    ]
    return same_tier if len(same_tier) >= MAX_WRITES_PER_DAY else []


def _resolve_current_rows(
    table: ServingTable, changes: DataFrame, layout: PartitionLayout
) -> DataFrame:
    return (
        _merge_changes(table, changes, _list_segments(layout))
        .filter("NOT is_gone")
        .select(table.columns)
    )


def _merge_changes(
    table: ServingTable, changes: DataFrame, segments: Collection[DeltaSegment]
) -> DataFrame:
    """Reduce the changelog to each key's latest tombstone and the sum of its subsequent rows."""
    if any(segment.drops for segment in segments):
        # A row can move between date partitions, so a tombstone applies only to its own partition.
        key_window = Window.partitionBy(*table.key, table.day())
        last_delete_commit = F.max(
            when(col("is_gone"), col("commit_no")).otherwise(0)
        ).over(key_window)
        changes = (
            changes.withColumn("since", last_delete_commit)
            .filter("commit_no >= since")
            .drop("since")
        )
    if any(segment.adds for segment in segments):
        totals = [
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        ]
        latest_commit = F.max("commit_no").alias("commit_no")
        changes = changes.groupBy(*table.key, "is_gone").agg(latest_commit, *totals)
    return changes
