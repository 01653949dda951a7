"""Incrementally updated serving tables and the edits that a batch can apply to them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from shoptrail.functions import times
from shoptrail.operators.merges import semi_join

UNDATED_PARTITION = "undated"


class EditKind(Enum):
    APPEND = auto()
    ADD = auto()
    SWAP = auto()
    REPLACE_ALL = auto()


@dataclass(frozen=True, eq=False)
class Edit:
    """A change to one table. ``SWAP`` first deletes rows that join to ``leaving`` on ``match``."""

    table: ServingTable
    kind: EditKind
    rows: DataFrame
    leaving: DataFrame | None = None
    match: tuple[str, ...] = ()


@dataclass(frozen=True)
class ServingTable:
    """A keyed table, partitioned by the date of ``dated_by`` so batches can prune partitions."""

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    def day(self) -> Column:
        """Return each row's partition date as yyyy-MM-dd, or ``UNDATED_PARTITION``."""
        if self.dated_by is None:
            return lit(UNDATED_PARTITION)
        date_column = col(self.dated_by)
        dtype = self.struct[self.dated_by].dataType.typeName()
        if dtype != "date":
            date_column = (
                times.utc_date(date_column)
                if dtype == "timestamp"
                else times.parse_date(date_column)
            )
        return coalesce(date_column.cast("string"), lit(UNDATED_PARTITION))

    def days_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition dates of ``rows``. One value per day keeps this small."""
        return {day for (day,) in rows.select(self.day()).distinct().collect()}

    def append(self, rows: DataFrame) -> Edit:
        """Insert rows whose keys are known to be new."""
        return Edit(self, EditKind.APPEND, rows.select(self.columns))

    def add(self, rows: DataFrame) -> Edit:
        """Insert new keys and increment existing counts. Keys must be unique in ``rows``."""
        return Edit(self, EditKind.ADD, rows.select(self.columns))

    def overwrite(self, rows: DataFrame) -> Edit:
        """Upsert ``rows`` by key within their date partitions, leaving other keys unchanged."""
        return self.swap(rows, rows)

    def replace_groups(self, rows: DataFrame, group_key: Sequence[str]) -> Edit:
        """Fully overwrite each group that appears in ``rows``."""
        return Edit(
            self, EditKind.SWAP, rows.select(self.columns), rows, tuple(group_key)
        )

    def swap(self, rows_to_delete: DataFrame, rows: DataFrame) -> Edit:
        """Delete ``rows_to_delete`` and insert ``rows``, which may belong to other partitions."""
        return Edit(
            self, EditKind.SWAP, rows.select(self.columns), rows_to_delete, self.key
        )

    def replace_all(self, rows: DataFrame) -> Edit:
        return Edit(self, EditKind.REPLACE_ALL, rows.select(self.columns))


class Store(ABC):
    """A single-writer store of serving tables that tracks which batches have been applied."""

    @abstractmethod
    def read(
        self, table: ServingTable, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table's committed rows, optionally limited to the given date partitions."""

    @abstractmethod
    def days(self, table: ServingTable) -> set[str]:
        """Return the partition dates for which the table has rows."""

    @abstractmethod
    def applied(self) -> dict[str, int]:
        """Return the last applied batch number for each source."""

    @abstractmethod
    def _commit(self, source: str, batch_no: int, edits: Sequence[Edit]) -> None:
        """Atomically apply all edits and record the batch."""

    def read_days_of(self, table: ServingTable, rows: DataFrame) -> DataFrame:
        """Read the table's partitions for the dates present in ``rows``."""
        return self.read(table, table.days_of(rows))

    def look_up(
        self,
        table: ServingTable,
        rows: DataFrame,
        key: Sequence[str],
        dates_df: DataFrame,
    ) -> DataFrame:
        """Return stored rows matching ``rows`` on ``key``, limited to the dates in ``dates_df``."""
        return semi_join(self.read_days_of(table, dates_df), rows, key)

    def opened_with(self, table: ServingTable, rows: DataFrame) -> Store:
        """Seed the table with ``rows`` unless it has already been seeded, and return this store."""
        self.apply(f"{table.name}:opening_state", [table.append(rows)])
        return self

    def compact(self, table: ServingTable) -> None:
        """Rewrite the table as its current snapshot to speed up reads. Run this between jobs."""
        source = f"{table.name}:compaction"
        self.apply(
            source, [table.replace_all(self.read(table))], self.next_batch_no(source)
        )

    def next_batch_no(self, source: str) -> int:
        return self.applied().get(source, -1) + 1

    def has_applied(self, source: str, batch_no: int = 0) -> bool:
        return batch_no < self.next_batch_no(source)

    def apply(self, source: str, edits: Sequence[Edit], batch_no: int = 0) -> bool:
        """Commit a batch's edits atomically. Return True if committed, False if already applied.

        Streams use increasing batch numbers under one ``source``; one-off loads use a unique source.
        """
        if len({edit.table.name for edit in edits}) < len(edits):
            raise ValueError("a batch may edit each table only once")
        if self.has_applied(source, batch_no):
            return False
        self._commit(source, batch_no, edits)
        return True
