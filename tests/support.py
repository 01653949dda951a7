"""Helpers for building small test datasets and comparing Spark results with DuckDB's."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail import catalog
from shoptrail.sources import tables

RAW_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.RawTable)
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching :func:`collect_sorted_rows`."""
    return datetime.fromisoformat(text)


def to_epoch_millis(time: datetime) -> int:
    return (time - at("1970-01-01")) // timedelta(milliseconds=1)


def action(
    session: str | None, time: str | None, page: int = 1, **columns: object
) -> dict:
    """Build a raw action record. ``action_date`` defaults to the date of ``time``."""
    defaults = {
        "action_date": (time or "2020-12-01")[:10],
        "user_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
    }
    return {
        **defaults,
        "session_id": session,
        "action_time": time,
        "page_id": page,
        **columns,
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame, treating timestamps as UTC regardless of system or session time zone."""
    table = make_arrow_table(schema, rows)
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return spark.createDataFrame(table.cast(pa.schema(utc_fields)), schema)


class DatasetBuilder:
    """Build a data directory by appending Parquet files to initially empty tables."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._files = Counter()
        for table in RAW_TABLES:
            (data_dir / f"{table.name}.parquet").mkdir(parents=True)
            self.add(table, [])
        # Reset the counters so each table's next write overwrites its empty placeholder file.
        self._files.clear()

    def add(
        self, table: tables.RawTable, rows: Iterable[Mapping | Sequence]
    ) -> DatasetBuilder:
        self._files[table] += 1
        temp_path = Path(self.path, "draft")
        part_number = self._files[table]
        pq.write_table(make_arrow_table(table.schema, rows), temp_path)
        # The streaming file source processes files in order of modification time.
        os.utime(temp_path, (part_number, part_number))
        temp_path.replace(
            f"{self.path}/{table.name}.parquet/part-{part_number:04d}.parquet"
        )
        return self


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may use the jobs' shared input views."""
    return collect_sorted_rows(query_duckdb(data_dir, catalog.inline_input_views(sql)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    table = _to_normalized_arrow(result)
    rows = zip(*[column.to_pylist() for column in table.columns])
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == "double"
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, allowing a small relative tolerance for doubles."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(job: catalog.Job, result: DataFrame, data_dir: str) -> None:
    assert_results_equal(
        result, query_duckdb(data_dir, catalog.load_reference_sql(job))
    )


def capture_physical_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return the physical plans of the queries it executes."""

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(index)
            for index in range(max(executions.size() - 60, 0), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return "".join(
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))
