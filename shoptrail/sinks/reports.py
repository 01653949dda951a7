"""Report tables, to which every run appends its rows under its own task id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.session import apply_scale_defaults
from shoptrail.sinks import open_store
from shoptrail.sinks.database import Database
from shoptrail.sinks.folders import AppendFolder
from shoptrail.sinks.serving import Store
from shoptrail.tasks import new_task_id
from shoptrail.workspace import resolve_output_folder


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    return df.select(lit(task_id).alias("task_id"), "*")


class JobRun:
    """The task id and output destinations of one batch job run.

    Reports are written to ``database`` if given, and otherwise to ``<output_dir>/<table>``.
    Quarantined rows and exports always go to ``output_dir``. A task id's existing output is never
    overwritten, so retrying a failed run with the same id writes only what is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        task_id: str | None = None,
        database: Database | None = None,
    ):
        apply_scale_defaults(spark)
        self.output_dir = resolve_output_folder(spark, output_dir)
        self.task_id = task_id or new_task_id()
        self._spark = spark
        self._database = database

    def report(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a report table and return the stored rows without ``task_id``."""
        append_fn = self._append_to_database if self._database else self.export
        return append_fn(table, with_task_id(df, self.task_id)).drop("task_id")

    def filed(self, table: str) -> DataFrame:
        """Read this run's rows from a report table, without the ``task_id`` column."""
        if self._database:
            stored_df = self._database.read(table).filter(
                col("task_id") == self.task_id
            )
        else:
            folder = AppendFolder(self._spark, f"{self.output_dir}/{table}")
            stored_df = self._spark.read.parquet(folder.path(self._part))
        return stored_df.drop("task_id")

    def quarantine(self, table: str, df: DataFrame) -> DataFrame:
        """Quarantine an input table's invalid rows and return the stored rows."""
        return self.export(f"quarantine/{table}", with_task_id(df, self.task_id)).drop(
            "task_id"
        )

    def export(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` unchanged to this run's part of a folder and return the stored rows."""
        folder = AppendFolder(self._spark, f"{self.output_dir}/{table}")
        folder.append(self._part, df)
        return folder.read(df.schema.toDDL(), self._part)

    def store(self) -> Store:
        """Open the serving store shared by runs with the same output directory or database."""
        return open_store(self._spark, f"{self.output_dir}/tables", self._database)

    def save_model(self, name: str, save_fn: Callable[[str], None]) -> str:
        """Save a model under ``<output_dir>/models/<name>`` via ``save_fn`` and return its path."""
        folder = AppendFolder(self._spark, f"{self.output_dir}/models/{name}")
        folder.publish(self._part, save_fn)
        return folder.path(self._part)

    @property
    def _part(self) -> str:
        return f"task-{self.task_id}"

    def _append_to_database(self, table: str, df: DataFrame) -> DataFrame:
        database, key = self._database, ["task_id"]
        database.ensure_table(table, df, key)
        stored_df = database.read(table).filter(col("task_id") == self.task_id)
        if stored_df.isEmpty():
            with database.staged(
                df, key
            ) as staging_table, database.transaction() as execute:
                execute(database.copy_sql(staging_table, table, df.columns))
        return stored_df
