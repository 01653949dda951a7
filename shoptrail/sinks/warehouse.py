"""Typed warehouse tables that are replaced together and registered in the catalog."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.files import HadoopPath, OwnedPath
from shoptrail.sinks.folders import AppendFolder
from shoptrail.workspace import run_concurrently

_MANIFEST_FILE = "_tables.json"


class Warehouse:
    """Writes each load to a versioned folder, then points the catalog views at the latest one.

    A failed load therefore leaves the tables unchanged. Earlier loads are retained because running
    queries may still be reading them; :meth:`expired` lists those eligible for deletion.
    """

    def __init__(self, spark: SparkSession, path: str, database: str = "shop"):
        self._spark = spark
        self._path = path
        self._loads = AppendFolder(spark, path)
        self._database = database

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, str]
    ) -> None:
        """Write a new version of ``tables``. ``partition_by`` maps names to partition columns."""

        def write_load(folder: str) -> None:
            def write_table(name: str) -> None:
                df = tables[name]
                partition_column = partition_by.get(name)
                rebalanced_df = (
                    df.hint("rebalance", partition_column) if partition_column else df
                )
                rebalanced_df.write.parquet(
                    f"{folder}/{name}", partitionBy=partition_column
                )

            run_concurrently(write_table, tables)
            manifest = {
                name: [df.schema.toNullable().toDDL(), partition_by.get(name)]
                for name, df in tables.items()
            }
            load_path = HadoopPath(self._spark, folder)
            manifest_file = OwnedPath(load_path, "_draft")
            manifest_file.write_text(json.dumps(manifest))
            manifest_file.publish_as(load_path / _MANIFEST_FILE)

        latest_version = max(
            (int(part.removeprefix("load-")) for part in self._loads.parts()), default=0
        )
        self._loads.publish(f"load-{latest_version + 1:06d}", write_load)
        self.register()

    def register(self) -> None:
        """Register the latest load in this session's catalog."""
        folder, manifest = self._newest_load()
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {self._location(self._path)}"
        )
        self._spark.sql(create_sql, args=[self._database])
        for name, (schema, partition_column) in manifest.items():
            self._point(
                f"{self._database}.{name}", f"{folder}/{name}", schema, partition_column
            )

    def table(self, name: str) -> DataFrame:
        """Read a table's latest snapshot, bypassing the catalog. Later loads do not affect it."""
        folder, manifest = self._newest_load()
        schema, _ = manifest[name]
        return self._spark.read.schema(schema).parquet(f"{folder}/{name}")

    def expired(self, keep: int = 2) -> list[str]:
        """Return the folders of all but the latest ``keep`` loads, for the caller to clean up."""
        if keep < 1:
            raise ValueError("the newest load must be kept")
        return [self._loads.path(part) for part in self._loads.parts()[:-keep]]

    def _newest_load(self) -> tuple[str, dict[str, list]]:
        """Return the latest load's folder and its manifest of schemas and partition columns."""
        if not (loads := self._loads.parts()):
            raise FileNotFoundError(f"nothing has been loaded into {self._path}")
        folder = self._loads.path(loads[-1])
        return folder, json.loads(
            HadoopPath(self._spark, f"{folder}/{_MANIFEST_FILE}").read_text()
        )

    def _point(
        self, name: str, path: str, schema: str, partition_column: str | None
    ) -> None:
        """Point view ``name`` at the load's table. Using a view allows a zero-downtime switch."""
        spark, catalog = self._spark, self._spark.catalog
        exists = catalog.tableExists(name)
        if exists and catalog.getTable(name).tableType != "VIEW":
            raise ValueError(f"{name} is not a view; dropping it could delete data")
        location = self._location(path)
        table = f"{name}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({schema})"
        spark.sql(
            f"{create_sql} USING parquet {partition_clause} {location}", args=[table]
        )
        if partition_column:
            catalog.recoverPartitions(table)
        spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS SELECT * FROM {table}"
        )

    def _location(self, path: str) -> str:
        url = HadoopPath(self._spark, path).absolute_url()
        return "LOCATION '" + url.replace("\\", "\\\\").replace("'", "\\'") + "'"
