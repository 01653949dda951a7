"""Output sinks. Every write is atomic and idempotent."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoptrail.sinks.database import Database, DatabaseStore
from shoptrail.sinks.folder_store import FolderStore
from shoptrail.sinks.serving import Store


def open_store(
    spark: SparkSession, path: str, database: Database | None = None
) -> Store:
    """Return a serving store backed by ``database`` if given, or by folders under ``path``."""
    return DatabaseStore(database) if database else FolderStore(spark, path)
