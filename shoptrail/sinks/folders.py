"""Append-only tables in which each part is written atomically and at most once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shoptrail.files import HadoopPath, OwnedPath
from shoptrail.workspace import empty_table

log = logging.getLogger(__name__)


class AppendFolder:
    """A folder of named parts, such as one per run or one per micro-batch.

    Each part is written to a hidden staging path and then renamed, so batch and streaming readers
    never see a partial write. Existing parts are skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = HadoopPath(spark, path)

    def append(self, part: str, df: DataFrame) -> None:
        self.publish(part, df.write.parquet)

    def publish(self, part: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a staging path and publish its output as a new part."""
        target = self._locate(part)
        if target.exists():
            log.warning("%s is already there and is kept as it is", target.url)
            return
        staging_path = OwnedPath(self._root, "_draft")
        write_fn(staging_path.url)
        staging_path.publish_as(target)
        log.info("wrote %s", target.url)

    def parts(self) -> list[str]:
        return self._root.names()

    def path(self, part: str) -> str:
        return self._locate(part).url

    def read(self, schema: str, *parts: str) -> DataFrame:
        """Read the given parts, or all parts if none are specified."""
        if not parts and not self.parts():
            return empty_table(self._spark, schema)
        reader = self._spark.read.format("parquet").schema(schema)
        paths = [self.path(part) for part in parts] or self._root.url
        return reader.load(paths, recursiveFileLookup=True)

    def read_stream(self, schema: str) -> DataFrame:
        """Stream all existing parts, and new ones as they are published."""
        reader = self._spark.readStream.format("parquet").schema(schema)
        return reader.load(self._root.url, recursiveFileLookup=True)

    def _locate(self, part: str) -> HadoopPath:
        if part.startswith(("_", ".")):
            raise ValueError(f"readers would skip a part named {part!r}")
        return self._root / quote(part, safe="")
