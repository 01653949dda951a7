"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Spark session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = url.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.url)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.url}/{name}")

    def absolute_url(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class OwnedPath(HadoopPath):
    """A new path with a generated unique name. Only these paths may be deleted."""

    def __init__(self, parent: HadoopPath, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.url}/{self.name}")

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: HadoopPath) -> None:
        """Publish to ``target`` with a single rename, failing if it already exists."""
        if target.exists():
            raise FileExistsError(f"{target.url} was published by another writer")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.url} to {target.url}")
        self.url, self._path = target.url, target._path

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the data written to this path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
