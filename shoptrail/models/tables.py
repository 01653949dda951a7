"""Base class for models that store their parameters as DataFrames to scale with the data."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from shoptrail.workspace import run_concurrently


@dataclass(frozen=True)
class TableModel:
    """Model whose fields are all DataFrames, each saved to a Parquet directory of the same name."""

    def save(self, path: str) -> None:
        run_concurrently(
            lambda field: getattr(self, field.name).write.parquet(
                f"{path}/{field.name}"
            ),
            fields(self),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            *[spark.read.parquet(f"{path}/{field.name}") for field in fields(cls)]
        )
