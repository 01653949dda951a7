"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.files import HadoopPath, OwnedPath

Item = TypeVar("Item")
Result = TypeVar("Result")
Cache = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

ROWS_PER_TASK = 400_000


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/shoptrail/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared directory."""
    return output_dir.rstrip("/") if output_dir else new_temp_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it.

    Downstream steps benefit from column pruning, and Spark gets accurate size statistics for
    planning broadcast joins. The table is deleted when the application exits.
    """
    return TempTables().save(df)


class TempTables:
    """Tracks intermediate tables and deletes them once they are no longer needed.

    When used as a context manager, it deletes its tables on exit.
    """

    def __init__(self) -> None:
        self._tables: list[OwnedPath] = []

    def __enter__(self) -> TempTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(len(self._tables))

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and track its table for cleanup. See :func:`materialize`."""
        spark = df.sparkSession
        table = OwnedPath(
            HadoopPath(spark, f"{get_shared_folder(spark)}/shoptrail"), "table"
        )
        df.write.parquet(table.url, compression="zstd")
        table.remove_at_exit()
        self._tables.append(table)
        return spark.read.schema(df.schema).parquet(table.url)

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize the current iteration, then delete the tables of earlier iterations."""
        saved_df = self.save(df)
        self._release(len(self._tables) - 1)
        return saved_df

    def _release(self, count: int) -> None:
        for table in self._tables[:count]:
            table.remove()
        del self._tables[:count]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(
    spark: SparkSession, rows: int, per_task: int | None = None
) -> int:
    """Return the task count at ``per_task`` (or ``ROWS_PER_TASK``) rows each, at least one per core."""
    num_tasks = math.ceil(rows / (per_task or ROWS_PER_TASK))
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage; a lightweight way to end an iteration."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def measure(df: DataFrame, agg_expr: Column) -> Any:
    """Evaluate an aggregate over all of ``df`` and return its value."""
    return df.agg(agg_expr).first()[0]


@contextmanager
def caching() -> Iterator[Cache]:
    """Yield a function that persists a DataFrame until the context exits. Lineage is preserved."""
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently so that small stages don't leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    row = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)
