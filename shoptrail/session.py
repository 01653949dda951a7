"""SparkSession setup and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Prevent skewed keys and streaming state from exhausting executor memory. Settable on any session.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings affect only performance and disk usage, never results.
SETTINGS = {
    **SCALE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    COALESCE_CACHED_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs rebuild the same plans repeatedly: cache the generated code,
    # share it between streams, and skip capturing the Python call site of every expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_scale_defaults(spark: SparkSession) -> None:
    """Apply ``SCALE_SETTINGS`` to an existing session without overriding values already set."""
    for name, value in SCALE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
