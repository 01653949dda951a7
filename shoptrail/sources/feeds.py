"""Streaming sources for the raw tables, always starting from the earliest record."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from shoptrail.sources.tables import ACTIONS, AD_MESSAGES, RawTable

# A Kafka message id packs the partition into the high bits and the offset into the low bits.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of ad log lines. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def read(self, spark: SparkSession, max_messages: int) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .options(subscribe=self.name, startingOffsets="earliest")
            .option("maxOffsetsPerTrigger", max_messages)
            .load()
        )
        return to_ad_messages(records)

    def write(self, lines: DataFrame) -> None:
        """Send each ``line`` as one message without a key."""
        writer = lines.select(col("line").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


@dataclass(frozen=True)
class FeedConfig:
    """Source, trigger and rate limit settings for a streaming job.

    By default the job processes all available data and then stops. With ``interval``, such as
    ``"5 seconds"``, it keeps running. A backlog is processed oldest files first, in batches limited
    by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``. With ``ad_topic``, ad messages
    are read from Kafka instead of files, in batches of ``messages_per_batch``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    ad_topic: KafkaTopic | None = None
    bytes_per_batch: int | None = 256 * 2**30
    messages_per_batch: int = 500_000_000

    def in_arrival_order(self) -> FeedConfig:
        """Return a copy without the byte limit, for jobs that need batches in arrival order.

        File modification time does not imply row order, so a backlog is split by file only if the
        caller guarantees the order by setting ``files_per_batch``. Instead, the job splits it by
        arrival time into chunks of ``messages_per_batch``.
        """
        return replace(self, bytes_per_batch=None)

    def actions(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._files(spark, data_dir, ACTIONS)

    def ad_messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.ad_topic:
            return self.ad_topic.read(spark, self.messages_per_batch)
        return self._files(spark, data_dir, AD_MESSAGES)

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def _files(self, spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # File streams reject a plain path to a single file; a glob matches either a file or folder.
        return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def to_ad_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ad message schema."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("line"),
    )
