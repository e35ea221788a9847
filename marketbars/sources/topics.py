"""Message topics backed by a Kafka broker or by a Parquet folder that emulates one.

Both return *records* with the schema of the `topic_messages` table, and both publish *messages*
with the columns `key`, `value` and `headers`.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from marketbars.functions.columns import index_of
from marketbars.schemas import INPUT_TABLE_SCHEMAS
from marketbars.sources.files import Folder, stream_parquet

PRICE_TOPIC = "stock_data"
_RECORD_SCHEMA = INPUT_TABLE_SCHEMAS["topic_messages"]
_BATCH_RECORDS = 10_000_000
_CLOCK_SKEW_SECONDS = 300


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish the messages and return their records without reading older ones."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Spark's Kafka connector must be on the classpath.

    `options` are passed through to the connector, e.g. `kafka.sasl.jaas.config` for credentials or
    `maxOffsetsPerTrigger` for the micro-batch size.
    """

    servers: str
    name: str = PRICE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", _BATCH_RECORDS
        )
        return from_kafka_rows(reader.options(**self.read_options()).load())

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish the messages with `acks=all` and return their records.

        Other producers may write concurrently, so a unique header identifies this call's records.
        """
        publish_id = uuid4().hex
        recent_topic = self.since(time.time() - _CLOCK_SKEW_SECONDS)
        headers = concat("headers", make_headers({"publication": lit(publish_id)}))
        writer = messages.select("key", "value", headers.alias("headers")).write.format(
            "kafka"
        )
        writer.options(**self.write_options()).mode("append").save()
        return recent_topic.read(messages.sparkSession).filter(
            header("publication") == publish_id
        )

    def since(self, epoch_seconds: float) -> "KafkaTopic":
        """Return a copy that reads from the given timestamp, overriding any starting offsets."""
        start_options = {
            "startingTimestamp": str(int(1000 * epoch_seconds)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options})

    def read_options(self) -> dict[str, str]:
        """Return the connector's consumer options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector's producer options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder of broker records."""

    path: str
    name: str = PRICE_TOPIC
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        reader = spark.read.schema(_RECORD_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(self.path).filter(col("topic") == self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the oldest file."""
        records = stream_parquet(spark, self.path, _RECORD_SCHEMA, self.files_per_batch)
        return records.filter(col("topic") == self.name)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Write the messages to a subfolder named after their first offset and return its records.

        Each task writes to its own topic partition, starting after all existing offsets.
        """
        first_offset = self._next_offset(messages.sparkSession)
        # The lower 33 bits hold the row index within the task; the upper bits hold the partition ID.
        row_index = monotonically_increasing_id() % 2**33
        records = messages.select(
            (row_index + first_offset).alias("msg_offset"),
            spark_partition_id().cast("bigint").alias("msg_partition"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("msg_time"),
            col("key").alias("msg_key"),
            "value",
            "headers",
        )
        segment = self._publication(first_offset)
        records.write.mode("append").parquet(segment.path)
        return segment.read(messages.sparkSession)

    def _publication(self, first_offset: int) -> "FolderTopic":
        return FolderTopic(f"{self.path}/{self.name}@{first_offset}", self.name)

    def _next_offset(self, spark: SparkSession) -> int:
        """Return the maximum offset plus one, reading only the latest subfolder if one exists."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            return 0
        first_offsets = [
            int(name.rpartition("@")[2]) for name in folder.names(f"{self.name}@*")
        ]
        latest_segment = (
            self._publication(max(first_offsets)) if first_offsets else self
        )
        next_offset = latest_segment.read(spark).agg(F.max("msg_offset") + 1).first()[0]
        return next_offset or max(first_offsets, default=0)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `topic_messages` schema."""
    return df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        "value",
        "headers",
    )


def make_headers(values: Mapping[str, Column]) -> Column:
    """Build message headers with the values encoded as text."""
    entries = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in values.items()
    )
    return array(*entries).cast("array<struct<key: string, value: binary>>")


def header(name: str) -> Column:
    """Return the named header's value as a string, or null if it is missing."""
    return get("headers", index_of(col("headers.key"), name))["value"].cast("string")
