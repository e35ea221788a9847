"""Batch jobs on the price topic: decoding, auditing, archiving and republishing."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from marketbars.operators.bars import lower_case_columns
from marketbars.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUES,
    MESSAGE_ID,
    NARROW_MESSAGE_SCHEMA,
    load_message_schema,
)
from marketbars.session import cached, resolve_output_dir
from marketbars.sources import legacy_messages, messages
from marketbars.sources.inputs import Source, read_bars, read_records
from marketbars.sources.tables import FolderTable
from marketbars.sources.topics import FolderTopic, Topic


def decode_narrow(spark: SparkSession, source: Source) -> DataFrame:
    """Decode messages with the six-field schema. Malformed messages produce nulls."""
    return messages.decode(read_records(spark, source), NARROW_MESSAGE_SCHEMA)


def decode_full(
    spark: SparkSession, source: Source, schema_file: str | None = None
) -> DataFrame:
    """Decode messages with the eight-field schema, keeping the wire-format field names."""
    return messages.decode(
        read_records(spark, source), load_message_schema(schema_file)
    )


def rename_to_stored(spark: SparkSession, source: Source) -> DataFrame:
    """Decode messages and rename their fields to the price table's column names."""
    return messages.to_stored_names(decode_full(spark, source))


def normalize_column_case(spark: SparkSession, source: Source) -> DataFrame:
    """Decode six-field messages and lowercase the column names for downstream analysis."""
    return lower_case_columns(decode_narrow(spark, source))


def message_rejects(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Return the rejection reason and size of each message that fails full-ingest validation.

    Quarantines these messages, including their raw payloads, in `rejected_messages`.
    """
    validated = messages.validate(
        read_records(spark, source), load_message_schema(schema_file)
    )
    quarantine = FolderTable(f"{resolve_output_dir(spark, out_dir)}/rejected_messages")
    rejected = quarantine.replace(messages.get_rejected_messages(validated))
    return rejected.select(*MESSAGE_ID, "reason", "size_bytes")


def decode_legacy_messages(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Recover bars that the legacy producer serialized as Python dict literals instead of JSON.

    Writes them to `recovered_bars`. Legacy messages without a valid date or symbol go to
    `rejected_messages`.
    """
    folder = resolve_output_dir(spark, out_dir)
    with cached(
        legacy_messages.parse_legacy_records(read_records(spark, source))
    ) as parsed:
        FolderTable(f"{folder}/rejected_messages").replace(
            messages.get_rejected_messages(parsed)
        )
        recovered = FolderTable(f"{folder}/recovered_bars").replace(
            messages.get_accepted_bars(parsed)
        )
    return recovered.select(*MESSAGE_ID, *BAR_COLUMNS)


def wire_key_census(
    spark: SparkSession, source: Source, schema_file: str | None = None
) -> DataFrame:
    """Profile the JSON keys in message payloads to detect schema drift."""
    return messages.profile_json_keys(
        read_records(spark, source), load_message_schema(schema_file)
    )


def schema_file_scan(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Archive the topic as JSON Lines files and read them back using a schema file.

    Each run writes a new subfolder of `archive`. There is no schema inference or validation.
    """
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archive/{uuid4().hex}"
    messages.to_archive_lines(read_records(spark, source)).write.text(archive_dir)
    decoded = messages.decode(
        spark.read.text(archive_dir), load_message_schema(schema_file), keep=()
    )
    return messages.to_stored_names(decoded)


def topic_publish(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish all stored bars and count the published messages by topic and key.

    Writes to the `topic` folder if no topic is given.
    """
    return (
        _publish_bars(spark, source, out_dir, topic)
        .groupBy("topic", col("msg_key").cast("string"))
        .agg(count("*").alias("messages"))
    )


def encode_messages(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Republish all stored bars as JSON and return each message with its decoded fields."""
    published = messages.decode_published_records(
        _publish_bars(spark, source, out_dir, topic)
    )
    return published.select(*BAR_KEY, "msg_key", "value", *BAR_VALUES)


def _publish_bars(
    spark: SparkSession, source: Source, out_dir: str | None, topic: Topic | None
) -> DataFrame:
    topic = topic or FolderTopic(f"{resolve_output_dir(spark, out_dir)}/topic")
    return messages.publish(read_bars(spark, source), topic)
