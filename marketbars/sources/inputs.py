"""Job input configuration, with batch and streaming readers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import bars
from marketbars.schemas import INPUT_TABLE_SCHEMAS, MESSAGE_ORDER, load_message_schema
from marketbars.session import repartition_small_scan
from marketbars.sources import daily_series, messages
from marketbars.sources.files import stream_parquet
from marketbars.sources.jdbc import JdbcTable
from marketbars.sources.tables import ReadableTable
from marketbars.sources.topics import FolderTopic, Topic


@dataclass(frozen=True)
class Inputs:
    """Input configuration. `folder` holds a `<table>.parquet` file or subdirectory per table.

    `prices` and `topic` override `stock_prices` and `topic_messages`, so the same jobs can run
    against a database, the streaming ingest's output table, or a message broker.
    `files_per_batch` overrides the default micro-batch size limit for streamed tables.

    For batch jobs, `symbols` filters every table with a `symbol` column, and `dates` filters the
    price table to an end-exclusive range. Both are pushed down to the scan or the database.
    """

    folder: str | None = None
    prices: ReadableTable | None = None
    topic: Topic | None = None
    files_per_batch: int | None = None
    symbols: Sequence[str] = ()
    dates: tuple[date, date] | None = None

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        if self.folder is None:
            raise ValueError(f"This job reads {table}, but no input folder was given")
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Filter to the selected symbols. No-op if none are set or there is no `symbol` column."""
        should_filter = self.symbols and "symbol" in df.columns
        return bars.filter_symbols(df, self.symbols) if should_filter else df


# Every job accepts either type; a plain path is shorthand for `Inputs(path)`.
Source = str | Inputs


def _as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(str(source))


def get_selection_dir_name(source: Source) -> str:
    """Return a directory name for state scoped to the selected symbols and dates."""
    inputs = _as_inputs(source)
    selection = sorted(inputs.symbols), inputs.dates
    return (
        sha256(repr(selection).encode()).hexdigest()[:16] if any(selection) else "all"
    )


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    inputs = _as_inputs(source)
    return inputs.narrowed(
        spark.read.schema(INPUT_TABLE_SCHEMAS[table]).parquet(inputs.path(table))
    )


def read_documents(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table of raw documents, repartitioning small inputs for parsing."""
    return repartition_small_scan(read_table(spark, source, table))


def stream_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Stream the rows appended to an input table."""
    inputs = _as_inputs(source)
    if table == "topic_messages" and inputs.topic:
        return inputs.topic.stream(spark)
    return stream_parquet(
        spark, inputs.path(table), INPUT_TABLE_SCHEMAS[table], inputs.files_per_batch
    )


def get_price_topic(source: Source) -> Topic:
    """Return the configured price topic, defaulting to one backed by `topic_messages`."""
    inputs = _as_inputs(source)
    return inputs.topic or FolderTopic(
        inputs.path("topic_messages"), files_per_batch=inputs.files_per_batch
    )


def read_records(spark: SparkSession, source: Source) -> DataFrame:
    """Batch-read the records currently in the price topic."""
    return repartition_small_scan(get_price_topic(source).read(spark))


def read_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read, parse and validate the daily-series vendor responses."""
    return daily_series.validate(read_documents(spark, source, "daily_responses"))


def read_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw price table, including duplicates and invalid rows."""
    inputs = _as_inputs(source)
    if inputs.prices:
        prices_df = inputs.narrowed(inputs.prices.read(spark))
    else:
        prices_df = read_table(spark, inputs, "stock_prices")
    if inputs.dates:
        prices_df = bars.filter_date_range(prices_df, *inputs.dates)
    return (
        messages.as_price_rows(prices_df)
        if bars.has_columns(prices_df, MESSAGE_ORDER)
        else prices_df
    )


def stream_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Stream prices from the topic's valid messages, or from `stock_prices` if no topic is set."""
    inputs = _as_inputs(source)
    if inputs.topic:
        validated_df = messages.validate(
            inputs.topic.stream(spark), load_message_schema()
        )
        return messages.as_price_rows(messages.get_accepted_bars(validated_df))
    if inputs.prices:
        raise ValueError(
            "Prices can be streamed from a topic or the input folder, not a table"
        )
    return stream_table(spark, inputs, "stock_prices")


def read_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Read the price table as cleaned bars, keeping the latest row per symbol and date.

    A table without arrival-order columns, such as a merged table, must already be deduplicated.
    """
    inputs = _as_inputs(source)
    if isinstance(inputs.prices, JdbcTable):
        inputs = replace(inputs, prices=replace(inputs.prices, keep_repeats=True))
    prices_df = read_prices(spark, inputs)
    if bars.arrival_order_columns(prices_df):
        return bars.deduplicate_bars(prices_df)
    return bars.nullify_non_finite_prices(bars.drop_null_keys(prices_df))
