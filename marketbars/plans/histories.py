"""Jobs that load and publish the history vendor's downloads, plus the end-to-end pipeline."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from marketbars.operators import bars, calendar, downloads, repairs, trends
from marketbars.schemas import (
    BAR_COLUMNS,
    BAR_VALUES,
    MESSAGE_ORDER,
    load_message_schema,
)
from marketbars.session import resolve_output_dir
from marketbars.sources import frames, history_files, messages
from marketbars.sources.history_files import LINE_ORDER
from marketbars.sources.inputs import (
    Source,
    read_bars,
    read_documents,
    read_prices,
    read_table,
)
from marketbars.sources.tables import FolderTable, KeyedTable, Table
from marketbars.sources.topics import FolderTopic, Topic, header
from marketbars.streaming.ingest import validating_writer
from marketbars.streaming.runner import run_stream, resolve_stream_folder


def tag_symbol(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each line of the valid history files into a bar tagged with its file's ticker."""
    lines_df = history_files.parse_lines(read_documents(spark, source, "history_files"))
    return lines_df.select("file_id", "line_no", *BAR_COLUMNS)


def filter_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Filter downloaded bars to the requested date range (end date exclusive)."""
    in_range_df = history_files.get_requested_bars(
        read_documents(spark, source, "history_files")
    )
    return in_range_df.select("file_id", "line_no", *BAR_COLUMNS)


def history_scan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load history files with differing headers into one deduplicated bar table.

    The latest file takes precedence. Writes `bars`, invalid files to `rejected_files`, and lines
    without a valid date to `rejected_lines`.
    """
    folder = resolve_output_dir(spark, out_dir)
    files_df = read_documents(spark, source, "history_files")
    FolderTable(f"{folder}/rejected_files").replace(
        history_files.get_rejected_files(files_df)
    )
    lines_df = history_files.parse_lines(files_df)
    rejected_df = lines_df.filter(col("date").isNull()).select(
        "file_id", "symbol", "line_no", "line"
    )
    FolderTable(f"{folder}/rejected_lines").replace(rejected_df)
    deduplicated_df = bars.deduplicate_bars(lines_df, LINE_ORDER).select(
        *BAR_COLUMNS, "file_id"
    )
    return FolderTable(f"{folder}/bars").replace(
        bars.cluster_by_symbol(deduplicated_df)
    )


def history_publish(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish one message per downloaded bar in its requested range, keyed by symbol.

    Messages go to `topic`, which defaults to the `topic` folder. Files that produce no messages
    are reported in `files_without_bars`. Returns the published messages with their decoded fields.
    """
    folder = resolve_output_dir(spark, out_dir)
    files_df = read_documents(spark, source, "history_files")
    FolderTable(f"{folder}/files_without_bars").replace(
        history_files.find_files_without_bars(files_df)
    )
    published_df = _publish_requested_bars(
        files_df, topic or FolderTopic(f"{folder}/topic")
    )
    return messages.decode_published_records(published_df).select(
        _origin_header("file_id"),
        _origin_header("line_no"),
        "msg_key",
        "value",
        "date",
        *BAR_VALUES,
    )


def history_to_trends(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    topic: Topic | None = None,
    table: Table | None = None,
) -> DataFrame:
    """Publish the downloads, stream them into the price table, and detect trends.

    Bars are deduplicated using the source download and line recorded in the message headers, so
    out-of-order or duplicate delivery does not change the result. Published files are tracked
    in `published_files` and skipped on restart.
    """
    folder = resolve_stream_folder(spark, out_dir, "history_to_trends")
    topic = topic or FolderTopic(f"{folder}/topic")
    table = table or FolderTable(f"{folder}/prices")
    _publish_new_files(read_documents(spark, source, "history_files"), folder, topic)
    quarantine = FolderTable(f"{folder}/rejected_messages")
    origin_columns = [_origin_header(name) for name in LINE_ORDER]
    # Accept any symbol that a file was downloaded for, regardless of its format.
    validate = partial(messages.validate, allow_empty_symbol=True)
    write_batch = validating_writer(
        table.append, quarantine, load_message_schema(), origin_columns, validate
    )
    run_stream(topic.stream(spark), write_batch, folder)
    return trends.get_recent_trends(
        bars.deduplicate_bars(table.read(spark), (*LINE_ORDER, *MESSAGE_ORDER))
    )


def flatten_ticker_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten downloaded frames with (field, ticker) columns into one bar per ticker and row."""
    return frames.flatten(read_documents(spark, source, "ticker_frames"))


def download_price_line(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build a price series per download and ticker, using adjusted closes where available.

    A series never mixes adjusted and unadjusted closes. Series that fall back to unadjusted
    closes are listed in `plain_lines`.
    """
    frames_df = read_table(spark, source, "ticker_frames")
    price_basis_df = downloads.select_price_basis(frames_df)
    unadjusted_df = price_basis_df.filter(col("basis") == "close").drop("basis")
    FolderTable(f"{resolve_output_dir(spark, out_dir)}/plain_lines").replace(
        unadjusted_df
    )
    return downloads.build_price_series(frames_df, price_basis_df)


def frame_publish(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish one JSON message per ticker and row of the downloaded frames, keyed by symbol.

    Messages go to `topic`, which defaults to the `topic` folder. Downloads that produce no
    messages are reported in `downloads_without_bars`. Returns the published messages with their
    decoded fields.
    """
    folder = resolve_output_dir(spark, out_dir)
    frames_df = read_documents(spark, source, "ticker_frames")
    FolderTable(f"{folder}/downloads_without_bars").replace(
        frames.find_downloads_without_tickers(frames_df)
    )
    headers = {name: col(name) for name in ("download_id", "row_no")}
    topic = topic or FolderTopic(f"{folder}/topic")
    published_df = messages.decode_published_records(
        messages.publish(frames.flatten(frames_df), topic, headers)
    )
    message_columns = "symbol", "msg_key", "value", "date", *BAR_VALUES
    return published_df.select(*map(_origin_header, headers), *message_columns)


def repair_price_gaps(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fill trading-day gaps within each stored history from downloads or a forward-filled close.

    Writes `repaired_bars`, and invalid files to `rejected_files`; a rerun overwrites both. The
    price table is not modified.
    """
    folder = resolve_output_dir(spark, out_dir)
    files_df = read_documents(spark, source, "history_files")
    FolderTable(f"{folder}/rejected_files").replace(
        history_files.get_rejected_files(files_df)
    )
    repaired_df = repairs.fill_gaps(
        read_bars(spark, source),
        calendar.missing_days(read_prices(spark, source)),
        bars.deduplicate_bars(history_files.parse_lines(files_df), LINE_ORDER),
    )
    return FolderTable(f"{folder}/repaired_bars").replace(repaired_df)


def _publish_new_files(files_df: DataFrame, folder: str, topic: Topic) -> None:
    spark = files_df.sparkSession
    published_table = FolderTable(f"{folder}/published_files")
    if published_table.exists(spark):
        files_df = files_df.join(published_table.read(spark), "file_id", "anti")
    no_bars_table = KeyedTable(f"{folder}/files_without_bars", key=["file_id"])
    no_bars_table.upsert(history_files.find_files_without_bars(files_df))
    _publish_requested_bars(files_df, topic)
    published_table.append(files_df.select("file_id"))


def _publish_requested_bars(files_df: DataFrame, topic: Topic) -> DataFrame:
    headers = {name: col(name) for name in LINE_ORDER}
    headers["fetched_at"] = unix_micros("fetched_at")
    return messages.publish(history_files.get_requested_bars(files_df), topic, headers)


def _origin_header(name: str) -> Column:
    return header(name).try_cast("bigint").alias(name)
