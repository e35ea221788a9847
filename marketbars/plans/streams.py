"""Streaming jobs. Each returns the contents of its output table when the stream terminates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when

from marketbars.operators import bars, saved_models, summary, trends
from marketbars.operators.summary import DEFAULT_PERIOD
from marketbars.schemas import BAR_COLUMNS, BAR_KEY, MESSAGE_ORDER, load_message_schema
from marketbars.sources import messages
from marketbars.sources.inputs import (
    Source,
    get_price_topic,
    read_bars,
    read_table,
    stream_prices,
    stream_table,
)
from marketbars.sources.tables import FolderTable, KeyedTable, Table
from marketbars.streaming import delivery, ingest, monitoring
from marketbars.streaming.boards import SymbolBoard
from marketbars.streaming.repeats import deduplicate_stream
from marketbars.streaming.runner import (
    BatchWriter,
    run_aggregation,
    run_stream,
    resolve_stream_folder,
)


def topic_stream_source(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Copy the price topic's raw records to `records` and return their metadata and sizes."""
    folder = resolve_stream_folder(spark, out_dir, "topic_stream_source")
    table = FolderTable(f"{folder}/records")
    run_stream(get_price_topic(source).stream(spark), table.append, folder, follow)
    size_columns = (
        octet_length(name).alias(f"{name}_bytes") for name in ("msg_key", "value")
    )
    return table.read(spark).select("topic", *MESSAGE_ORDER, *size_columns)


def stream_ingest_narrow(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    table: Table | None = None,
    follow: bool = False,
) -> DataFrame:
    """Decode the price topic's messages with the six-field schema and append them to a table.

    No messages are rejected; a malformed message produces a row of nulls. The table (default: the
    `prices` folder) keeps the capitalized wire-format names. Returned column names are lowercase.
    """
    folder = resolve_stream_folder(spark, out_dir, "stream_ingest_narrow")
    table = table or FolderTable(f"{folder}/prices")
    run_stream(
        get_price_topic(source).stream(spark),
        ingest.narrow_writer(table),
        folder,
        follow,
    )
    return bars.lower_case_columns(table.read(spark))


def stream_ingest_full(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    table: Table | None = None,
    schema_file: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append the price topic's valid messages to a table (default: the `prices` folder).

    Invalid messages go to `rejected_messages`. A few rows of each micro-batch are logged.
    """
    folder = resolve_stream_folder(spark, out_dir, "stream_ingest_full")
    table = table or FolderTable(f"{folder}/prices")
    _ingest(spark, source, table.append, folder, schema_file, follow)
    return table.read(spark).drop("msg_time")


def stream_ingest_mixed(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    table: Table | None = None,
    schema_file: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Run the full ingest, also accepting Python dict literals from legacy producers."""
    folder = resolve_stream_folder(spark, out_dir, "stream_ingest_mixed")
    table = table or FolderTable(f"{folder}/prices")
    _ingest(
        spark,
        source,
        table.append,
        folder,
        schema_file,
        follow,
        messages.validate_mixed,
    )
    return table.read(spark).drop("msg_time")


def batch_preview(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Dry-run the full ingest, writing only five bars per micro-batch to `previews`."""
    folder = resolve_stream_folder(spark, out_dir, "batch_preview")
    table = FolderTable(f"{folder}/previews")

    def write_preview(valid_bars: DataFrame, label: str) -> None:
        table.append(ingest.preview(valid_bars), label)

    _ingest(spark, source, write_preview, folder, None, follow)
    return table.read(spark).drop("msg_time")


def stream_upsert_bars(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    schema_file: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Seed the `bars` table with the stored bars, then upsert incoming messages.

    The message with the latest send time takes precedence, regardless of arrival order. Invalid
    messages go to `rejected_messages`.
    """
    folder = resolve_stream_folder(spark, out_dir, "stream_upsert_bars")
    target = KeyedTable(f"{folder}/bars", key=BAR_KEY, precedence=MESSAGE_ORDER)
    null_metadata = {
        "msg_time": lit(None).cast("timestamp"),
        "msg_partition": lit(None).cast("bigint"),
        "msg_offset": lit(None).cast("bigint"),
    }
    target.upsert(
        read_bars(spark, source).select(*BAR_COLUMNS).withColumns(null_metadata), "seed"
    )

    def upsert_batch(valid_bars: DataFrame, label: str) -> None:
        target.upsert(bars.deduplicate_bars(valid_bars, MESSAGE_ORDER), label)

    _ingest(spark, source, upsert_batch, folder, schema_file, follow)
    origin = when(col("msg_time").isNull(), "stored").otherwise("topic")
    return target.read(spark).select(*BAR_COLUMNS, origin.alias("origin"))


def stream_price_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    period: int = DEFAULT_PERIOD,
    follow: bool = False,
) -> DataFrame:
    """Update each symbol's dashboard metrics in `summary` as bars and corrections arrive."""
    folder = resolve_stream_folder(spark, out_dir, f"stream_price_summary-{period}")
    board = SymbolBoard(folder, "summary", depth=period)
    write_batch = partial(
        board.update, derive=partial(summary.summarise, periods=[period])
    )
    run_stream(stream_prices(spark, source), write_batch, folder, follow)
    return board.read(spark).drop("period_bars")


def stream_trend_board(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update each symbol's current trend in `trend_board` and flag reversals on the latest bar."""
    folder = resolve_stream_folder(spark, out_dir, "stream_trend_board")
    board = SymbolBoard(folder, "trend_board", depth=trends.MIN_REVERSAL_BARS)
    write_batch = partial(board.update, derive=trends.current_trends)
    run_stream(stream_prices(spark, source), write_batch, folder, follow)
    return board.read(spark)


def stream_feed_health(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Aggregate hourly message, byte and parse failure counts per topic into `feed_health`."""
    folder = resolve_stream_folder(spark, out_dir, "stream_feed_health")
    table = KeyedTable(f"{folder}/feed_health", key=["topic", "hour_start"])
    hourly_metrics = monitoring.compute_hourly_health(
        stream_table(spark, source, "topic_messages")
    )
    run_aggregation(hourly_metrics, table, folder, follow)
    return table.read(spark)


def stream_publish_sessions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Sessionize each symbol's incoming rows by send time and upsert the result into `sessions`.

    A gap of more than five minutes ends a session. A late row may merge two sessions. The table
    is keyed by symbol and UTC day, so a micro-batch rewrites only the days it has rows for.
    Sessions that span midnight are merged in the returned DataFrame.
    """
    folder = resolve_stream_folder(spark, out_dir, "stream_publish_sessions")
    table = KeyedTable(f"{folder}/sessions", key=["symbol", "day"])

    def upsert_sessions(prices: DataFrame, label: str) -> None:
        sessions = table.with_current_rows(monitoring.to_single_row_sessions(prices))
        table.upsert(monitoring.merge_sessions(sessions, table.key), label)

    run_stream(stream_prices(spark, source), upsert_sessions, folder, follow)
    return monitoring.merge_sessions_across_days(table.read(spark))


def stream_drop_repeats(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append bars to `distinct_bars`, dropping exact duplicates but keeping corrections."""
    folder = resolve_stream_folder(spark, out_dir, "stream_drop_repeats")
    table = FolderTable(f"{folder}/distinct_bars")
    deduplicated = deduplicate_stream(_stream_bars(spark, source).select(*BAR_COLUMNS))
    run_aggregation(deduplicated, table, folder, follow)
    return table.read(spark)


def stream_model_scoring(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score each incoming bar once with its symbol's saved linear model and append to `scores`.

    Bars are deduplicated to drop replays and staged in `arrivals`. Models are reloaded for each
    micro-batch, so a newly saved model takes effect without a restart.
    """
    folder = resolve_stream_folder(spark, out_dir, "stream_model_scoring")
    table = FolderTable(f"{folder}/scores")

    def score_batch(prices: DataFrame, label: str) -> None:
        models = saved_models.current(read_table(spark, source, "saved_models"))
        table.append(saved_models.score(prices, models), label)

    closes = _stream_bars(spark, source).select("seq", *BAR_KEY, "close").dropna()
    staging_table = FolderTable(f"{folder}/arrivals")
    run_aggregation(
        deduplicate_stream(closes), staging_table, folder, follow, then=score_batch
    )
    return table.read(spark)


def stream_request_delivery(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Join history requests to price rows sent within the next minute and write `deliveries`."""
    folder = resolve_stream_folder(spark, out_dir, "stream_request_delivery")
    ledger = delivery.DeliveryLedger(folder)
    events = delivery.union_requests_and_prices(
        stream_table(spark, source, "history_requests"), stream_prices(spark, source)
    )
    run_stream(events, ledger.update, folder, follow)
    return ledger.read(spark)


def _stream_bars(spark: SparkSession, source: Source) -> DataFrame:
    return bars.nullify_non_finite_prices(
        bars.drop_null_keys(stream_prices(spark, source))
    )


def _ingest(
    spark: SparkSession,
    source: Source,
    store: BatchWriter,
    folder: str,
    schema_file: str | None,
    follow: bool,
    validate: ingest.Validator = messages.validate,
) -> None:
    quarantine = FolderTable(f"{folder}/rejected_messages")
    schema = load_message_schema(schema_file)
    write_batch = ingest.validating_writer(store, quarantine, schema, validate=validate)
    run_stream(get_price_topic(source).stream(spark), write_batch, folder, follow)
