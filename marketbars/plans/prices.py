"""Jobs that write, clean and read the price table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct

from marketbars.functions.columns import all_not_null
from marketbars.operators import bars
from marketbars.operators.bars import LOOKBACK_BARS, MIN_HISTORY
from marketbars.schemas import BAR_COLUMNS, BAR_KEY, OHLCV
from marketbars.session import resolve_output_dir
from marketbars.sources.catalog_tables import CatalogTable
from marketbars.sources.inputs import Source, read_bars, read_prices, read_table
from marketbars.sources.tables import FolderTable, Table

BATCH_CUTOFFS = (date(2024, 11, 1),)


def price_table_compact(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    register_as: str | None = None,
) -> DataFrame:
    """Deduplicate the price table, keeping the latest row for each symbol and date.

    `versions` counts a bar's distinct `seq` values. Writes the result to `bars` and rows with a
    null symbol or date to `keyless_rows`. A rerun overwrites both.

    With `register_as`, the bars are written to `bucketed_bars` instead and registered in the Spark
    catalog under that name. Per-symbol operations on the bucketed table need no shuffle.
    """
    folder = resolve_output_dir(spark, out_dir)
    prices = read_prices(spark, source)
    FolderTable(f"{folder}/keyless_rows").replace(
        prices.filter(~all_not_null(*BAR_KEY))
    )
    compacted = bars.deduplicate_bars(
        prices, extra=[countDistinct("seq").alias("versions")]
    )
    if register_as:
        return CatalogTable(register_as).replace(compacted, f"{folder}/bucketed_bars")
    return FolderTable(f"{folder}/bars").replace(bars.cluster_by_symbol(compacted))


def price_table_append(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    table: Table | None = None,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Append price rows to a database table or the `prices` folder and return the full table.

    No rows are merged or dropped; NaN and infinities are stored as null. Rows are written in
    batches, split by `sent_at` at the `cutoffs`.
    """
    table = table or FolderTable(f"{resolve_output_dir(spark, out_dir)}/prices")
    for batch in bars.split_by_sent_time(
        bars.nullify_non_finite_prices(read_prices(spark, source)), cutoffs
    ):
        table.append(batch)
    return table.read(spark)


def price_table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the analysis columns from the price table without deduplicating."""
    return _select_analysis_columns(read_prices(spark, source))


def price_table_append_scan(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    table: Table | None = None,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Append price rows to a table in batches and read back the analysis columns."""
    return _select_analysis_columns(
        price_table_append(spark, source, out_dir, table, cutoffs)
    )


def filter_symbols(
    spark: SparkSession, source: Source, symbols: Sequence[str] = ()
) -> DataFrame:
    """Return all bars for the given symbols (default: the watchlist)."""
    selected = symbols or bars.collect_symbols_if_small(
        read_table(spark, source, "watchlist")
    )
    return bars.filter_symbols(read_bars(spark, source), selected).select(*BAR_COLUMNS)


def latest_n_bars(
    spark: SparkSession,
    source: Source,
    symbols: Sequence[str] = (),
    lookback: int = LOOKBACK_BARS,
) -> DataFrame:
    """Return the latest bars for the given symbols (default: the watchlist), newest first."""
    return (
        bars.get_recent_bars(filter_symbols(spark, source, symbols), lookback)
        .select("symbol", col("recency").cast("bigint"), "date", *OHLCV)
        .sortWithinPartitions("symbol", "recency")
    )


def tail_n_bars(
    spark: SparkSession, source: Source, lookback: int = LOOKBACK_BARS
) -> DataFrame:
    """Return the latest `lookback` bars for each symbol, oldest first."""
    recent_bars = bars.get_recent_bars(read_bars(spark, source), lookback)
    return recent_bars.select(*BAR_COLUMNS).sortWithinPartitions(*BAR_KEY)


def sort_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Sort all bars by symbol and date for export."""
    return read_bars(spark, source).select(*BAR_COLUMNS).orderBy(*BAR_KEY)


def drop_incomplete(spark: SparkSession, source: Source) -> DataFrame:
    """Drop bars with a missing open, high, low, close or volume."""
    return read_bars(spark, source).filter(bars.is_complete()).select(*BAR_COLUMNS)


def min_history_guard(
    spark: SparkSession, source: Source, min_bars: int = MIN_HISTORY
) -> DataFrame:
    """Count each symbol's bars and report whether it has enough history for training."""
    bar_count = count("*")
    status = bars.history_status(bar_count >= min_bars)
    symbol_dates = bars.stored_days(read_prices(spark, source))
    return symbol_dates.groupBy("symbol").agg(
        bar_count.alias("bars"), status.alias("status")
    )


def _select_analysis_columns(prices: DataFrame) -> DataFrame:
    return bars.nullify_non_finite_prices(prices.select(*BAR_KEY, *OHLCV))
