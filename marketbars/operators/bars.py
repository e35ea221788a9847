"""Clean and deduplicate raw price rows into bars, with helpers for filtering them."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct, when

from marketbars.functions.columns import all_not_null
from marketbars.functions.numbers import finite
from marketbars.schemas import BAR_KEY, BAR_VALUES, MESSAGE_ORDER, OHLCV, PRICE_COLUMNS

LOOKBACK_BARS = 30
MIN_HISTORY = 10
MAX_LISTED_SYMBOLS = 100


@dataclass(frozen=True)
class SeriesSpec:
    """The partition key and time ordering column of a price series."""

    key: tuple[str, ...]
    order: str

    def whole(self) -> WindowSpec:
        """Return an unbounded window, ordered so that it shares a pass with the other windows."""
        return self.oldest_first().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def oldest_first(self) -> WindowSpec:
        """Return a per-series window in ascending time order."""
        return Window.partitionBy(*self.key).orderBy(self.order)

    def newest_first(self) -> WindowSpec:
        """Return a per-series window in descending time order."""
        return Window.partitionBy(*self.key).orderBy(desc(self.order))

    def last(self, num_rows: int) -> WindowSpec:
        """Return a rolling window of `num_rows` rows ending at the current row."""
        return self.oldest_first().rowsBetween(1 - num_rows, Window.currentRow)

    def so_far(self) -> WindowSpec:
        """Return a cumulative window from the start of the series through the current row."""
        return self.oldest_first().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def earlier(self) -> WindowSpec:
        """Return a window over all rows preceding the current row."""
        return self.oldest_first().rowsBetween(Window.unboundedPreceding, -1)


BY_SYMBOL = SeriesSpec(key=("symbol",), order="date")


def has_columns(df: DataFrame, names: Sequence[str]) -> bool:
    """Check whether the DataFrame contains all of the named columns."""
    return set(names) <= set(df.columns)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names so that sources using `Close` and `close` match."""
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Columns differ only in case: {duplicates}")
    return df.toDF(*names)


def nullify_non_finite_prices(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return df.withColumns(
        {name: finite(col(name)) for name in df.columns if name in PRICE_COLUMNS}
    )


def drop_null_keys(prices: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or date."""
    return prices.filter(all_not_null(*BAR_KEY))


def arrival_order_columns(prices: DataFrame) -> tuple[str, ...]:
    """Return the ordering columns for deduplication: the message order columns, or else `seq`.

    The result is empty for an already deduplicated table that records no arrival order.
    """
    return next(
        (
            columns
            for columns in (MESSAGE_ORDER, ("seq",))
            if has_columns(prices, columns)
        ),
        (),
    )


def order_key(order: Sequence[str]) -> Column:
    """Build a sort key from the columns. A single column skips the struct wrapper for speed."""
    return struct(*order) if len(order) > 1 else col(order[0])


def deduplicate_bars(
    prices: DataFrame, order: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Keep the latest row by `order` per symbol and date, replacing non-finite prices with null.

    `order` defaults to the message order columns, falling back to `seq`. Rows that tie on `order`
    must be exact duplicates. `extra` aggregates run over all input rows for each bar.

    Map-side aggregation removes duplicates before the shuffle, so heavily duplicated keys do not
    cause partition skew. Unused columns are pruned from the scan.
    """
    order = order or arrival_order_columns(prices)
    if not order:
        raise ValueError(
            "The rows have no seq; name the columns that say which is newest"
        )
    sort_key = order_key(order)
    value_columns = [name for name in BAR_VALUES if name in prices.columns]
    latest_values = (
        max_by(name, sort_key).alias(name) for name in (*value_columns, *order)
    )
    return nullify_non_finite_prices(
        drop_null_keys(prices).groupBy(*BAR_KEY).agg(*latest_values, *extra)
    )


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return each symbol's latest date and close from raw price rows in a single shuffle."""
    close = max_by("close", order_key(["date", *arrival_order_columns(prices)]))
    latest_aggs = F.max("date").alias("last_date"), finite(close).alias("last_close")
    return drop_null_keys(prices).groupBy("symbol").agg(*latest_aggs)


def stored_days(prices: DataFrame) -> DataFrame:
    """Return the distinct non-null (symbol, date) pairs, regardless of their prices."""
    return drop_null_keys(prices).select(*BAR_KEY).distinct()


def latest_date(prices: DataFrame) -> Column:
    """Return the latest date across all symbols as a scalar subquery."""
    return drop_null_keys(prices).agg(F.max("date")).scalar()


def with_recency(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add a `recency` rank, starting at 1 for each symbol's latest bar."""
    return bars.withColumn("recency", row_number().over(series.newest_first()))


def get_recent_bars(
    bars: DataFrame, num_bars: int = LOOKBACK_BARS, series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return each symbol's latest `num_bars` bars with their `recency` rank.

    Spark applies the limit within each task before the shuffle.
    """
    if num_bars < 1:
        raise ValueError(f"The number of bars must be positive, not {num_bars}")
    return with_recency(bars, series).filter(col("recency") <= num_bars)


def collect_symbols_if_small(symbols: DataFrame) -> list[str] | DataFrame:
    """Collect the symbols to a list, or return the DataFrame if it exceeds `MAX_LISTED_SYMBOLS`."""
    names = [
        row.symbol for row in symbols.select("symbol").head(MAX_LISTED_SYMBOLS + 1)
    ]
    return names if len(names) <= MAX_LISTED_SYMBOLS else symbols


def filter_symbols(df: DataFrame, symbols: Sequence[str] | DataFrame) -> DataFrame:
    """Filter to the given symbols by exact match. A list filter is pushed down to the scan."""
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "semi")
    return df.filter(col("symbol").isin(list(symbols)))


def in_date_range(day: Column, start: Column | date, end: Column | date) -> Column:
    """Check whether `day` is in the half-open range [start, end)."""
    return (day >= start) & (day < end)


def filter_date_range(
    df: DataFrame, start: Column | date, end: Column | date
) -> DataFrame:
    """Filter to dates from `start` (inclusive) to `end` (exclusive)."""
    return df.filter(in_date_range(col("date"), start, end))


def split_by_sent_time(prices: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows into those sent before, between and after the cutoffs (midnight UTC)."""
    splits = []
    for cutoff in sorted(cutoffs):
        is_before_cutoff = col("sent_at") < datetime.combine(
            cutoff, time(), timezone.utc
        )
        splits.append(prices.filter(is_before_cutoff))
        prices = prices.filter(~is_before_cutoff)
    return [*splits, prices]


def is_complete() -> Column:
    """Check that all OHLCV values are non-null. Ignores adjusted close, which some sources lack."""
    return all_not_null(*OHLCV)


def history_status(has_enough_history: Column) -> Column:
    """Return `ok` or `insufficient_history`, flagging short series instead of failing the job."""
    return when(has_enough_history, "ok").otherwise("insufficient_history")


def cluster_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition and sort bars so that each symbol is written to one file in date order."""
    return bars.repartition("symbol").sortWithinPartitions(*BAR_KEY)
