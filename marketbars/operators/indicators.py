"""Returns, moving averages and trend labels. All offsets are in bars, not calendar days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lag, last, lead, when

from marketbars.functions.numbers import relative_change
from marketbars.operators.bars import BY_SYMBOL

MOVING_AVERAGE_BARS = 5
UP, DOWN = "Up", "Down"


def previous_close(offset: int = 1) -> Column:
    """Return the close from `offset` bars earlier."""
    return lag("close", offset).over(BY_SYMBOL.oldest_first())


def next_close() -> Column:
    """Return the close of the next bar."""
    return lead("close").over(BY_SYMBOL.oldest_first())


def moving_average(length: int = MOVING_AVERAGE_BARS) -> Column:
    """Return the mean of the last `length` closes, or null if any are missing."""
    window = BY_SYMBOL.last(length)
    return when(count("close").over(window) == length, avg("close").over(window))


def moving_average_delta(length: int = MOVING_AVERAGE_BARS) -> Column:
    """Return the change in the moving average since the previous bar.

    The two means differ only by the closes entering and leaving the window. Using just those
    avoids floating-point error in the two sums that could make a flat average appear to rise.
    """
    has_full_window = count("close").over(BY_SYMBOL.last(length + 1)) == length + 1
    return when(has_full_window, (col("close") - previous_close(length)) / length)


def trend_label(is_rising: Column) -> Column:
    """Return `Up` if rising, otherwise `Down` (falling, flat or insufficient history)."""
    return when(is_rising, UP).otherwise(DOWN)


def trend(length: int = MOVING_AVERAGE_BARS) -> Column:
    """Return the trend label based on whether the moving average increased."""
    return trend_label(moving_average_delta(length) > 0)


def with_filled_returns(bars: DataFrame) -> DataFrame:
    """Add `daily_return` to every bar, forward-filling null closes."""
    last_close = last("close", ignorenulls=True)
    daily_return = relative_change(
        last_close.over(BY_SYMBOL.so_far()), last_close.over(BY_SYMBOL.earlier())
    )
    return bars.withColumn("daily_return", daily_return)


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Keep only bars with a positive close."""
    return bars.filter(col("close") > 0)


def with_returns(bars: DataFrame) -> DataFrame:
    """Filter to positive closes, then add `daily_return` relative to the previous remaining bar."""
    return filter_positive_closes(bars).withColumn(
        "daily_return", relative_change(col("close"), previous_close())
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Apply `with_returns` and drop each symbol's first bar, whose return is null."""
    return with_returns(bars).filter(col("daily_return").isNotNull())


def adjusted_prices(bars: DataFrame) -> DataFrame:
    """Return each symbol's price series: adjusted closes if it has any, otherwise raw closes.

    The basis is chosen per series, since a row-level fallback would mix adjusted and raw prices.
    """
    is_adjusted = count("adj_close").over(BY_SYMBOL.whole()) > 0
    return bars.select(
        "symbol",
        "date",
        when(is_adjusted, col("adj_close")).otherwise(col("close")).alias("price"),
        when(is_adjusted, "adj_close").otherwise("close").alias("basis"),
    )
