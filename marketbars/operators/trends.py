"""Trend reports and metrics for the predictive value of the trend label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)

from marketbars.functions.numbers import relative_change
from marketbars.operators import indicators
from marketbars.operators.bars import BY_SYMBOL, get_recent_bars
from marketbars.operators.indicators import MOVING_AVERAGE_BARS

TREND_BARS = 10
MIN_REVERSAL_BARS = MOVING_AVERAGE_BARS + 2
SWEEP_LENGTHS = (3, 5, 10, 20, 30)


def get_recent_trends(
    bars: DataFrame, num_bars: int = TREND_BARS, window_bars: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Return the close and trend for each symbol's latest `num_bars` bars.

    The trend label only looks back `window_bars` bars, so older history is filtered out first.
    """
    return (
        get_recent_bars(bars, num_bars + window_bars)
        .withColumn("trend", indicators.trend(window_bars))
        .filter(col("recency") <= num_bars)
        .select("symbol", "date", "close", "trend")
    )


def current_trends(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its moving average, trend and reversal flag `turned`."""
    is_reversal = coalesce(col("trend") != col("previous_trend"), lit(False))
    return (
        get_recent_bars(bars, MIN_REVERSAL_BARS)
        .withColumns({"ma_5": indicators.moving_average(), "trend": indicators.trend()})
        .withColumn("previous_trend", lag("trend").over(BY_SYMBOL.oldest_first()))
        .filter(col("recency") == 1)
        .select("symbol", "date", "close", "ma_5", "trend", "previous_trend")
        .withColumn("turned", is_reversal)
    )


def find_streaks(bars: DataFrame) -> DataFrame:
    """Return one row per run of consecutive bars with the same trend."""
    trend_changed = ~col("trend").eqNullSafe(
        lag("trend").over(BY_SYMBOL.oldest_first())
    )
    return (
        bars.withColumn("trend", indicators.trend())
        .withColumn("turn_date", when(trend_changed, col("date")))
        .withColumn("start_date", F.max("turn_date").over(BY_SYMBOL.so_far()))
        .groupBy("symbol", "start_date", "trend")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            min_by("close", "date").alias("start_close"),
            max_by("close", "date").alias("end_close"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "trend",
            "bars",
            "start_close",
            "end_close",
        )
    )


def sweep_window_lengths(
    bars: DataFrame, lengths: Sequence[int] = SWEEP_LENGTHS
) -> DataFrame:
    """Compute the next-bar directional hit rate per moving average length and trend label."""
    uptrend_cols = {
        f"rose_{n}": col("close") > indicators.previous_close(n) for n in lengths
    }
    next_return = relative_change(indicators.next_close(), col("close"))
    signals = array(
        *(
            struct(lit(n).alias("window_bars"), col(f"rose_{n}").alias("rose"))
            for n in dict.fromkeys(lengths)
        )
    )
    hits = count_if(col("rose") == (col("next_return") > 0))
    return (
        indicators.filter_positive_closes(bars)
        .withColumns({**uptrend_cols, "next_return": next_return})
        .select("next_return", inline(signals))
        .dropna()
        .groupBy("window_bars", indicators.trend_label(col("rose")).alias("trend"))
        .agg(
            count("*").alias("signals"),
            hits.alias("hits"),
            (hits / count("*")).alias("hit_rate"),
            avg("next_return").alias("mean_next_return"),
        )
    )


def backtest(bars: DataFrame, window_bars: int = MOVING_AVERAGE_BARS) -> DataFrame:
    """Compare each symbol's return from holding only after an `Up` bar with buy-and-hold."""
    prev_close = indicators.previous_close()
    was_up = coalesce(
        prev_close > indicators.previous_close(window_bars + 1), lit(False)
    )
    is_held = col("held")
    return (
        indicators.filter_positive_closes(bars)
        .withColumns({"held": was_up, "log_growth": log(col("close") / prev_close)})
        .withColumn("entered", is_held & ~lag(is_held).over(BY_SYMBOL.oldest_first()))
        .groupBy("symbol")
        .agg(
            count_if(is_held).alias("bars_held"),
            count_if("entered").alias("entries"),
            expm1(F.sum(when(is_held, col("log_growth")).otherwise(0))).alias(
                "strategy_return"
            ),
            relative_change(max_by("close", "date"), min_by("close", "date")).alias(
                "hold_return"
            ),
        )
    )
