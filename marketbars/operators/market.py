"""Market-wide metrics: breadth, top movers, correlations and return quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    row_number,
    stddev_pop,
    trunc,
    try_divide,
    var_pop,
    when,
)

from marketbars.functions.numbers import is_constant
from marketbars.operators import indicators
from marketbars.operators.bars import collect_symbols_if_small, filter_symbols
from marketbars.operators.calendar import cumulative_day_window
from marketbars.operators.skew import salted_join

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing, declining and uptrending symbols per date, with the advance-decline line."""
    close = col("close")
    prev_close = col("prev_close")
    return (
        bars.withColumns(
            {"trend": indicators.trend(), "prev_close": indicators.previous_close()}
        )
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(col("trend") == indicators.UP).alias("trending_up"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
        )
        .withColumn(
            "advance_decline",
            F.sum(col("advancers") - col("decliners")).over(cumulative_day_window()),
        )
    )


def get_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` gainers and losers for each date.

    Each task keeps only its local top rows per date before the shuffle.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        indicators.compute_returns(bars)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "side", "place", "symbol", "close", "daily_return")
    )


def compute_correlations(
    bars: DataFrame, watchlist: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compute the correlation and beta of every symbol's returns against each watchlist symbol."""
    symbol_return = col("daily_return")
    watch_return = col("watch_return")
    covariance = covar_pop(symbol_return, watch_return)
    correlation = try_divide(
        covariance, stddev_pop(symbol_return) * stddev_pop(watch_return)
    )
    beta = try_divide(covariance, var_pop(watch_return))
    return (
        _join_watchlist_returns(bars, watchlist)
        .filter(col("symbol") != col("watch_symbol"))
        .groupBy("symbol", "watch_symbol")
        .agg(
            count("*").alias("common_days"),
            when(
                ~is_constant(symbol_return) & ~is_constant(watch_return), correlation
            ).alias("correlation"),
            when(~is_constant(watch_return), beta).alias("beta"),
        )
        .filter(col("common_days") >= min_days)
    )


def _join_watchlist_returns(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join market returns to watchlist returns on date.

    A small watchlist is pushed down to the scan and its returns are broadcast, which keeps the
    market returns partitioned by symbol for the aggregation. A large one uses a salted join.
    """
    symbols = collect_symbols_if_small(watchlist)
    market_returns, watchlist_returns = (
        indicators.compute_returns(df).select("date", "symbol", "daily_return")
        for df in (bars, filter_symbols(bars, symbols))
    )
    watchlist_returns = watchlist_returns.toDF("date", "watch_symbol", "watch_return")
    if isinstance(symbols, list):
        return market_returns.join(broadcast(watchlist_returns), "date")
    return salted_join(market_returns, watchlist_returns, ["date"], ["symbol"])


def compute_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 4000
) -> DataFrame:
    """Compute approximate return percentiles per month, within a rank error of `1 / accuracy`."""
    estimates = percentile_approx(
        "daily_return", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        indicators.compute_returns(bars)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("return_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("month_start", "return_count", inline(arrays_zip("pct", "estimate")))
        .select("month_start", "pct", "return_count", "estimate")
    )
