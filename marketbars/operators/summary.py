"""Per-symbol summaries: dashboard metrics, candles, breakouts and risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_sum,
    when,
)

from marketbars.functions.numbers import relative_change
from marketbars.operators.bars import BY_SYMBOL, get_recent_bars
from marketbars.operators.indicators import adjusted_prices

# The periods that the dashboard offers, in bars.
SHORTEST_PERIOD = 7
DEFAULT_PERIOD = 30
LONGEST_PERIOD = 365

_EXTREME_FUNCTIONS = {"high": greatest, "low": least}


def _close_at(recency: int) -> Column:
    """Return an aggregate expression for the close at the given recency, or null if missing."""
    return F.max(when(col("recency") == recency, col("close")))


def summarise(
    bars: DataFrame,
    periods: Sequence[int] = (DEFAULT_PERIOD,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the latest close, its one-day change, and the high and low per symbol and period.

    `keep` lists pass-through columns, which must be constant within each symbol.
    """
    last_close = _close_at(1)
    prev_close = _close_at(2)
    return (
        get_recent_bars(bars, max(periods))
        .withColumn("period_bars", explode(lit(sorted(set(periods)))))
        .filter(col("recency") <= col("period_bars"))
        .groupBy("symbol", *keep, "period_bars")
        .agg(
            count("*").alias("bars"),
            F.max("date").alias("last_date"),
            last_close.alias("last_close"),
            (last_close - prev_close).alias("price_change"),
            (relative_change(last_close, prev_close) * 100).alias("change_pct"),
            F.max("high").alias("period_high"),
            F.min("low").alias("period_low"),
        )
    )


def aggregate_candles(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll bars up to longer periods: any of `week`, `month`, `quarter` and `year`."""
    unknown = set(grains) - {"week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"Unknown grains: {sorted(unknown)}")
    periods = (
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in dict.fromkeys(grains)
    )
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", when(col("open").isNotNull(), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(col("close").isNotNull(), col("date"))).alias("close"),
            try_sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def detect_breakouts(
    bars: DataFrame, periods: Sequence[int] = (DEFAULT_PERIOD, LONGEST_PERIOD)
) -> DataFrame:
    """Return bars that break the rolling high or low of a full preceding period.

    Spark recomputes a sliding frame for every row. Instead, each window's extremes are derived
    from two windows half as long, which takes nine steps per bar rather than 365.
    """
    window = BY_SYMBOL.oldest_first()
    span, candidates = 1, []
    bars = bars.withColumns(
        {f"{side}_1": lag(side).over(window) for side in _EXTREME_FUNCTIONS}
    )
    for period in sorted(set(periods)):
        while span < period:
            next_span = min(2 * span, period)
            bars = _extend_rolling_extremes(bars, span, next_span)
            span = next_span
        candidates += (_breakout_struct(period, side) for side in _EXTREME_FUNCTIONS)
    price = col("price")
    level = col("previous_extreme")
    is_breakout = when(col("side") == "high", price > level).otherwise(price < level)
    return (
        bars.withColumn("earlier_bars", row_number().over(window) - 1)
        .select("symbol", "date", "earlier_bars", inline(array(*candidates)))
        .filter((col("earlier_bars") >= col("period_bars")) & is_breakout)
        .drop("earlier_bars")
    )


def _extend_rolling_extremes(bars: DataFrame, span: int, next_span: int) -> DataFrame:
    """Extend the rolling high and low from `span` prior bars to `next_span`, at most `2 * span`."""
    extremes = {}
    for side, extreme_fn in _EXTREME_FUNCTIONS.items():
        current = col(f"{side}_{span}")
        lagged = lag(current, next_span - span).over(BY_SYMBOL.oldest_first())
        extremes[f"{side}_{next_span}"] = extreme_fn(current, lagged)
    return bars.withColumns(extremes)


def _breakout_struct(period: int, side: str) -> Column:
    return struct(
        lit(period).alias("period_bars"),
        lit(side).alias("side"),
        col(side).alias("price"),
        col(f"{side}_{period}").alias("previous_extreme"),
    )


def compute_risk_profile(bars: DataFrame) -> DataFrame:
    """Compute per-symbol total and mean return, volatility and max drawdown on adjusted prices."""
    price = col("price")
    bar_metrics = {
        "step_return": relative_change(
            price, lag(price).over(BY_SYMBOL.oldest_first())
        ),
        "drawdown": 1 - price / F.max(price).over(BY_SYMBOL.so_far()),
    }
    return (
        adjusted_prices(bars)
        .filter(price > 0)
        .withColumns(bar_metrics)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            relative_change(max_by(price, "date"), min_by(price, "date")).alias(
                "total_return"
            ),
            avg("step_return").alias("mean_return"),
            stddev_samp("step_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
