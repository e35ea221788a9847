"""Data quality checks on the price table: rule violations, anomalies, coverage and cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from marketbars.functions.columns import all_not_null, any_of
from marketbars.functions.dates import utc_day
from marketbars.operators import indicators
from marketbars.operators.bars import (
    BY_SYMBOL,
    nullify_non_finite_prices,
    drop_null_keys,
    latest_date,
    stored_days,
)
from marketbars.operators.calendar import cumulative_day_window
from marketbars.schemas import BAR_KEY, OHLC

_MIN_STDDEV = 1e-9
_SKETCH_BITS = 14


def find_rule_violations(prices: DataFrame) -> DataFrame:
    """Return one row per stored row and violated rule. Only the violations are shuffled."""
    low, high = col("low"), col("high")
    rules = {
        "missing_key": ~all_not_null(*BAR_KEY),
        "missing_price": ~all_not_null(*OHLC),
        "non_positive_price": least(*OHLC) <= 0,
        "high_below_low": high < low,
        "outside_range": (low <= high)
        & any_of(~col(name).between(low, high) for name in ("open", "close")),
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        nullify_non_finite_prices(prices)
        .filter(any_of(rules.values()))
        .select("seq", explode(violations).alias("rule_name"), *BAR_KEY)
        .filter(col("rule_name").isNotNull())
        .distinct()
    )


def detect_adjustment_events(bars: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return the bars where the ratio of adjusted to raw close changes by more than `tolerance`."""
    symbol_window = BY_SYMBOL.oldest_first()
    return (
        bars.filter((col("close") > 0) & (col("adj_close") > 0))
        .withColumn("factor", try_divide("adj_close", "close"))
        .select(
            *BAR_KEY,
            lag("date").over(symbol_window).alias("previous_date"),
            "factor",
            lag("factor").over(symbol_window).alias("previous_factor"),
        )
        .withColumn("jump", try_divide("factor", "previous_factor"))
        .filter(~col("jump").between(1 - tolerance, 1 + tolerance))
    )


def return_outliers(
    bars: DataFrame, lookback: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Find returns whose absolute z-score over the prior `lookback` returns exceeds `threshold`."""
    lookback_window = BY_SYMBOL.oldest_first().rowsBetween(-lookback, -1)
    daily_return = col("daily_return")
    rolling_stats = {
        "earlier": row_number().over(BY_SYMBOL.oldest_first()) - 1,
        "mean": avg(daily_return).over(lookback_window),
        "deviation": stddev_samp(daily_return).over(lookback_window),
    }
    return (
        indicators.compute_returns(bars)
        .withColumns(rolling_stats)
        .filter((col("earlier") >= lookback) & (col("deviation") >= _MIN_STDDEV))
        .withColumn("z_score", try_divide(daily_return - col("mean"), col("deviation")))
        .filter(F.abs("z_score") > threshold)
        .select(*BAR_KEY, "close", "daily_return", "z_score")
    )


def compute_listing_coverage(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Classify each listed or stored symbol as `current`, `stale`, `never_stored` or `unlisted`."""
    listed_symbols = (
        listings.select("symbol").dropna().distinct().withColumn("is_listed", lit(True))
    )
    stored_symbols = (
        stored_days(prices)
        .groupBy("symbol")
        .agg(count("*").alias("stored_days"), F.max("date").alias("last_date"))
    )
    coverage = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("last_date").isNull(), "never_stored")
        .when(col("last_date") == latest_date(prices), "current")
        .otherwise("stale")
    )
    return (
        listed_symbols.join(stored_symbols, "symbol", "full")
        .select("symbol", "stored_days", "last_date", coverage.alias("coverage"))
        .fillna({"stored_days": 0})
    )


def estimate_daily_distinct_counts(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per UTC day of `sent_at`.

    The estimates have a standard error below 1%. `bars_so_far` merges the daily HyperLogLog
    sketches, so the table is scanned once and only sketches are shuffled.
    """
    return (
        drop_null_keys(prices)
        .groupBy(utc_day(col("sent_at")).alias("sent_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
        .withColumn(
            "bars_so_far", hll_union_agg("bars").over(cumulative_day_window("sent_day"))
        )
        .withColumns(
            {
                name: hll_sketch_estimate(name)
                for name in ("symbols", "bars", "bars_so_far")
            }
        )
    )


def find_heavy_hitters(prices: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the symbols that account for at least `min_percent` of the rows. Counts are exact."""
    counts = (
        prices.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("estimated_rows"))
    )
    total = prices.agg(count("symbol")).scalar()
    return counts.withColumn("total_rows", total).filter(
        col("estimated_rows") * 100 >= col("total_rows") * min_percent
    )
