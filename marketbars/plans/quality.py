"""Data quality checks on the price table."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import calendar, quality, revisions
from marketbars.sources.inputs import Source, read_bars, read_prices


def bar_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the stored rows that violate each data quality rule."""
    return quality.find_rule_violations(read_prices(spark, source))


def bar_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of bars that were republished with different values."""
    return revisions.versions(read_prices(spark, source))


def calendar_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing trading days within each symbol's history.

    These gaps make row-based windows cover a longer period than intended.
    """
    return calendar.gaps(read_prices(spark, source))


def adjustment_events(
    spark: SparkSession, source: Source, tolerance: float = 0.002
) -> DataFrame:
    """Detect adjustment factor jumps from splits, dividends or mismatches between downloads."""
    return quality.detect_adjustment_events(read_bars(spark, source), tolerance)


def return_outliers(
    spark: SparkSession, source: Source, lookback: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Detect outlier returns by rolling z-score, such as those from erroneous closes or splits."""
    return quality.return_outliers(read_bars(spark, source), lookback, threshold)


def approx_distinct_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and cumulative distinct counts of the incoming data."""
    return quality.estimate_daily_distinct_counts(read_prices(spark, source))


def heavy_symbols(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: symbols whose republished rows are a large share of the price table."""
    return quality.find_heavy_hitters(read_prices(spark, source), min_percent)
