"""Market-wide screens and statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import clusters, market, neighbours, renames, summary
from marketbars.operators.profiles import build_return_profiles
from marketbars.operators.summary import DEFAULT_PERIOD, LONGEST_PERIOD
from marketbars.sources.inputs import Source, read_bars, read_table


def market_breadth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily advancer, decliner and uptrend counts, and the advance-decline line."""
    return market.compute_market_breadth(read_bars(spark, source))


def top_movers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top gainers and losers for each trading day."""
    return market.get_top_movers(read_bars(spark, source), count)


def period_breakouts(
    spark: SparkSession,
    source: Source,
    periods: Sequence[int] = (DEFAULT_PERIOD, LONGEST_PERIOD),
) -> DataFrame:
    """Find the days on which a symbol broke the preceding period's high or low."""
    return summary.detect_breakouts(read_bars(spark, source), periods)


def return_risk_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total return, volatility and maximum drawdown from each symbol's adjusted prices."""
    return summary.compute_risk_profile(read_bars(spark, source))


def watchlist_correlation(
    spark: SparkSession, source: Source, min_days: int = 10
) -> DataFrame:
    """Compute the correlation of returns between each symbol and each watchlist symbol."""
    watchlist_df = read_table(spark, source, "watchlist")
    return market.compute_correlations(read_bars(spark, source), watchlist_df, min_days)


def approx_return_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = market.PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of market-wide daily returns for each month."""
    return market.compute_return_quantiles(read_bars(spark, source), percentiles)


def symbol_clusters(
    spark: SparkSession, source: Source, groups: int = clusters.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster symbols by the similarity of their returns over the last 30 trading days."""
    return clusters.cluster_profiles(
        build_return_profiles(read_bars(spark, source)), groups
    )


def similar_symbols(
    spark: SparkSession,
    source: Source,
    count: int = neighbours.NUM_NEIGHBOURS,
    min_correlation: float = neighbours.MIN_CORRELATION,
) -> DataFrame:
    """Find approximate nearest neighbours by each symbol's last 30 returns; a few may be missed."""
    return neighbours.find_nearest_neighbours(
        build_return_profiles(read_bars(spark, source)), count, min_correlation
    )


def renamed_symbol_groups(
    spark: SparkSession, source: Source, min_shared_days: int = renames.MIN_SHARED_DAYS
) -> DataFrame:
    """Group tickers of the same security by transitively linking histories with identical bars."""
    return renames.group_renamed_symbols(read_bars(spark, source), min_shared_days)
