"""Jobs that build the datasets for the dashboard and the history page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import forest, requests, summary
from marketbars.operators.bars import LOOKBACK_BARS, get_latest_closes
from marketbars.operators.summary import DEFAULT_PERIOD, LONGEST_PERIOD, SHORTEST_PERIOD
from marketbars.session import resolve_output_dir
from marketbars.sources import daily_series
from marketbars.sources.inputs import (
    Source,
    read_bars,
    read_prices,
    read_responses,
    read_table,
)
from marketbars.sources.tables import FolderTable


def dashboard_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    period: int = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute price, change, and period high and low from each symbol's latest valid response.

    Writes each symbol's response to `latest_responses`, and symbols without a valid response
    to `symbols_without_data`.
    """
    if not SHORTEST_PERIOD <= period <= LONGEST_PERIOD:
        raise ValueError(
            f"The period must be {SHORTEST_PERIOD} to {LONGEST_PERIOD} bars"
        )
    output_dir = resolve_output_dir(spark, out_dir)
    latest_df = daily_series.latest(read_responses(spark, source))
    latest_df = FolderTable(f"{output_dir}/latest_responses").replace(latest_df)
    FolderTable(f"{output_dir}/symbols_without_data").replace(
        daily_series.get_rejected_responses(latest_df)
    )
    metrics_df = summary.summarise(
        daily_series.to_bars(latest_df), [period], keep=["response_id"]
    )
    return metrics_df.drop("period_bars")


def dashboard_forest_forecast(
    spark: SparkSession,
    source: Source,
    lookback: int = LOOKBACK_BARS,
    trees: int = forest.TREES,
) -> DataFrame:
    """Predict each symbol's close with a random forest trained on its latest valid response.

    The prediction and its `accuracy` are in-sample; see `marketbars.operators.forest`.
    """
    bars_df = daily_series.to_bars(daily_series.latest(read_responses(spark, source)))
    return forest.forecast(bars_df, lookback, trees, keep=["response_id"]).drop(
        "change_pct"
    )


def view_forest_forecast(
    spark: SparkSession, source: Source, trees: int = forest.TREES
) -> DataFrame:
    """Build each dashboard request's forecast tiles from a random forest fit to its displayed bars.

    Views with fewer than ten bars get `insufficient_history`, and views of an unknown symbol get
    `no_data`. The prediction and its `accuracy` are in-sample.
    """
    return requests.build_forecast_tiles(
        _read_views(spark, source), read_bars(spark, source), trees
    )


def price_summary(
    spark: SparkSession,
    source: Source,
    periods: Sequence[int] = (SHORTEST_PERIOD, DEFAULT_PERIOD, LONGEST_PERIOD),
) -> DataFrame:
    """Compute the price, one-day change, high and low for each stored symbol and period."""
    return summary.summarise(read_bars(spark, source), periods)


def latest_close(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest date and close for each stored symbol."""
    return get_latest_closes(read_prices(spark, source))


def one_day_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change between the two latest closes for each stored symbol."""
    return price_summary(spark, source, [2]).select(
        "symbol", "price_change", "change_pct"
    )


def period_high_low(
    spark: SparkSession, source: Source, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Return each stored symbol's highest high and lowest low over its latest `period` bars."""
    return price_summary(spark, source, [period]).select(
        "symbol", "period_high", "period_low"
    )


def period_candles(
    spark: SparkSession, source: Source, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate daily bars into candles for long-range charts, weekly and monthly by default."""
    return summary.aggregate_candles(read_bars(spark, source), grains)


def chart_series(spark: SparkSession, source: Source) -> DataFrame:
    """Build the line, volume and candlestick chart points for each dashboard request."""
    return requests.build_chart_points(
        _read_views(spark, source), read_bars(spark, source)
    )


def format_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Format each dashboard request's metric tiles as display text."""
    return requests.build_metric_tiles(
        _read_views(spark, source), read_bars(spark, source)
    )


def requested_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored bars matching each history request's symbol and date range."""
    requests_df = read_table(spark, source, "history_requests")
    return requests.get_requested_bars(requests_df, read_bars(spark, source))


def missing_symbols(spark: SparkSession, source: Source) -> DataFrame:
    """Return history requests with no matching data in the price table, with a reason for each."""
    requests_df = read_table(spark, source, "history_requests")
    return requests.find_unserved_requests(requests_df, read_prices(spark, source))


def backfill_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the requested ranges into the fewest downloads and count the missing days in each."""
    requests_df = read_table(spark, source, "history_requests")
    return requests.merge_ranges(requests_df, read_prices(spark, source))


def _read_views(spark: SparkSession, source: Source) -> DataFrame:
    return requests.normalize_dashboard_views(
        read_table(spark, source, "dashboard_requests")
    )
