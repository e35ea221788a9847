"""Jobs that compute returns, moving averages and trends from the stored bars."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketbars.operators import indicators, trends
from marketbars.operators.bars import split_by_sent_time
from marketbars.operators.indicators import MOVING_AVERAGE_BARS
from marketbars.operators.trends import SWEEP_LENGTHS, TREND_BARS
from marketbars.schemas import BAR_KEY
from marketbars.session import resolve_output_dir
from marketbars.sources.inputs import (
    Source,
    read_bars,
    read_prices,
    get_selection_dir_name,
)
from marketbars.streaming.boards import SymbolBoard
from marketbars.streaming.progress import IncrementalBatch

REFRESH_CUTOFFS = (date(2024, 11, 1), date(2024, 12, 15))


def detect_trends(
    spark: SparkSession,
    source: Source,
    count: int = TREND_BARS,
    average_bars: int = MOVING_AVERAGE_BARS,
) -> DataFrame:
    """Label each symbol's last `count` bars by whether the moving average was rising."""
    return trends.get_recent_trends(read_bars(spark, source), count, average_bars)


def incremental_trend_refresh(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = REFRESH_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the `trends` table, recomputing only symbols with new rows.

    One run per cutoff processes the rows sent before it, and a final run processes the rest. Each
    run checkpoints its position in `progress`, so later calls process only newly arrived rows,
    regardless of send time. `refreshed_in` is the number of the run that last updated a symbol.
    """
    folder = resolve_output_dir(spark, out_dir)
    board = SymbolBoard(folder, "trends", TREND_BARS + MOVING_AVERAGE_BARS)
    checkpoint_dir = f"{folder}/progress/{get_selection_dir_name(source)}"
    intervals = [*(f"before-{cutoff}" for cutoff in sorted(cutoffs)), "rest"]
    runs = zip(intervals, split_by_sent_time(read_prices(spark, source), cutoffs))
    for run_number, (interval, prices) in enumerate(runs, start=1):
        # A checkpoint is only valid for one interval, so its name includes both bounds.
        batch = IncrementalBatch(
            prices, f"{checkpoint_dir}/{'-then-'.join(intervals[:run_number][-2:])}"
        )
        if not batch.is_empty or not board.exists(spark):
            board.update(
                batch.rows,
                f"{uuid4().hex}-{interval}",
                partial(_compute_trends_for_run, run_number),
            )
            batch.mark_as_seen()
    return board.read(spark)


def prev_close(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bar's close and the previous bar's close."""
    return _read_closes_with_columns(
        spark, source, prev_close=indicators.previous_close()
    )


def next_close_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bar's close, with the next bar's close as the forecast `target`."""
    return _read_closes_with_columns(spark, source, target=indicators.next_close())


def daily_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each bar's fractional return, forward-filling missing closes."""
    return indicators.with_filled_returns(
        read_bars(spark, source).select(*BAR_KEY, "close")
    )


def moving_average(
    spark: SparkSession, source: Source, length: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Compute the moving average of the last `length` closes for each bar."""
    return _read_closes_with_columns(
        spark, source, moving_average=indicators.moving_average(length)
    )


def moving_average_delta(
    spark: SparkSession, source: Source, length: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Compute the change in the moving average since the previous bar."""
    return _read_closes_with_columns(
        spark, source, ma_delta=indicators.moving_average_delta(length)
    )


def trend_label(
    spark: SparkSession, source: Source, length: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Label each bar's trend: `Up` if the moving average rose, otherwise `Down`."""
    return _read_closes_with_columns(spark, source, trend=indicators.trend(length))


def moving_average_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the five-bar moving average, its delta and the trend over each symbol's history."""
    return _read_closes_with_columns(
        spark,
        source,
        ma_5=indicators.moving_average(),
        ma_delta=indicators.moving_average_delta(),
        trend=indicators.trend(),
    )


def adjusted_price_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's adjusted closes, falling back to unadjusted closes if it has none."""
    return indicators.adjusted_prices(read_bars(spark, source))


def trend_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Group each symbol's consecutive bars with the same trend into streaks to show reversals."""
    return trends.find_streaks(read_bars(spark, source))


def trend_window_sweep(
    spark: SparkSession, source: Source, lengths: Sequence[int] = SWEEP_LENGTHS
) -> DataFrame:
    """Evaluate how well the trend predicts the next price move for each moving average length."""
    return trends.sweep_window_lengths(read_bars(spark, source), lengths)


def trend_backtest(
    spark: SparkSession, source: Source, average_bars: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Backtest holding only during uptrends against buy-and-hold for each symbol.

    Transaction costs are ignored.
    """
    return trends.backtest(read_bars(spark, source), average_bars)


def _read_closes_with_columns(
    spark: SparkSession, source: Source, **columns: Column
) -> DataFrame:
    return read_bars(spark, source).select(*BAR_KEY, "close").withColumns(columns)


def _compute_trends_for_run(number: int, bars: DataFrame) -> DataFrame:
    return trends.get_recent_trends(bars).withColumn("refreshed_in", lit(number))
