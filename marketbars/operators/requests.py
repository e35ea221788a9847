"""Queries that serve history page and dashboard requests.

Requests are heavily skewed towards a few symbols, so every join here is salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    nth_value,
    row_number,
    when,
)

from marketbars.functions.display import money_text, percent_text, score_text
from marketbars.functions.numbers import relative_change
from marketbars.operators import forest, linear
from marketbars.operators.bars import (
    LOOKBACK_BARS,
    SeriesSpec,
    filter_date_range,
    in_date_range,
    drop_null_keys,
    get_recent_bars,
    stored_days,
)
from marketbars.operators.calendar import trading_days_before
from marketbars.operators.skew import SALT, salted_fanout_join, salted_join
from marketbars.operators.summary import DEFAULT_PERIOD, LONGEST_PERIOD, SHORTEST_PERIOD
from marketbars.schemas import BAR_COLUMNS, OHLC, OHLCV

_RANGE_KEY = ("symbol", "start_date", "end_date")
_SALTED_SERIES = SeriesSpec(key=("symbol", SALT), order="date")


def get_requested_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each request's bars, numbered chronologically in `bar_no`."""
    joined = salted_fanout_join(
        requests.filter(_is_valid_request()), bars, ["symbol"], ["request_id"]
    )
    in_range = filter_date_range(joined, col("start_date"), col("end_date"))
    # Including the join key lets the window reuse the join's partitioning and avoid a shuffle.
    request_window = Window.partitionBy("symbol", SALT, "request_id").orderBy("date")
    bar_no = row_number().over(request_window).cast("bigint")
    return in_range.select("request_id", bar_no.alias("bar_no"), *BAR_COLUMNS)


def forecast_ranges(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each request to the `linear.forecast` for its date range, or mark it `no_data`.

    Ranges are deduplicated, so each is fitted only once.
    """
    ranges = requests.filter(_is_valid_request()).select(*_RANGE_KEY).distinct()
    joined = salted_fanout_join(ranges, bars, ["symbol"], ["start_date", "end_date"])
    in_range = filter_date_range(joined, col("start_date"), col("end_date"))
    forecasts = linear.forecast(
        in_range, series=SeriesSpec(key=(*_RANGE_KEY, SALT), order="date")
    )
    return (
        salted_join(requests, forecasts.drop(SALT), _RANGE_KEY, ["request_id"], "left")
        .withColumn("last_close", when(col("status") == "ok", col("last_close")))
        .fillna({"pairs": 0, "status": "no_data"})
    )


def find_unserved_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return requests with no data: `invalid_request`, `unknown_symbol` or `no_bars_in_range`."""
    dates = (
        drop_null_keys(prices).groupBy("symbol").agg(collect_set("date").alias("dates"))
    )
    has_bars_in_range = exists(
        "dates", lambda day: in_date_range(day, col("start_date"), col("end_date"))
    )
    reason = (
        when(~coalesce(_is_valid_request(), lit(False)), "invalid_request")
        .when(col("dates").isNull(), "unknown_symbol")
        .when(~has_bars_in_range, "no_bars_in_range")
    )
    return (
        salted_join(requests, dates, ["symbol"], ["request_id"], "left")
        .select("request_id", "symbol", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def merge_ranges(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Merge each symbol's overlapping or adjacent ranges and count stored and missing days."""
    valid_requests = requests.filter(_is_valid_request())
    boundary_dates = valid_requests.select(
        explode(array("start_date", "end_date")).alias("date")
    )
    calendar = trading_days_before(boundary_dates, prices)
    trading_days = col("before_end") - col("before_start")
    return (
        _ranges_with_stored_days(valid_requests, prices)
        .join(broadcast(calendar.toDF("start_date", "before_start")), "start_date")
        .join(broadcast(calendar.toDF("end_date", "before_end")), "end_date")
        .select(
            *("symbol", "start_date", "end_date", "requests", "stored_days"),
            (trading_days - col("stored_days")).alias("missing_days"),
        )
    )


def _ranges_with_stored_days(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Merge ranges and count stored days in one sweep per symbol, at most two rows per date."""
    range_starts = requests.groupBy("symbol", col("start_date").alias("date")).agg(
        F.max("end_date").alias("end_date"), count("*").alias("requests")
    )
    timeline = range_starts.unionByName(stored_days(prices), allowMissingColumns=True)
    is_start = col("requests").isNotNull()
    day = col("date")
    prev_max_end = col("reach")
    symbol_window = Window.partitionBy("symbol").orderBy(day, is_start.desc())
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        timeline.withColumn("reach", F.max("end_date").over(preceding_window))
        .filter(is_start | (day < prev_max_end))
        .withColumn(
            "range_no",
            count_if(prev_max_end.isNull() | (day > prev_max_end)).over(symbol_window),
        )
        .groupBy("symbol", "range_no")
        .agg(
            F.min(day).alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("requests").alias("requests"),
            count_if(~is_start).alias("stored_days"),
        )
    )


def normalize_dashboard_views(requests: DataFrame) -> DataFrame:
    """Apply defaults to `period` and `show_volume`, clamp `period` and deduplicate the views."""
    requested_period = coalesce("days_to_show", lit(DEFAULT_PERIOD))
    period = least(
        greatest(requested_period, lit(SHORTEST_PERIOD)), lit(LONGEST_PERIOD)
    )
    show_volume = coalesce("show_volume", lit(True))
    settings = period.alias("period"), show_volume.alias("show_volume")
    return requests.select("view_id", "symbol", *settings).distinct()


def build_forecast_tiles(
    views: DataFrame, bars: DataFrame, tree_count: int = forest.TREES
) -> DataFrame:
    """Return each view's random forest forecast from its displayed bars, up to `LOOKBACK_BARS`.

    Views with the same symbol and period share one model.
    """
    views = views.withColumn("period", least("period", lit(LOOKBACK_BARS)))
    forecasts = forest.forecast_by_period(bars, views, tree_count)
    predicted = col("predicted_close")
    return (
        salted_join(views, forecasts, ["symbol", "period"], ["view_id"], "left")
        .fillna({"train_rows": 0, "status": "no_data"})
        .select(
            *(
                "view_id",
                "symbol",
                "train_rows",
                "status",
                "last_close",
                predicted,
                "accuracy",
            ),
            money_text(predicted).alias("predicted_text"),
            percent_text(relative_change(predicted, col("last_close")) * 100).alias(
                "change_pct_text"
            ),
            score_text(col("accuracy")).alias("accuracy_text"),
        )
    )


def build_chart_points(views: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars in each view's period, numbered chronologically in `point_no`."""
    return _join_period_bars(views, bars, ("date", *OHLCV)).select(
        *("view_id", "point_no", "symbol", "date", *OHLC),
        when(col("show_volume"), col("volume")).alias("volume"),
    )


def build_metric_tiles(views: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each view's price, one-day change and period high and low as display text."""
    running_window = _SALTED_SERIES.newest_first().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    metrics = (
        first("close").over(running_window).alias("last"),
        nth_value("close", 2).over(running_window).alias("previous"),
        F.max("high").over(running_window).alias("period_high"),
        F.min("low").over(running_window).alias("period_low"),
    )
    period_starts = _join_period_bars(views, bars, metrics).filter(col("point_no") == 1)
    last_close = col("last")
    prev_close = col("previous")
    return period_starts.select(
        "view_id",
        "symbol",
        money_text(last_close).alias("price_text"),
        money_text(last_close - prev_close).alias("change_text"),
        percent_text(relative_change(last_close, prev_close) * 100).alias(
            "change_pct_text"
        ),
        money_text(col("period_high")).alias("high_text"),
        money_text(col("period_low")).alias("low_text"),
    )


def _join_period_bars(
    views: DataFrame, bars: DataFrame, value_cols: Sequence[str | Column]
) -> DataFrame:
    """Join each view to the `value_cols` of each bar in its period; the oldest has `point_no` 1.

    The bars are salted before they are ranked, so the ranking and join share a shuffle and a sort.
    """

    def select_recent_bars(salted_bars: DataFrame) -> DataFrame:
        bar_count = (
            count("*").over(Window.partitionBy(*_SALTED_SERIES.key)).alias("bar_count")
        )
        recent_bars = get_recent_bars(salted_bars, LONGEST_PERIOD, _SALTED_SERIES)
        return recent_bars.select(
            *_SALTED_SERIES.key, "recency", bar_count, *value_cols
        )

    joined = salted_fanout_join(
        views, bars, ["symbol"], ["view_id"], prepare=select_recent_bars
    )
    point_no = least("period", "bar_count") - col("recency") + 1
    return joined.filter(col("recency") <= col("period")).withColumn(
        "point_no", point_no
    )


def _is_valid_request() -> Column:
    """Return whether a history request has a symbol and a date range of at least one day."""
    return col("symbol").isNotNull() & (col("start_date") < col("end_date"))
