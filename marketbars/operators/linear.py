"""Linear regression forecasts, fitted for all symbols at once with built-in Spark aggregates.

A *pair* is a complete bar whose previous and next bars both have a close. The model predicts the
next close (`target`) from the previous one (`prev_close`), so its horizon is two bars. Forecasting
the bar after the latest therefore uses the last pair's close, normally the second-latest.

All steps share the same partitioning by symbol, so together they need only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from marketbars.functions.columns import all_not_null
from marketbars.functions.dates import next_forecast_date
from marketbars.functions.numbers import forecast_change_pct, relative_change
from marketbars.functions.regression import fit_line, r2_score
from marketbars.operators import indicators
from marketbars.operators.bars import (
    BY_SYMBOL,
    MIN_HISTORY,
    SeriesSpec,
    history_status,
    is_complete,
)

TRAIN, TEST = "train", "test"
TEST_PERCENT = 20


def is_pair() -> Column:
    """Return whether a bar is complete and has a non-null `prev_close` and `target`."""
    return is_complete() & all_not_null("prev_close", "target")


def with_pairs(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add `prev_close`, `target` and `is_pair` to every bar."""
    shifts = {"prev_close": lag("close"), "target": lead("close")}
    shifted_cols = {
        name: shift.over(series.oldest_first()) for name, shift in shifts.items()
    }
    return bars.withColumns(shifted_cols).withColumn("is_pair", is_pair())


def chronological_split(test_percent: int = TEST_PERCENT) -> Column:
    """Label the latest `test_percent` of a symbol's rows (rounded up) `test`, the rest `train`."""
    row_num = row_number().over(BY_SYMBOL.oldest_first())
    return _split_label(row_num, count("*").over(BY_SYMBOL.whole()), test_percent)


def pair_split_label(position: Column, total: Column) -> Column:
    """Return the split label of pair `position` of `total`; null for non-pairs and short series."""
    return when(
        col("is_pair") & (total >= MIN_HISTORY),
        _split_label(position, total, TEST_PERCENT),
    )


def _split_label(position: Column, total: Column, test_percent: int) -> Column:
    return when(position <= total - ceil(total * test_percent / 100), TRAIN).otherwise(
        TEST
    )


def with_train_test_split(bars: DataFrame, series: SeriesSpec = BY_SYMBOL) -> DataFrame:
    """Add the `with_pairs` columns and each pair's train/test label as `subset`."""
    pair_count = count_if("is_pair")
    subset = pair_split_label(
        pair_count.over(series.so_far()), pair_count.over(series.whole())
    )
    return with_pairs(bars, series).withColumn("subset", subset)


def build_training_set(bars: DataFrame) -> DataFrame:
    """Return the chronologically split pairs of every symbol with enough history."""
    return (
        with_train_test_split(bars)
        .filter(col("subset").isNotNull())
        .select("symbol", "date", "close", "prev_close", "target", "subset")
    )


def predict_at(x: Column) -> Column:
    """Return the prediction at `x` using the row's `slope` and `intercept`."""
    return col("intercept") + col("slope") * x


def with_coefficients(bars: DataFrame) -> DataFrame:
    """Apply `with_train_test_split` and add `slope` and `intercept` fitted on the training set."""
    return with_train_test_split(bars).withColumns(
        fit_line(*_xy_for_split(TRAIN), BY_SYMBOL.whole())
    )


def _xy_for_split(subset: str) -> tuple[Column, Column]:
    in_subset = col("subset") == subset
    return when(in_subset, col("prev_close")), when(in_subset, col("target"))


def forecast(
    bars: DataFrame, extra_aggs: Sequence[Column] = (), series: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return one row per series with its coefficients, test score, forecast and any `extra_aggs`.

    A series with too few pairs has only its `pairs`, `status`, `last_date` and `last_close`.
    """
    latest_aggs = (
        max_by("close", "date").alias("last_close"),
        F.max("date").alias("last_date"),
    )
    return forecast_from_splits(
        with_train_test_split(bars, series),
        series.key,
        "date",
        [*latest_aggs, *extra_aggs],
    )


def forecast_from_splits(
    bars: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Fit, score and forecast in one aggregation.

    `extra_aggs` must provide `last_close` and `last_date`.
    """
    coefficients = fit_line(*_xy_for_split(TRAIN))
    fitted = bars.groupBy(*key_cols).agg(
        count_if("is_pair").alias("pairs"),
        *(value.alias(name) for name, value in coefficients.items()),
        max_by("close", when(col("subset") == TEST, col(order_col))).alias(
            "input_close"
        ),
        r2_score(*_xy_for_split(TEST), **coefficients).alias("score"),
        *extra_aggs,
    )
    has_min_history = col("pairs") >= MIN_HISTORY
    prediction = predict_at(col("input_close"))
    return fitted.withColumns(
        {
            "status": history_status(has_min_history),
            "prediction": prediction,
            "change_pct": forecast_change_pct(prediction, col("last_close")),
            "forecast_date": when(
                has_min_history, next_forecast_date(col("last_date"))
            ),
        }
    )


def filter_fitted(forecasts: DataFrame) -> DataFrame:
    """Keep only the forecasts of series with enough history to fit a model."""
    return forecasts.filter(col("pairs") >= MIN_HISTORY)


def history_with_forecast(bars: DataFrame) -> DataFrame:
    """Return every close as a `history` point, plus the symbol's `forecast` point if it has one.

    The forecast is exploded from the latest bar, avoiding the second scan a union would need.
    """
    symbol_window = BY_SYMBOL.whole()
    input_close = max_by("close", when(col("subset") == TEST, col("date"))).over(
        symbol_window
    )
    is_latest = col("date") == F.max("date").over(symbol_window)
    history_point = struct(
        "date", col("close").alias("price"), lit("history").alias("kind")
    )
    forecast_point = struct(
        next_forecast_date(col("date")).alias("date"),
        predict_at(col("input_close")).alias("price"),
        lit("forecast").alias("kind"),
    )
    points = when(col("input_close").isNull(), array(history_point)).otherwise(
        array(history_point, forecast_point)
    )
    return (
        with_coefficients(bars)
        .withColumn("input_close", when(is_latest, input_close))
        .select("symbol", inline(points))
    )


def rank_by_forecast_change(
    bars: DataFrame, current_date: Column, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` symbols traded on `current_date` with the highest forecast change."""
    bars_with_delta = bars.withColumn("delta", indicators.moving_average_delta())
    latest_trend = indicators.trend_label(max_by("delta", "date") > 0).alias("trend")
    change_pct = relative_change(col("prediction"), col("last_close")) * 100
    output_cols = ("symbol", "last_close", "prediction", "change_pct", "trend")
    top_symbols = (
        filter_fitted(forecast(bars_with_delta, [latest_trend]))
        .filter((col("last_date") == current_date) & (col("last_close") > 0))
        .withColumns({"change_pct": change_pct, "shortfall": -F.round(change_pct, 6)})
        .orderBy("shortfall", "symbol")
        .limit(top_n)
        .agg(
            sort_array(collect_list(struct("shortfall", *output_cols))).alias("leaders")
        )
    )
    return top_symbols.select(posexplode("leaders")).select(
        (col("pos") + 1).alias("place"), *(f"col.{name}" for name in output_cols)
    )


def forecast_recursively(bars: DataFrame, steps: int = 10) -> DataFrame:
    """Forecast `steps` bars ahead, predicting each from the value two steps earlier."""
    second_latest_close = max_by("prev_close", "date").alias("second_close")
    price_path = aggregate(
        sequence(lit(1), lit(steps)),
        array("second_close", "last_close"),
        lambda closes, _: array_append(closes, predict_at(element_at(closes, -2))),
    )
    return (
        filter_fitted(forecast(bars, [second_latest_close]))
        .filter(all_not_null("second_close", "last_close"))
        .select(
            "symbol",
            posexplode(F.slice(price_path, 3, steps)).alias("step", "prediction"),
        )
        .withColumn("step", col("step") + 1)
    )


def compare_to_naive_baseline(bars: DataFrame) -> DataFrame:
    """Compute test MAE and RMSE per symbol for the model and a baseline that repeats the close."""
    predictions = {"model": predict_at(col("prev_close")), "naive": col("close")}
    metrics = []
    for name, prediction in predictions.items():
        error = prediction - col("target")
        metrics.append(avg(F.abs(error)).alias(f"{name}_mae"))
        metrics.append(sqrt(avg(error * error)).alias(f"{name}_rmse"))
    test_set = with_coefficients(bars).filter(col("subset") == TEST)
    return test_set.groupBy("symbol").agg(count("*").alias("test_pairs"), *metrics)


def walk_forward_forecast(bars: DataFrame) -> DataFrame:
    """Forecast each pair with a model fitted on all earlier pairs.

    The window is expanding, so Spark updates the fit incrementally instead of recomputing it.
    """
    expanding_window = BY_SYMBOL.earlier()
    x, y = col("prev_close"), col("target")
    return (
        with_pairs(bars)
        .filter("is_pair")
        .withColumns(
            {
                **fit_line(x, y, expanding_window),
                "train_pairs": count("*").over(expanding_window),
            }
        )
        .filter(col("train_pairs") >= MIN_HISTORY)
        .select(
            "symbol",
            "date",
            "train_pairs",
            predict_at(x).alias("prediction"),
            y.alias("actual"),
        )
    )
