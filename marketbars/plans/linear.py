"""Jobs that train, save, apply and evaluate linear regression forecasting models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from marketbars.functions.display import money_text, percent_text, score_text
from marketbars.functions.numbers import round_half_even
from marketbars.operators import (
    downloads,
    indicators,
    least_squares,
    linear,
    robust,
    saved_models,
)
from marketbars.operators.bars import latest_date, order_key
from marketbars.operators.requests import forecast_ranges
from marketbars.schemas import BAR_KEY, OHLCV
from marketbars.session import resolve_output_dir
from marketbars.sources.inputs import Source, read_bars, read_prices, read_table
from marketbars.sources.tables import FolderTable, KeyedTable

_OUTCOME = ("prediction", "score", "change_pct", "forecast_date")


def linear_forecast(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model per symbol, score it on the latest 20% and forecast the next close.

    Writes `forecasts`, and upserts the models into `models` by symbol.
    """
    folder = resolve_output_dir(spark, out_dir)
    forecasts_df = linear.forecast(read_bars(spark, source))
    forecasts_df = FolderTable(f"{folder}/forecasts").replace(forecasts_df)
    _save_models(linear.filter_fitted(forecasts_df), folder)
    return forecasts_df.select(
        "symbol", "pairs", "status", "slope", "intercept", *_OUTCOME
    )


def download_forecast(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit, score and forecast with a linear model for each ticker in each downloaded frame.

    Writes `forecasts`, and upserts each ticker's model from its latest usable download
    into `models`.
    """
    folder = resolve_output_dir(spark, out_dir)
    forecasts_df = downloads.forecast(read_table(spark, source, "ticker_frames"))
    forecasts_df = FolderTable(f"{folder}/forecasts").replace(forecasts_df)
    _save_latest_models(linear.filter_fitted(forecasts_df), folder, ["download_id"])
    return forecasts_df.select("download_id", "symbol", "pairs", "status", *_OUTCOME)


def requested_forecast(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit, score and forecast with a linear model on each history request's date range.

    Writes `forecasts`, and upserts into `models` each symbol's model from its latest request with
    enough history. Invalid requests and requests without bars get the status `no_data`.
    """
    folder = resolve_output_dir(spark, out_dir)
    requests_df = read_table(spark, source, "history_requests")
    forecasts_df = forecast_ranges(requests_df, read_bars(spark, source))
    forecasts_df = FolderTable(f"{folder}/forecasts").replace(forecasts_df)
    _save_latest_models(
        linear.filter_fitted(forecasts_df), folder, ["requested_at", "request_id"]
    )
    return forecasts_df.select(
        *("request_id", "symbol", "pairs", "status", "prediction", "score"),
        *("last_close", "change_pct", "forecast_date"),
    )


def model_store(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model per stored symbol, upsert it into `models`, and return the full table."""
    return _save_models(
        linear_fit(spark, source), resolve_output_dir(spark, out_dir)
    ).read(spark)


def model_store_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Retrain each symbol's model, keeping the saved model if the history is too short.

    Writes one model per symbol to `current_models` and returns the stored rows.
    """
    existing_df = saved_models.current(read_table(spark, source, "saved_models"))
    model_table = FolderTable(f"{resolve_output_dir(spark, out_dir)}/current_models")
    return model_table.replace(
        saved_models.upsert_models(existing_df, linear_fit(spark, source))
    )


def linear_training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Build the linear model's feature-target pairs with a chronological train/test split."""
    return linear.build_training_set(read_bars(spark, source))


def chronological_split(
    spark: SparkSession, source: Source, test_percent: int = linear.TEST_PERCENT
) -> DataFrame:
    """Label the latest `test_percent` of each symbol's bars as `test` and the rest as `train`."""
    subset = linear.chronological_split(test_percent)
    return read_bars(spark, source).select(*BAR_KEY, "close", subset.alias("subset"))


def linear_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fitted slope and intercept for each symbol with enough history."""
    return _get_fitted_forecasts(spark, source).select("symbol", "slope", "intercept")


def r2_score(spark: SparkSession, source: Source) -> DataFrame:
    """Return each model's R-squared on its test set."""
    return _get_fitted_forecasts(spark, source).select("symbol", "score")


def linear_predict(spark: SparkSession, source: Source) -> DataFrame:
    """Return each model's forecast and the close used as its input."""
    return _get_fitted_forecasts(spark, source).select(
        "symbol", "input_close", "prediction"
    )


def forecast_change_pct(spark: SparkSession, source: Source) -> DataFrame:
    """Return each forecast's percentage change from the latest close."""
    return _get_fitted_forecasts(spark, source).select(
        "symbol", "last_close", "prediction", "change_pct"
    )


def next_forecast_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each forecast's date, which is the calendar day after the symbol's latest bar."""
    return _get_fitted_forecasts(spark, source).select(
        "symbol", "last_date", "forecast_date"
    )


def round_outputs(spark: SparkSession, source: Source) -> DataFrame:
    """Round each forecast and score to two decimals and format the display text for its tiles."""
    prediction = col("prediction")
    score = col("score")
    return _get_fitted_forecasts(spark, source).select(
        "symbol",
        round_half_even(prediction).alias("prediction"),
        round_half_even(score).alias("score"),
        money_text(prediction).alias("prediction_text"),
        percent_text(col("change_pct")).alias("change_pct_text"),
        score_text(score).alias("score_text"),
    )


def history_with_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Append each symbol's forecast point to its historical closes for the prediction chart."""
    return linear.history_with_forecast(read_bars(spark, source))


def forecast_ranking(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """Return the top `count` currently traded symbols by forecast change, with their trend."""
    as_of_date = latest_date(read_prices(spark, source))
    return linear.rank_by_forecast_change(read_bars(spark, source), as_of_date, count)


def recursive_forecast(
    spark: SparkSession, source: Source, steps: int = 10
) -> DataFrame:
    """Forecast `steps` bars ahead for each symbol, using earlier predictions as model inputs."""
    return linear.forecast_recursively(read_bars(spark, source), steps)


def linear_vs_naive(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each symbol's model with a naive baseline that predicts an unchanged close."""
    return linear.compare_to_naive_baseline(read_bars(spark, source))


def linear_walk_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Run a walk-forward backtest, refitting each model daily on the data available at the time."""
    return linear.walk_forward_forecast(read_bars(spark, source))


def saved_model_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each saved model's error over the days on which it was the active model."""
    return saved_models.compute_model_drift(
        read_table(spark, source, "saved_models"), read_bars(spark, source)
    )


def robust_linear_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each symbol's model by least absolute error to limit the effect of erroneous closes."""
    return robust.fit(read_bars(spark, source))


def linear_fit_multi(
    spark: SparkSession,
    source: Source,
    features: Sequence[str] = OHLCV,
    label: str = "next_close",
) -> DataFrame:
    """Fit one least-squares model across all symbols and score it on each symbol's latest 20%.

    Features and label may be any bar value column, `prev_close`, `ma_5` or `next_close`.
    """
    derived_columns = {
        "prev_close": indicators.previous_close(),
        "ma_5": indicators.moving_average(),
        "next_close": indicators.next_close(),
    }
    bars_df = read_bars(spark, source).withColumns(derived_columns)
    return least_squares.fit_and_score(bars_df, features, label)


def _get_fitted_forecasts(spark: SparkSession, source: Source) -> DataFrame:
    return linear.filter_fitted(linear.forecast(read_bars(spark, source)))


def _save_models(models_df: DataFrame, folder: str) -> KeyedTable:
    model_table = KeyedTable(f"{folder}/models", key=["symbol"])
    model_table.upsert(models_df.select("symbol", "slope", "intercept"))
    return model_table


def _save_latest_models(
    models_df: DataFrame, folder: str, order: Sequence[str]
) -> None:
    """Upsert each symbol's latest model by `order`, keeping the stored model if it is newer."""
    model_table = KeyedTable(f"{folder}/models", key=["symbol"])
    columns = ["slope", "intercept", *order]
    candidates_df = model_table.with_current_rows(models_df.select("symbol", *columns))
    latest_exprs = (max_by(name, order_key(order)).alias(name) for name in columns)
    model_table.upsert(candidates_df.groupBy("symbol").agg(*latest_exprs))
