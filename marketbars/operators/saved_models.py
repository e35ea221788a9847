"""Selection, upserts, scoring and drift monitoring for linear models saved by earlier runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    last,
    max_by,
    struct,
    when,
)

from marketbars.functions.dates import utc_day
from marketbars.functions.numbers import forecast_change_pct
from marketbars.operators.linear import predict_at, with_pairs
from marketbars.operators.skew import salted_join


def current(saved_models: DataFrame) -> DataFrame:
    """Return the latest saved model for each symbol."""
    return (
        saved_models.groupBy("symbol")
        .agg(_latest_saved_model())
        .select("symbol", "model.*")
    )


def upsert_models(existing_df: DataFrame, trained_df: DataFrame) -> DataFrame:
    """Upsert newly trained models by symbol, setting `origin` to `trained` or `kept`."""
    coefs = struct("slope", "intercept")
    joined_df = existing_df.select(
        "symbol", col("model_id").alias("old_model_id"), coefs.alias("old")
    ).join(trained_df.select("symbol", coefs.alias("new")), "symbol", "full")
    origin = when(col("new").isNull(), "kept").otherwise("trained")
    return joined_df.withColumn("line", coalesce("new", "old")).select(
        "symbol", "line.*", origin.alias("origin"), "old_model_id"
    )


def score(prices: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the close two bars ahead of each row. Rows without a model get null predictions."""
    prediction = predict_at(col("close"))
    return salted_join(prices, models, ["symbol"], ["seq"], "left").select(
        *("seq", "symbol", "date", "close", "model_id"),
        prediction.alias("prediction"),
        forecast_change_pct(prediction, col("close")).alias("change_pct"),
    )


def compute_model_drift(saved_models: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each saved model's error on the pairs dated while it was active.

    A model takes effect on the UTC day after it is saved. Only the last save of a day does, so a
    symbol's timeline has at most one model and one pair per date, regardless of save frequency.
    """
    effective_date = date_add(utc_day(col("saved_at")), 1).alias("date")
    activations = saved_models.groupBy("symbol", effective_date).agg(
        _latest_saved_model()
    )
    pairs = (
        with_pairs(bars)
        .filter("is_pair")
        .select("symbol", "date", "prev_close", "target")
    )
    as_of_window = Window.partitionBy("symbol").orderBy("date")
    error = predict_at(col("prev_close")) - col("target")
    metrics_df = (
        pairs.unionByName(activations, allowMissingColumns=True)
        .withColumn("model", last("model", ignorenulls=True).over(as_of_window))
        .filter(col("target").isNotNull() & col("model").isNotNull())
        .select("model.*", "prev_close", "target")
        .groupBy("model_id")
        .agg(
            count("*").alias("pairs"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
        )
    )
    return (
        saved_models.select("model_id", "symbol")
        .join(metrics_df, "model_id", "left")
        .fillna({"pairs": 0})
    )


def _latest_saved_model() -> Column:
    model = struct("model_id", "slope", "intercept")
    return max_by(model, struct("saved_at", "model_id")).alias("model")
