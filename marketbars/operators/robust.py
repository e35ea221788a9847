"""Least absolute deviations (LAD) regression, which is robust to outliers in the close price."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from marketbars.operators import linear
from marketbars.operators.kernels import (
    apply_kernel,
    repartition_by_symbol,
    collect_rows_by_date,
)

_POINT_COLUMNS = ("prev_close", "target")
_BISECTION_STEPS = 70
_MAX_ARCSINH_SLOPE = np.arcsinh(1e100)


def fit(bars: DataFrame) -> DataFrame:
    """Fit a linear model per symbol that minimizes mean absolute error on its training pairs."""
    is_training = col("subset") == linear.TRAIN
    model = apply_kernel(
        lambda points, _: fit_lad_regression(*points.T), col("points"), _POINT_COLUMNS
    )
    model_fields = ("slope", "intercept", "train_mae")
    return (
        linear.build_training_set(repartition_by_symbol(bars))
        .groupBy("symbol")
        .agg(
            count_if(is_training).alias("train_pairs"),
            collect_rows_by_date(_POINT_COLUMNS, is_training).alias("points"),
        )
        .withColumn("line", model)
        .select(
            "symbol",
            "train_pairs",
            *(col("line")[i].alias(name) for i, name in enumerate(model_fields)),
        )
    )


def fit_lad_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the slope, intercept and mean absolute error of the LAD fit.

    For any slope, the optimal intercept is the median residual, and the loss is the sum of the
    upper half of the residuals minus that of the lower half. The loss is convex in the slope and
    decreases while the upper half has the larger sum of x, so bisection finds its minimum.
    Bisecting on arcsinh(slope) gives steep and flat lines the same precision.
    """
    half, x_centered = len(x) // 2, x - np.median(x)
    low = -_MAX_ARCSINH_SLOPE
    high = _MAX_ARCSINH_SLOPE
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        x_by_residual = x_centered[np.argpartition(y - np.sinh(mid) * x_centered, half)]
        neg_gradient = x_by_residual[len(x) - half :].sum() - x_by_residual[:half].sum()
        if neg_gradient == 0:
            break
        low, high = (mid, high) if neg_gradient > 0 else (low, mid)
    slope = np.sinh(mid)
    intercept = np.median(y - slope * x)
    return np.array([slope, intercept, np.abs(intercept + slope * x - y).mean()])
