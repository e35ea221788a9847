"""Aggregates for simple linear regression. Missing observations must have both x and y null."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from marketbars.functions.numbers import is_constant

_MATCH_TOLERANCE = 1e-9


def fit_line(
    x: Column, y: Column, window: WindowSpec | None = None
) -> dict[str, Column]:
    """Fit a least-squares `slope` and `intercept` per group or window. Constant `x` has slope 0."""
    aggs = (F.min(x), F.max(x), avg(x), avg(y), regr_slope(y, x))
    min_x, max_x, mean_x, mean_y, slope = (
        agg.over(window) if window else agg for agg in aggs
    )
    slope = when(min_x == max_x, 0.0).otherwise(slope)
    return {"slope": slope, "intercept": mean_y - slope * mean_x}


def r2_score(x: Column, y: Column, slope: Column, intercept: Column) -> Column:
    """Compute R-squared (1 - SS_res / SS_tot) for the given slope and intercept.

    The score can be negative, unlike Spark's `regr_r2`, which refits the line. A constant `y`
    scores 1 if the predictions match it and 0 otherwise. Per-row residuals are not needed, so the
    coefficients can come from the same aggregation.
    """
    bias, error_at_min, error_at_max = (
        intercept + slope * x_value - avg(y) for x_value in (avg(x), F.min(x), F.max(x))
    )
    explained = 2 * slope * covar_pop(x, y) - slope * slope * var_pop(x) - bias * bias
    is_perfect_fit = (
        greatest(F.abs(error_at_min), F.abs(error_at_max)) <= _MATCH_TOLERANCE
    )
    score = try_divide(explained, var_pop(y))
    return when(is_constant(y), is_perfect_fit.cast("double")).otherwise(score)
