"""Return profiles: each symbol's recent returns as a standardized vector for similarity search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from marketbars.functions.columns import evaluate_once
from marketbars.functions.numbers import finite, is_constant, round_half_even
from marketbars.functions.vectors import norm
from marketbars.operators import indicators

PROFILE_DAYS = 30
MIN_RETURNS = 20
_DECIMALS = 12


def build_return_profiles(
    bars: DataFrame, days: int = PROFILE_DAYS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Standardize each symbol's returns on the latest market dates to zero mean and unit variance.

    Missing returns are treated as 0. Symbols with too few `return_days` or with constant returns
    are excluded. The mean element-wise product of two profiles is their correlation. Values are
    rounded to remove floating-point noise, so that duplicate profiles compare as equal.
    """
    latest_dates = (
        indicators.filter_positive_closes(bars)
        .select("date")
        .distinct()
        .orderBy(desc("date"))
        .limit(days)
    )
    dates = latest_dates.agg(sort_array(collect_list("date"))).scalar()
    daily_return = col("daily_return")
    centred = col("centred")
    mean = col("sum") / size("dates")
    deviations = transform("dates", lambda day: zeroifnull(col("by_date")[day]) - mean)
    profile = transform(
        centred, lambda value: round_half_even(value / col("deviation"), _DECIMALS)
    )
    return (
        indicators.compute_returns(bars)
        .filter(col("date") >= get(dates, 0))
        .groupBy("symbol")
        .agg(
            count("*").alias("return_days"),
            F.sum(daily_return).alias("sum"),
            is_constant(daily_return).alias("is_flat"),
            map_from_entries(collect_list(struct("date", daily_return))).alias(
                "by_date"
            ),
        )
        .filter((col("return_days") >= min_returns) & ~col("is_flat"))
        .withColumn("dates", dates)
        .withColumn("centred", evaluate_once(deviations))
        .withColumn("deviation", evaluate_once(norm(centred) / sqrt(size(centred))))
        .filter(finite(col("deviation")) > 0)
        .select("symbol", "return_days", profile.alias("profile"))
    )
