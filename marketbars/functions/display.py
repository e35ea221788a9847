"""Format numbers for the dashboard. Missing values return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, when

from marketbars.functions.numbers import finite, round_half_even


def _format_fixed_point(number: Column, places: int) -> Column:
    rounded = finite(round_half_even(F.abs(number), places))
    sign = when(number < 0, "-").otherwise("")
    return when(
        rounded.isNotNull(), concat(sign, format_string(f"%.{places}f", rounded))
    )


def money_text(amount: Column) -> Column:
    """Format an amount as '$12.34' or '$-1.50'. Negatives that round to zero keep their sign."""
    return concat(lit("$"), _format_fixed_point(amount, 2))


def percent_text(percent: Column) -> Column:
    """Format a percentage as '1.23%' or '-0.40%'."""
    return concat(_format_fixed_point(percent, 2), lit("%"))


def score_text(score: Column) -> Column:
    """Format a model score as a percentage, e.g. 0.987 as '98.7%'."""
    return concat(_format_fixed_point(score * 100, 1), lit("%"))
