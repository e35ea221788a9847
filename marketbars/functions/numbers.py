"""Numeric helpers. NaN, infinity and division by zero all map to null, the only missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse text as a finite double, or return null. A plain cast would also accept '1d'."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def whole_number(number: Column) -> Column:
    """Cast a double to bigint, returning null if it has a fractional part or would overflow."""
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return when(in_range & (number == rint(number)), number.try_cast("bigint"))


def relative_change(value: Column, base: Column) -> Column:
    """Return the change from `base` to `value` as a fraction of `base`."""
    return try_divide(value, base) - 1


def forecast_change_pct(prediction: Column, current_price: Column) -> Column:
    """Return the percentage change from the current price to the prediction."""
    return try_divide(prediction - current_price, current_price) * 100


def round_half_even(number: Column, places: int = 2) -> Column:
    """Round half to even by scaling in double precision.

    Spark's `bround` uses the decimal representation instead, so it rounds 1.015 to 1.02 even though
    the underlying double is below the midpoint.
    """
    scale = 10.0**places
    return rint(number * scale) / scale


def is_constant(number: Column) -> Column:
    """Return whether all values in a group are equal. Exact, unlike a zero-variance check."""
    return F.min(number) == F.max(number)
