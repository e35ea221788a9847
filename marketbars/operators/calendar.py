"""Trading calendar derived from the dates on which any symbol has a row.

A table with one row per date stays small regardless of symbol count or data volume (36,525 rows
per century). These are the only tables this library sorts in a single task.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, row_number

from marketbars.operators.bars import BY_SYMBOL, drop_null_keys, stored_days


def cumulative_day_window(date_column: str = "date") -> WindowSpec:
    """Return an unpartitioned cumulative window for a table with at most one row per day."""
    return Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def trading_days(prices: DataFrame) -> DataFrame:
    """Return the distinct dates of rows with a non-null symbol and date."""
    return drop_null_keys(prices).select("date").distinct()


def trading_days_before(dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Count prior trading days as `days_before` for each date in `dates` and each trading day."""
    calendar = trading_days(prices).withColumn("trades", lit(1))
    all_days = calendar.unionByName(dates.withColumn("trades", lit(0)))
    days_before = F.sum("trades").over(cumulative_day_window()) - col("trades")
    return (
        all_days.groupBy("date")
        .agg(F.max("trades").alias("trades"))
        .select("date", days_before.alias("days_before"))
    )


def missing_days(prices: DataFrame) -> DataFrame:
    """Return the trading days missing between each symbol's first and last date."""
    day_number = row_number().over(Window.orderBy("date"))
    calendar = broadcast(trading_days(prices).withColumn("day_no", day_number))
    return (
        stored_days(prices)
        .join(calendar, "date")
        .withColumn("next_no", lead("day_no").over(BY_SYMBOL.oldest_first()))
        .filter("next_no > day_no + 1")
        .selectExpr("symbol", "explode(sequence(day_no + 1, next_no - 1)) AS day_no")
        .join(calendar, "day_no")
        .drop("day_no")
    )


def gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of consecutive missing trading days within each symbol's history."""
    date_window = Window.orderBy("date")
    calendar = trading_days(prices).select(
        "date",
        row_number().over(date_window).cast("bigint").alias("day_no"),
        lag("date").over(date_window).alias("day_before"),
        lead("date").over(date_window).alias("day_after"),
    )
    symbol_window = BY_SYMBOL.oldest_first()
    return (
        stored_days(prices)
        .join(broadcast(calendar), "date")
        .select(
            "symbol",
            lag("day_after").over(symbol_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(symbol_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )
