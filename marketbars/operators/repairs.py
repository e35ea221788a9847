"""Fill gaps in price histories so that row-based windows do not skip trading days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last, lit, when

from marketbars.operators.bars import BY_SYMBOL
from marketbars.schemas import BAR_COLUMNS, BAR_KEY, OHLC


def fill_gaps(bars: DataFrame, missing: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Add a bar for each `missing` symbol and date, and label every bar with its `origin`.

    A missing day uses its `downloaded` bar if there is one. Otherwise it is marked `carried`, with
    zero volume and prices forward-filled from the last known close and adjusted close.
    """
    backfill_bars = downloaded.select(*BAR_COLUMNS, lit("download").alias("origin"))
    gap_bars = missing.join(backfill_bars, [*BAR_KEY], "left").fillna(
        {"origin": "carried"}
    )
    all_bars = bars.select(*BAR_COLUMNS, lit("stored").alias("origin")).unionByName(
        gap_bars
    )

    last_close, last_adj_close = (
        last(name, ignorenulls=True).over(BY_SYMBOL.so_far())
        for name in ("close", "adj_close")
    )
    fill_values = {
        **dict.fromkeys(OHLC, last_close),
        "adj_close": last_adj_close,
        "volume": lit(0),
    }
    needs_fill = col("origin") == "carried"
    return all_bars.withColumns(
        {
            name: when(needs_fill, value).otherwise(col(name))
            for name, value in fill_values.items()
        }
    )
