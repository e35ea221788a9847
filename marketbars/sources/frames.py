"""Flatten downloaded frames that have two-level `(field, ticker)` column labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exists,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from marketbars.functions.columns import index_of, let
from marketbars.functions.numbers import finite, whole_number
from marketbars.schemas import BAR_COLUMNS, BAR_VALUES, WIRE_TO_STORED_NAMES


def flatten(frames_df: DataFrame) -> DataFrame:
    """Flatten each frame row into one bar per ticker, without a shuffle."""
    exploded_df = explode_by_ticker(frames_df, label_cells(col("cells")), BAR_VALUES)
    bars_df = exploded_df.withColumn("volume", whole_number(col("volume")))
    return bars_df.select("download_id", "row_no", *BAR_COLUMNS)


def find_downloads_without_tickers(frames_df: DataFrame) -> DataFrame:
    """Return the downloads that have no tickers, and therefore no bars, with their row counts."""
    has_ticker = exists("cells", lambda cell: cell["ticker"].isNotNull())
    counts = count("*").alias("frame_rows"), count_if(has_ticker).alias("usable_rows")
    return (
        frames_df.groupBy("download_id")
        .agg(*counts)
        .filter("usable_rows = 0")
        .drop("usable_rows")
    )


def label_cells(
    cells: Column, columns_by_field: Mapping[str, str] = WIRE_TO_STORED_NAMES
) -> Column:
    """Drop cells without a ticker and map each field to its target `column` (null if unmapped)."""
    column_map = create_map(
        *(lit(name) for pair in columns_by_field.items() for name in pair)
    )
    ticker_cells = F.filter(
        coalesce(cells, array()), lambda cell: cell["ticker"].isNotNull()
    )
    return transform(
        ticker_cells,
        lambda cell, index: struct(
            cell["ticker"].alias("ticker"),
            index.alias("place"),
            column_map[cell["field"]].alias("column"),
            cell["value"].alias("value"),
        ),
    )


def explode_by_ticker(
    frames_df: DataFrame, cells: Column, columns: Sequence[str]
) -> DataFrame:
    """Explode `label_cells` output into one row per ticker, using the first cell per column."""
    ticker_cells = col("cells")
    values = {
        name: finite(get(ticker_cells, index_of(ticker_cells["column"], name))["value"])
        for name in columns
    }
    return (
        frames_df.withColumn("cells", explode(let(sort_array(cells), _split_by_ticker)))
        .withColumns({"symbol": ticker_cells[0]["ticker"], **values})
        .drop("cells")
    )


def _split_by_ticker(ordered: Column) -> Column:
    """Split sorted cells into one array per ticker, without rescanning the row for each ticker."""

    def mark_group_start(cell: Column, index: Column) -> Column:
        return when(
            ~cell["ticker"].eqNullSafe(get(ordered, index - 1)["ticker"]), index
        )

    def slice_groups(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, index: F.slice(
                ordered,
                start + 1,
                coalesce(get(starts, index + 1), size(ordered)) - start,
            ),
        )

    return let(array_compact(transform(ordered, mark_group_start)), slice_groups)
