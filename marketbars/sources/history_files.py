"""Parse price history downloads: unquoted CSV with columns matched by name in any case or order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    exists,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)

from marketbars.functions.columns import evaluate_once, index_of
from marketbars.functions.csv_text import drop_header, first_line, split_lines
from marketbars.functions.dates import parse_date
from marketbars.functions.numbers import parse_decimal, parse_integer
from marketbars.operators.bars import filter_date_range, in_date_range
from marketbars.schemas import PRICE_COLUMNS, WIRE_TO_STORED_NAMES

# Deduplication order: for each symbol and date, keep the line that sorts last by these columns.
LINE_ORDER = ("fetched_at", "file_id", "line_no")

_FILE_COLUMNS = ("file_id", "symbol", "start_date", "end_date", "fetched_at")


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return files with an invalid header: `no_header`, `missing_column` or `repeated_column`."""
    return _with_header(files_df).filter(col("reason").isNotNull()).drop("header")


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each data line of the valid files into a bar, tagged with the file's symbol.

    The header is `line_no` 1. Unparseable values, including dates, become null.
    """
    column_indices = (
        index_of(col("header"), wire_name.lower()).alias(name)
        for wire_name, name in WIRE_TO_STORED_NAMES.items()
    )
    lines_df = (
        _with_header(files_df)
        .filter(col("reason").isNull())
        .withColumn("places", evaluate_once(struct(*column_indices)))
        .select(*_FILE_COLUMNS, "places", posexplode(split_lines(col("content"))))
        .filter((col("pos") > 0) & (col("col") != ""))
        .withColumn("cells", evaluate_once(split("col", ",")))
    )
    return lines_df.select(
        *_FILE_COLUMNS,
        (col("pos") + 1).cast("bigint").alias("line_no"),
        col("col").alias("line"),
        parse_date(_cell("date")).alias("date"),
        *(parse_decimal(_cell(name)).alias(name) for name in PRICE_COLUMNS),
        parse_integer(_cell("volume")).alias("volume"),
    )


def get_requested_bars(files_df: DataFrame) -> DataFrame:
    """Return the bars within each download's requested date range."""
    return filter_date_range(
        parse_lines(files_df), col("start_date"), col("end_date")
    ).drop("line")


def find_files_without_bars(files_df: DataFrame) -> DataFrame:
    """Return the files for which `get_requested_bars` produces no rows.

    `reason` is the header error, if any, or `no_bars_in_range`.
    """

    def is_in_range(line: Column) -> Column:
        bar_date = parse_date(get(split(line, ","), index_of(col("header"), "date")))
        return in_date_range(bar_date, col("start_date"), col("end_date")).eqNullSafe(
            True
        )

    has_no_bars = ~exists(drop_header(split_lines(col("content"))), is_in_range)
    reason = coalesce("reason", when(has_no_bars, "no_bars_in_range")).alias("reason")
    return (
        _with_header(files_df)
        .select(*_FILE_COLUMNS, reason)
        .filter(col("reason").isNotNull())
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    header = col("header")
    column_names = split(lower(nullif(first_line(col("content")), lit(""))), ",")
    has_required_columns = array_contains(header, "date") & array_contains(
        header, "close"
    )
    reason = (
        when(header.isNull(), "no_header")
        .when(~has_required_columns, "missing_column")
        .when(size(array_distinct(header)) < size(header), "repeated_column")
    )
    return files_df.withColumn("header", evaluate_once(column_names)).withColumn(
        "reason", reason
    )


def _cell(name: str) -> Column:
    return get("cells", col("places")[name])
