"""Helpers for building test data and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.operators.bars import deduplicate_bars
from marketbars.schemas import INPUT_TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
# The shortest series the linear model accepts; expected results were computed by hand.
CLOSES = [10.0, 11.0, 13.0, 12.0, 14.0, 15.0, 11.0, 16.0, 18.0, 17.0, 13.0, 19.0]


def day(offset: int) -> date:
    """Return the date `offset` weekdays after Thursday, 4 January 2024."""
    weeks, weekday = divmod(offset + 3, 5)
    return date(2024, 1, 1) + timedelta(weeks=weeks, days=weekday)


def timestamp_at(seconds: float = 0) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on 1 October 2024."""
    return datetime(2024, 10, 1) + timedelta(seconds=seconds)


def make_price_rows(
    symbol: str, closes: Iterable[float | None], start: int = 0
) -> list[dict]:
    """Build price rows for consecutive weekdays. Other fields are set even if the close is null."""
    return [
        price(symbol, start + i, close, volume=100 * (i + 1))
        for i, close in enumerate(closes)
    ]


def price(
    symbol: str | None, day_offset: int, close: float | None, **overrides
) -> dict:
    """Build a price row with open, high and low derived from the close."""
    base = 10.0 if close is None or not math.isfinite(close) else close
    bar = {
        "open": base - 0.5,
        "high": base + 1,
        "low": base - 1,
        "close": close,
        "volume": 100,
    }
    return {
        "symbol": symbol,
        "date": day(day_offset),
        **bar,
        "sent_at": timestamp_at(),
        **overrides,
    }


def numbered(rows: Iterable[dict], column: str = "seq", start: int = 1) -> list[dict]:
    """Add a sequential ID to each row that does not already have one."""
    return [{column: row_id, **row} for row_id, row in enumerate(rows, start)]


def records(
    values: Iterable[str | bytes | None], start: int = 0, **overrides
) -> list[dict]:
    """Build records for the price topic with sequential offsets."""
    common_fields = {
        "msg_partition": 0,
        "topic": "stock_data",
        "msg_time": timestamp_at(),
        **overrides,
    }
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return numbered(
        ({**common_fields, "value": value} for value in encoded), "msg_offset", start
    )


def make_responses(
    *bodies, id_column="response_id", start=1, **overrides
) -> list[dict]:
    """Build vendor API responses with sequential IDs."""
    common_fields = {
        "symbol": "A",
        "fetched_at": timestamp_at(),
        "status": 200,
        **overrides,
    }
    return numbered(
        ({**common_fields, "body": body} for body in bodies), id_column, start
    )


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_bars(spark: SparkSession, *row_lists: Iterable[dict]) -> DataFrame:
    """Build deduplicated bars from lists of price rows, treating later rows as newer."""
    rows = numbered(row for rows in row_lists for row in rows)
    return deduplicate_bars(make_df(spark, "stock_prices", rows))


class InputFolder:
    """A folder of input tables, populated one Parquet file at a time."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._files = 0

    def add(self, table_name: str, rows: Sequence[dict] | pa.Table) -> None:
        """Atomically add a file, with an increasing mtime so streams see it as the newest."""
        self._files += 1
        file = Path(self.path, f"{table_name}.parquet", f"part-{self._files}.parquet")
        file.parent.mkdir(parents=True, exist_ok=True)
        temp_file = file.with_name(f"_{file.name}")
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
            temp_file,
        )
        os.utime(temp_file, (self._files, self._files))
        temp_file.rename(file)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TEMPORARY VIEW {table_name} AS FROM '{files}'"
                )
        return pa.table(connection.sql(query))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floats used only as tiebreakers."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*column_values)),
        key=_sort_key,
    )


def collect_column(df: DataFrame, column: str, order_by: str = "date") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding errors."""
    actual = actual_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    is_timestamp = isinstance(value, datetime)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if is_timestamp else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
