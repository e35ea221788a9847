"""Tests for vendor responses, files and frames. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest

from marketbars.plans import daily_series as daily_jobs
from marketbars.plans import dashboard, histories, linear
from marketbars.plans import listings as listing_jobs
from marketbars.sources import daily_series, frames, listings
from marketbars.sources.inputs import Inputs
from marketbars.sources.tables import FolderTable, KeyedTable
from tests.helpers import (
    INF,
    NAN,
    InputFolder,
    timestamp_at,
    collect_column,
    day,
    make_df,
    numbered,
    price,
    make_responses,
    collect_sorted_rows,
)

ENTRY = {
    "1. open": "1.0",
    "2. high": "3.0",
    "3. low": "0.5",
    "4. close": "2.0",
    "5. volume": "7",
}


def body(series) -> str:
    return json.dumps({"Time Series (Daily)": series})


def make_body_with_entry(**overrides) -> str:
    fields = {key: overrides.get(key[3:], value) for key, value in ENTRY.items()}
    non_null_fields = {key: value for key, value in fields.items() if value is not None}
    return body({"2024-01-05": ENTRY, "2024-01-04": non_null_fields})


def stored(spark, folder, table_name, *columns):
    return collect_sorted_rows(
        FolderTable(f"{folder}/{table_name}").read(spark), *columns
    )


def test_invalid_entry_rejects_entire_response(spark):
    valid_body = make_body_with_entry()
    entry = json.dumps(ENTRY)
    expected = {
        valid_body: (None, None),
        make_body_with_entry(close=None): (None, None),
        f'{{"Time Series (Daily)": {{"2024-01-05": {{}}, "2024-01-05": {entry}}}}}': (
            None,
            None,
        ),
        None: ("not_json", None),
        "<html></html>": ("not_json", None),
        valid_body[:-1]: ("not_json", None),
        valid_body + "}": ("not_json", None),
        valid_body.replace('"', "'"): ("not_json", None),
        valid_body.replace('"7"', "seven"): ("not_json", None),
        '{"Note": "wait \\u2013 please"}': ("no_series", "wait \u2013 please"),
        valid_body.lower(): ("no_series", "Unknown error"),
        body({}): ("bad_series", None),
        body(None): ("bad_series", None),
        body([ENTRY]): ("bad_series", None),
        body({"2024-02-30": ENTRY}): ("bad_series", None),
        body({"2024-01-05": ENTRY, "2024-01-04": None}): ("bad_series", None),
        body({"2024-01-04": "closed", "2024-01-05": ENTRY}): ("bad_series", None),
        make_body_with_entry(low="n/a"): ("bad_series", None),
        make_body_with_entry(low="NaN"): ("bad_series", None),
        make_body_with_entry(low=0.5): ("bad_series", None),
        make_body_with_entry(volume="7.5"): ("bad_series", None),
        make_body_with_entry(volume=None): ("bad_series", None),
    }
    validated_df = daily_series.validate(
        make_df(spark, "daily_responses", make_responses(*expected))
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(validated_df, "response_id", "reason", "note")
    ]
    assert dict(zip(expected, actual)) == expected
    assert collect_sorted_rows(
        daily_series.to_bars(validated_df), "response_id", "date", "close"
    ) == [
        (1, day(0), 2.0),
        (1, day(1), 2.0),
        (2, day(0), None),
        (2, day(1), 2.0),
        (3, day(1), 2.0),
    ]


def test_only_last_value_of_duplicate_json_key_is_validated(spark):
    def make_json_with_duplicate_key(key, *values):
        return "{" + ", ".join(f'"{key}": {value}' for value in values) + "}"

    entry = json.dumps(ENTRY)
    unquoted_entry = json.dumps({**ENTRY, "3. low": 0.5})
    valid_series = make_json_with_duplicate_key("2024-01-05", entry)
    expected = {
        (make_json_with_duplicate_key("2024-01-05", '"closed"', entry),): None,
        (make_json_with_duplicate_key("2024-01-05", unquoted_entry, entry),): None,
        ("[1]", '"soon"', valid_series): None,
        (make_json_with_duplicate_key("2024-01-05", entry, '"closed"'),): "bad_series",
        (
            make_json_with_duplicate_key("2024-01-05", '"closed"', unquoted_entry),
        ): "bad_series",
        (make_json_with_duplicate_key("2024-01-05", json.dumps(entry)),): "bad_series",
        (json.dumps(valid_series),): "bad_series",
        (valid_series, "7"): "bad_series",
    }
    bodies = (
        make_json_with_duplicate_key(daily_series.SERIES_KEY, *values)
        for values in expected
    )
    validated_df = daily_series.validate(
        make_df(spark, "daily_responses", make_responses(*bodies))
    )
    assert collect_column(validated_df, "reason", "response_id") == list(
        expected.values()
    )
    assert (
        collect_sorted_rows(daily_series.to_bars(validated_df), "date", "close")
        == [(day(1), 2.0)] * 3
    )


def test_dashboard_uses_latest_valid_response_and_reports_missing_symbols(
    spark, inputs, tmp_path
):
    inputs.add(
        "daily_responses",
        make_responses(make_body_with_entry(close="4"), make_body_with_entry(close="1"))
        + make_responses(
            make_body_with_entry(), start=3, status=500, fetched_at=timestamp_at(9)
        )
        + make_responses(make_body_with_entry(), start=4, status=None, symbol="B"),
    )
    summary_df = dashboard.dashboard_summary(spark, inputs.path, str(tmp_path))
    assert collect_sorted_rows(summary_df) == [
        ("A", 2, 2, day(1), 2.0, 1.0, 100.0, 3.0, 0.5)
    ]
    missing_symbols = stored(
        spark, tmp_path, "symbols_without_data", "symbol", "reason"
    )
    assert missing_symbols == [("B", "http_error")]
    with pytest.raises(ValueError, match="7 to 365"):
        dashboard.dashboard_summary(spark, inputs.path, period=6)


def test_merge_daily_series_is_idempotent(spark, inputs, tmp_path):
    inputs.add(
        "daily_responses", make_responses(make_body_with_entry(close=None), "{}")
    )
    inputs.add(
        "stock_prices",
        numbered([price("A", 0, 9.0, adj_close=8.0), price("B", 0, 9.0)]),
    )
    columns = ("symbol", "date", "close", "adj_close", "outcome")
    merged_rows = collect_sorted_rows(
        daily_jobs.merge_daily_series(spark, inputs.path, str(tmp_path)), *columns
    )
    assert merged_rows == [
        ("A", day(0), None, 8.0, "updated"),
        ("A", day(1), 2.0, None, "inserted"),
        ("B", day(0), 9.0, None, "unchanged"),
    ]
    rerun_source = Inputs(inputs.path, prices=FolderTable(f"{tmp_path}/bars"))
    rerun_rows = collect_sorted_rows(
        daily_jobs.merge_daily_series(spark, rerun_source, str(tmp_path)), *columns
    )
    assert rerun_rows == [(*row[:-1], "unchanged") for row in merged_rows]
    assert stored(spark, tmp_path, "rejected_responses", "response_id", "body") == [
        (2, "{}")
    ]


@pytest.fixture
def history_inputs(inputs):
    contents = [
        "CLOSE,date,Extra\r\n1,2024-01-04,x\r\n\r\n2,2024-01-04\r\n3,2024-01-08\r\n4,total\r",
        "Date,Close,Volume\n2024-01-05,null,10.0\n2024-01-03,5,10",
        "Date,Close,close\n2024-01-04,1,2",
        "Date,Open\n2024-01-04,1",
        "Date,Close",
        None,
    ]
    common_fields = {
        "symbol": "A",
        "start_date": day(0),
        "end_date": day(2),
        "fetched_at": timestamp_at(),
    }
    inputs.add(
        "history_files",
        numbered(({**common_fields, "content": c} for c in contents), "file_id"),
    )
    return inputs.path


def test_history_files_are_parsed_with_per_file_headers(
    spark, history_inputs, tmp_path
):
    bars_df = histories.history_scan(spark, history_inputs, str(tmp_path))
    assert collect_sorted_rows(bars_df, "date", "close", "volume", "file_id") == [
        (date(2024, 1, 3), 5.0, 10, 2),
        (date(2024, 1, 4), 2.0, None, 1),
        (date(2024, 1, 5), None, None, 2),
        (date(2024, 1, 8), 3.0, None, 1),
    ]
    assert stored(spark, tmp_path, "rejected_lines", "line_no", "line") == [
        (6, "4,total")
    ]
    assert stored(spark, tmp_path, "rejected_files", "file_id", "reason") == [
        (3, "repeated_column"),
        (4, "missing_column"),
        (6, "no_header"),
    ]


def test_only_requested_date_range_is_published(spark, history_inputs, tmp_path):
    published_df = histories.history_publish(spark, history_inputs, str(tmp_path))
    assert collect_sorted_rows(published_df, "file_id", "line_no") == [
        (1, 2),
        (1, 4),
        (2, 2),
    ]
    files_without_bars = stored(
        spark, tmp_path, "files_without_bars", "file_id", "reason"
    )
    assert [file_id for file_id, _ in files_without_bars] == [3, 4, 5, 6]
    assert (5, "no_bars_in_range") in files_without_bars


def test_invalid_listings_fall_back_to_default_symbols(spark):
    bodies = [
        '\nname,"symbol"\r\n"x, ""y""",b\r\n\r\nz,\r\nshort\r\nz,NA\r\nz,É\r\nz, B\r\nz,NA',
        "symbol,name\n",
        "Symbol\nA",
        "symbol\nA,stray",
        None,
    ]
    rows = make_responses(*bodies, id_column="listing_id")
    rows += make_responses("symbol\nA", id_column="listing_id", start=6, status=206)
    symbols_df = listings.extract_symbol_lists(
        listings.validate(make_df(spark, "listing_responses", rows))
    )
    parsed_rows = [
        (1, n, symbol, False)
        for n, symbol in enumerate([" B", "NA", "NA", "b", "É"], 1)
    ]
    fallback_rows = [
        (i, n, s, True) for i in (3, 4, 5, 6) for n, s in [(1, "AAPL"), (2, "MSFT")]
    ]
    assert collect_sorted_rows(symbols_df) == parsed_rows + fallback_rows


def test_latest_listing_record_is_not_filled_from_older_records(
    spark, inputs, tmp_path
):
    duplicate_symbol_csv = 'symbol,name\nA,first\nA,"la,""st"'
    newer_responses = make_responses(
        duplicate_symbol_csv, id_column="listing_id", fetched_at=timestamp_at(5)
    )
    older_responses = make_responses(
        "symbol,exchange\nA,X", "{}", id_column="listing_id", start=2
    )
    inputs.add("listing_responses", newer_responses + older_responses)
    master_df = listing_jobs.listing_master(spark, inputs.path, str(tmp_path))
    assert collect_sorted_rows(master_df) == [
        ("A", 'la,"st', None, None, None, 1, timestamp_at(), 2)
    ]
    assert stored(spark, tmp_path, "unusable_listings", "reason") == [
        ("no_symbol_column",)
    ]


def cells(*triples) -> list[dict]:
    return [dict(zip(("field", "ticker", "value"), triple)) for triple in triples]


def test_flatten_uses_first_cell_per_ticker_and_field(spark):
    cell_lists = [
        cells(
            ("Close", "A", NAN),
            ("Close", "A", 2.0),
            ("Volume", "A", 1.5),
            ("Close", None, 3.0),
        ),
        cells(
            ("Close", "A", 4.0),
            ("Volume", "A", 5e9),
            ("Close", "a", INF),
            ("Other", "B", 1.0),
        ),
        [],
        None,
    ]
    rows = numbered(
        ({"download_id": 1, "date": day(0), "cells": c} for c in cell_lists), "row_no"
    )
    flattened_df = frames.flatten(make_df(spark, "ticker_frames", rows))
    assert collect_sorted_rows(flattened_df, "row_no", "symbol", "close", "volume") == [
        (1, "A", None, None),
        (2, "A", 4.0, 5_000_000_000),
        (2, "B", None, None),
        (2, "a", None, None),
    ]


def test_download_forecast_treats_row_without_ticker_as_gap(spark, inputs, tmp_path):
    def make_download(download_id, num_rows, step):
        fields = ("Open", "High", "Low", "Close", "Volume")
        cell_lists = (
            cells(*((name, "A", n * step) for name in fields)) for n in range(num_rows)
        )
        return [
            {"download_id": download_id, "row_no": n, "date": day(n), "cells": row}
            for n, row in enumerate(cell_lists)
        ]

    rows = (
        make_download(1, 15, 1.0)
        + make_download(2, 12, 2.5)
        + make_download(3, 11, 7.0)
    )
    rows[6]["cells"] = None
    inputs.add("ticker_frames", rows)
    forecasts_df = linear.download_forecast(spark, inputs.path, str(tmp_path))
    assert collect_column(forecasts_df, "pairs", "download_id") == [10, 10, 9]
    models_table = KeyedTable(f"{tmp_path}/models", ["symbol"])
    assert collect_sorted_rows(models_table.read(spark)) == [
        ("A", pytest.approx(1.0), pytest.approx(5.0), 2)
    ]

    older_inputs = InputFolder(tmp_path / "older")
    older_inputs.add("ticker_frames", make_download(0, 12, 9.0))
    linear.download_forecast(spark, older_inputs.path, str(tmp_path))
    assert collect_sorted_rows(models_table.read(spark)) == [
        ("A", pytest.approx(1.0), pytest.approx(5.0), 2)
    ]


@pytest.fixture
def two_downloads(inputs):
    cell_lists = [
        cells(("Close", "A", 1.0), ("Close", "B", 0.1 + 0.2), ("Volume", "B", 10.0)),
        None,
        cells(("Adj Close", "A", 3.0), ("Adj Close", "A", 4.0), ("Close", "B", INF)),
    ]
    rows = [
        {"download_id": 1, "date": day(n), "cells": row}
        for n, row in enumerate(cell_lists)
    ]
    rows.append(
        {"download_id": 2, "date": day(0), "cells": cells(("Close", None, 1.0))}
    )
    inputs.add("ticker_frames", numbered(rows, "row_no"))
    return inputs.path


def test_price_line_does_not_mix_adjusted_and_unadjusted_closes(
    spark, two_downloads, tmp_path
):
    lines_df = histories.download_price_line(spark, two_downloads, str(tmp_path))
    assert collect_sorted_rows(lines_df, "symbol", "row_no", "price", "basis") == [
        *(("A", n, value, "adj_close") for n, value in enumerate([None, None, 3.0], 1)),
        *(
            ("B", n, value, "close")
            for n, value in enumerate([0.1 + 0.2, None, None], 1)
        ),
    ]
    assert stored(spark, tmp_path, "plain_lines") == [(1, "B")]


def test_frames_are_published_with_flattened_keys(spark, two_downloads, tmp_path):
    published_df = histories.frame_publish(spark, two_downloads, str(tmp_path))
    assert collect_sorted_rows(published_df, "row_no", "msg_key", "value") == [
        (1, "A", '{"Date":"2024-01-04","Close":1.0,"symbol":"A"}'),
        (
            1,
            "B",
            '{"Date":"2024-01-04","Close":0.30000000000000004,"Volume":10,"symbol":"B"}',
        ),
        (3, "A", '{"Date":"2024-01-08","Adj Close":3.0,"symbol":"A"}'),
        (3, "B", '{"Date":"2024-01-08","symbol":"B"}'),
    ]
    flattened_df = histories.flatten_ticker_columns(spark, two_downloads)
    assert collect_sorted_rows(
        published_df, *flattened_df.columns
    ) == collect_sorted_rows(flattened_df)
    assert stored(spark, tmp_path, "downloads_without_bars") == [(2, 1)]


def test_gaps_are_filled_from_downloads_or_forward_filled(spark, inputs, tmp_path):
    market_rows = [price("MARKET", n, 1.0) for n in (-1, 0, 1, 2, 3, 5, 6)]
    boundary_rows = [price("A", 0, 7.0, adj_close=3.5), price("A", 5, None)]
    inputs.add("stock_prices", numbered(market_rows + boundary_rows))
    contents = [
        f"Date,Close\n{day(0)},1\n{day(2)},1",
        f"Date,Close\n{day(2)},8\n{day(6)},1",
        "x",
    ]
    files = (
        {"symbol": "A", "fetched_at": timestamp_at(), "content": text}
        for text in contents
    )
    inputs.add("history_files", numbered(files, "file_id"))
    repaired_df = histories.repair_price_gaps(spark, inputs.path, str(tmp_path)).filter(
        "symbol = 'A'"
    )
    assert collect_sorted_rows(
        repaired_df, "date", "low", "close", "adj_close", "volume", "origin"
    ) == [
        (day(0), 6.0, 7.0, 3.5, 100, "stored"),
        (day(1), 7.0, 7.0, 3.5, 0, "carried"),
        (day(2), None, 8.0, None, None, "download"),
        (day(3), 8.0, 8.0, 3.5, 0, "carried"),
        (day(5), 9.0, None, None, 100, "stored"),
    ]
    assert stored(spark, tmp_path, "rejected_files", "file_id") == [(3,)]


def test_history_to_trends_preserves_nonstandard_symbols(spark, inputs):
    common_fields = {
        "start_date": day(0),
        "end_date": day(1),
        "content": "Date,Close\n2024-01-04,1",
    }
    symbols = ["", "123", 'a"\nb']
    files = (
        {**common_fields, "symbol": symbol, "fetched_at": timestamp_at()}
        for symbol in symbols
    )
    inputs.add("history_files", numbered(files, "file_id"))
    assert (
        collect_column(
            histories.history_to_trends(spark, inputs.path), "symbol", "symbol"
        )
        == symbols
    )
