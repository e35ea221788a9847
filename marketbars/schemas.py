"""Column names and schemas of bars, messages and the input tables."""

import json
from importlib import resources
from pathlib import Path

from pyspark.sql.types import StructType

BAR_KEY = ("symbol", "date")
OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
PRICE_COLUMNS = (*OHLC, "adj_close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)

# A message's unique key within its topic, and the sort key that determines the latest message.
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)

# Maps field names in messages and downloads to price table column names.
WIRE_TO_STORED_NAMES = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "symbol": "symbol",
}

# Message schema for feeds that include neither a symbol nor an adjusted close.
NARROW_MESSAGE_SCHEMA = (
    StructType()
    .add("Date", "string")
    .add("Open", "double")
    .add("High", "double")
    .add("Low", "double")
    .add("Close", "double")
    .add("Volume", "string")
)

INPUT_TABLE_SCHEMAS = {
    "stock_prices": (
        "seq bigint, symbol string, date date, open double, high double, low double, "
        "close double, adj_close double, volume bigint, sent_at timestamp"
    ),
    "topic_messages": (
        "msg_offset bigint, msg_partition bigint, topic string, msg_time timestamp, "
        "msg_key binary, value binary, headers array<struct<key: string, value: binary>>"
    ),
    "daily_responses": (
        "response_id bigint, symbol string, fetched_at timestamp, status int, body string"
    ),
    "history_files": (
        "file_id bigint, symbol string, start_date date, end_date date, "
        "fetched_at timestamp, content string"
    ),
    "ticker_frames": (
        "download_id bigint, row_no bigint, date date, "
        "cells array<struct<field: string, ticker: string, value: double>>"
    ),
    "listing_responses": "listing_id bigint, fetched_at timestamp, status int, body string",
    "history_requests": (
        "request_id bigint, requested_at timestamp, symbol string, start_date date, end_date date"
    ),
    "dashboard_requests": (
        "view_id bigint, requested_at timestamp, symbol string, days_to_show int, "
        "show_volume boolean"
    ),
    "saved_models": (
        "model_id bigint, symbol string, saved_at timestamp, slope double, intercept double"
    ),
    "watchlist": "symbol string, list_order int",
}


def load_message_schema(path: str | None = None) -> StructType:
    """Load a Spark schema from a JSON file (default: the full eight-field message schema)."""
    schema_file = (
        Path(path) if path else resources.files("marketbars") / "message_schema.json"
    )
    return StructType.fromJson(json.loads(schema_file.read_text(encoding="utf-8")))
