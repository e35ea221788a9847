"""Fuzz tests comparing the parsers with Python's own on thousands of randomly corrupted inputs."""

import csv
import json
import math
import random
import re
from datetime import date

from marketbars.schemas import load_message_schema
from marketbars.sources import daily_series, legacy_messages, listings, messages
from tests.helpers import (
    collect_column,
    make_df,
    records,
    make_responses,
    collect_sorted_rows,
)

MESSAGE = '{"Date": "2024-01-02", "Close": -1.5, "Volume": 10, "x": [{"y": null}], "symbol": "A"}'
RESPONSE = (
    '{"Note": "n", "Time Series (Daily)": {"2024-01-02": {"4. close": "1.5", "5. volume": "7"}, '
    '"2024-01-03": {"5. volume": "8"}}}'
)
JSON_FRAGMENTS = [
    *'{}[]:,"\\ 0123.-e\t\0é',
    "null",
    "true",
    "NaN",
    '"Close"',
    '"symbol"',
    "{}",
    '""',
]
PATHOLOGICAL_INPUTS = [
    '{"Close": ' + "[" * 100_000 + "]" * 100_000 + "}",
    '{"Close": ' + "9" * 100_000 + "}",
    '{"Close": 1e99999999999, "Volume": 1e-99999999999}',
    '{"symbol": "\\ud800", "' + '\\"' * 100_000 + '": 1}',
    "{'a': " + "(" * 100_000 + "}",
    "{" + "'a': nan, " * 100_000 + "'symbol': '" + "\\\\" * 100_000 + "'}",
]


def damaged(text: str, fragments: list[str], count: int = 4000) -> list[str]:
    """Return distinct variants of the text with up to two random character or token edits."""
    rng, variants = random.Random(0), set()
    while len(variants) < count:
        tokens = re.findall(rng.choice([r"(?s).", r'(?s)"[^"]*"|[-\w.]+|.']), text)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.randint(0, 1)] = [rng.choice(["", *fragments])]
        variants.add("".join(tokens))
    return sorted(variants)


def parse_json_object(text: str, **options) -> dict | None:
    try:
        value = json.loads(text, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def parses_as(numeric_type: type, text: object) -> bool:
    try:
        return (
            isinstance(text, str)
            and text == text.strip()
            and math.isfinite(numeric_type(text))
        )
    except ValueError:
        return False


def expected_message_reason(text: str) -> str | None:
    fields = parse_json_object(text)
    if fields is None:
        return "malformed"
    for name, allowed_types in (("Close", (int, float)), ("Volume", (int,))):
        if fields.get(name) is not None and type(fields[name]) not in allowed_types:
            return "bad_type"
    if not isinstance(fields.get("symbol"), str) or not fields["symbol"]:
        return "no_symbol"
    return None if is_date(str(fields.get("Date"))[:10]) else "bad_date"


def expected_response_reason(text: str) -> str | None:
    document = parse_json_object(text, parse_constant=int)
    if document is None:
        return "not_json"
    if daily_series.SERIES_KEY not in document:
        return "no_series"
    series = document[daily_series.SERIES_KEY]
    is_valid = isinstance(series, dict) and all(
        is_date(day)
        and isinstance(entry, dict)
        and parses_as(int, entry.get("5. volume"))
        and (entry.get("4. close") is None or parses_as(float, entry["4. close"]))
        for day, entry in series.items()
    )
    return None if series and is_valid else "bad_series"


def parse_listed_symbols(text: str) -> list[str]:
    lines = (line for line in text.split("\n") if line.strip())
    header, *rows = (next(csv.reader([line])) for line in lines)
    if "symbol" not in header or any(len(row) > len(header) for row in rows):
        return list(listings.FALLBACK_SYMBOLS)
    return sorted(filter(None, (dict(zip(header, row)).get("symbol") for row in rows)))


def test_message_validation_matches_reference_parser(spark):
    texts = damaged(MESSAGE, JSON_FRAGMENTS)
    validated_df = messages.validate(
        make_df(spark, "topic_messages", records(texts)), load_message_schema()
    )
    reasons = dict(zip(texts, collect_column(validated_df, "reason", "msg_offset")))
    assert reasons == {text: expected_message_reason(text) for text in texts}


def test_response_validation_matches_reference_parser(spark):
    texts = damaged(RESPONSE, JSON_FRAGMENTS)
    validated_df = daily_series.validate(
        make_df(spark, "daily_responses", make_responses(*texts))
    )
    reasons = dict(zip(texts, collect_column(validated_df, "reason", "response_id")))
    assert reasons == {text: expected_response_reason(text) for text in texts}


def test_listing_symbols_match_reference_parser(spark):
    texts = damaged(
        'name,symbol,state\n"a, ""b""",X,on\nc,"Y,Z"\n', [*',"\n x', '""'], 2000
    )
    input_df = make_df(
        spark,
        "listing_responses",
        make_responses(*texts, id_column="listing_id", start=0),
    )
    symbols_by_text = {text: [] for text in texts}
    for listing_id, _, symbol, _ in collect_sorted_rows(
        listings.extract_symbol_lists(listings.validate(input_df))
    ):
        symbols_by_text[texts[listing_id]].append(symbol)
    assert symbols_by_text == {text: parse_listed_symbols(text) for text in texts}


def test_pathological_messages_do_not_crash_ingestion(spark):
    input_df = make_df(spark, "topic_messages", records(PATHOLOGICAL_INPUTS))
    schema = load_message_schema()
    assert None not in collect_column(
        messages.validate_mixed(input_df, schema), "reason", "msg_offset"
    )
    assert len(collect_sorted_rows(messages.decode(input_df, schema))) == len(
        PATHOLOGICAL_INPUTS
    )
    parsed_df = legacy_messages.parse_legacy_records(input_df)
    assert collect_column(parsed_df, "symbol", "msg_offset") == [None, "\\" * 100_000]
