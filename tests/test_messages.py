"""Test message encoding, decoding and validation. All invalid messages here are synthetic."""

import json
from datetime import date

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketbars.plans import histories, histories_sql, prices_sql
from marketbars.plans import messages as jobs
from marketbars.schemas import (
    BAR_COLUMNS,
    NARROW_MESSAGE_SCHEMA,
    PRICE_COLUMNS,
    WIRE_TO_STORED_NAMES,
    load_message_schema,
)
from marketbars.sources import legacy_messages, messages
from marketbars.sources.tables import FolderTable
from marketbars.sources.topics import FolderTopic
from tests.helpers import (
    assert_tables_equal,
    make_bars,
    collect_column,
    make_df,
    records,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)

KEY_FIELDS_JSON = '"Date": "2024-01-02", "symbol": "A"'

BAR_STRATEGY = st.fixed_dictionaries(
    {
        "symbol": st.text(min_size=1),
        "date": st.dates(),
        **dict.fromkeys(
            PRICE_COLUMNS, st.none() | st.floats(allow_nan=False, allow_infinity=False)
        ),
        "volume": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)
given_bars = given(
    st.lists(
        BAR_STRATEGY, min_size=40, max_size=40, unique_by=lambda bar: bar["symbol"]
    )
)
# Each example is a Spark job, which makes shrinking a failure too slow.
few_examples = settings(
    max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate]
)


def topic(spark, values):
    return make_df(spark, "topic_messages", records(values))


def collect_by_offset(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "msg_offset", *columns)]


def test_validation_reports_first_matching_rejection_reason(spark):
    reasons = {
        f"{{{KEY_FIELDS_JSON}}}": None,
        f' {{{KEY_FIELDS_JSON}, "Close": NaN, "Open": null, "other": {{"Close": "x"}}}}\n': None,
        "{'Date': '2024-01-02T00:00', 'symbol': \"O'NEIL\", 'Volume': 9223372036854775807}": None,
        f'{{{KEY_FIELDS_JSON}, "Close": "x", "Close": 1}}': None,
        None: "empty",
        "": "empty",
        " \t\n": "empty",
        "{'Date': Timestamp('2024-01-02'), 'symbol': 'A'}": "legacy",
        "{'Date': '2024-01-02', 'symbol': 'A', 'Close': nan}": "legacy",
        "{'Date': '2024-01-02', 'symbol': 'A', 'other': [None]}": "legacy",
        "{('Close', 'A'): 1.5}": "legacy",
        f"{{{KEY_FIELDS_JSON}": "malformed",
        f"{{{KEY_FIELDS_JSON}}} junk": "malformed",
        f"{{{KEY_FIELDS_JSON}}}{{}}": "malformed",
        f"{{{KEY_FIELDS_JSON}}},{{}}": "malformed",
        f"{{{KEY_FIELDS_JSON}}},null]}}": "malformed",
        f'{{{KEY_FIELDS_JSON}}},{{"_end_of_text":""}}]}} junk': "malformed",
        f"[{{{KEY_FIELDS_JSON}}}]": "malformed",
        f'{{{KEY_FIELDS_JSON}, "Close": [1, nan]}}': "malformed",
        '{"Date": "2024-01-02", "symbol": "A\\qB"}': "malformed",
        "null": "malformed",
        "42": "malformed",
        b'{"Date": "2024-01-02", "symbol": "\xff"}': "malformed",
        f'{{{KEY_FIELDS_JSON}, "Close": "1.5"}}': "bad_type",
        f'{{{KEY_FIELDS_JSON}, "Close": "NaN"}}': "bad_type",
        f'{{{KEY_FIELDS_JSON}, "Close": 1, "Close": "x"}}': "bad_type",
        f'{{{KEY_FIELDS_JSON}, "Adj Close": true}}': "bad_type",
        f'{{{KEY_FIELDS_JSON}, "Volume": 10.0}}': "bad_type",
        f'{{{KEY_FIELDS_JSON}, "Volume": 9223372036854775808}}': "bad_type",
        '{"Volume": "10"}': "bad_type",
        "{}": "no_symbol",
        '{"Date": "2024-01-02", "symbol": ""}': "no_symbol",
        '{"Date": "2024-01-02", "symbol": 7}': "no_symbol",
        '{"Date": "2024-01-02", "Symbol": "A"}': "no_symbol",
        '{"Date": "2024-02-30", "symbol": "A"}': "bad_date",
        "{'symbol': 'A', 'price': 3.0}": "bad_date",
    }
    validated_df = messages.validate(topic(spark, reasons), load_message_schema())
    assert (
        dict(zip(reasons, collect_column(validated_df, "reason", "msg_offset")))
        == reasons
    )
    readable = collect_column(
        validated_df.withColumn("ok", messages.is_readable()), "ok", "msg_offset"
    )
    assert readable == [
        reason not in ("empty", "legacy", "malformed") for reason in reasons.values()
    ]


def test_narrow_decoding_preserves_parseable_fields_and_raw_volume(spark):
    expected = {
        '{"Date": "soon", "Close": 1.5, "Volume": 10}': ("soon", 1.5, "10"),
        '{"Close": "1.5", "Volume": "10"}': (None, None, "10"),
        "{'Close': NaN, 'Volume': 10.0}": (None, None, "10.0"),
        '{"Close": 2, "Volume": 19661700.0, "x": {"Volume": 1.5}}': (
            None,
            2.0,
            "19661700.0",
        ),
        '{"close": 2, "Volume": null, "Date": null}': (None, None, None),
        '{"Date": "2024-01-02", "Close": 1.5, "Vol': (None, None, None),
        None: (None, None, None),
    }
    decoded_df = messages.decode(topic(spark, expected), NARROW_MESSAGE_SCHEMA)
    assert collect_by_offset(decoded_df, "Date", "Close", "Volume") == list(
        expected.values()
    )


def test_legacy_dict_repr_is_parsed_without_eval(spark):
    day = date(2024, 1, 2)
    expected = {
        "{'Date': Timestamp('2024-01-02 00:00:00+0900', tz='Etc/GMT-9'), 'Close': nan, "
        "'Volume': 10.0, 'symbol': 'A'}": ("A", day, None, 10, None),
        "{('Date', ''): Timestamp('2024-01-02'), ('Close', 'A'): 1e-05, ('Volume', 'A'): None, "
        "('symbol', ''): ' a'}": (" a", day, 1e-05, None, None),
        "{'Date': '2024-01-02', 'Close': '1.5', 'Volume': 10.5, "
        "'symbol': \"O'NEIL\"}": ("O'NEIL", day, None, None, None),
        "{'Date': '2024-01-02', 'Close': 1, 'Close': 2, 'note': \", 'Close': 3\", 4: 5, "
        "'more': {'Close': [6, (7,)]}, 'symbol': 'A'}": ("A", day, 2.0, None, None),
        "{'Date': '2024-01-02', 'Close': exit(1), 'symbol': 'A'}": (
            "A",
            day,
            None,
            None,
            None,
        ),
        r"{'symbol': '\ufeff\\x41\t'}": ("\ufeff\\x41\t", None, None, None, "bad_date"),
        r"{'symbol': '\ud800'}": ("ud800", None, None, None, "bad_date"),
        "{'Date': '2024-01-02', 'symbol': None}": (None, day, None, None, "no_symbol"),
        "{'Date': NaT, 'symbol': 'A'}": ("A", None, None, None, "bad_date"),
    }
    non_legacy_values = [
        f"{{{KEY_FIELDS_JSON}}}",
        "{'Date': '2024-01-02', 'symbol': 'A'",
        None,
    ]
    parsed_df = legacy_messages.parse_legacy_records(
        topic(spark, [*expected, *non_legacy_values])
    )
    columns = ("symbol", "date", "close", "volume", "reason")
    assert collect_by_offset(parsed_df, *columns) == list(expected.values())


def test_unknown_fields_are_skipped_regardless_of_key_type_or_depth(spark):
    unknown_fields = [
        "'deep': " + "[({'Close': " * 50 + "7" + "},)]" * 50,
        "(1, 'a'): 7",
        "b'Close': 7",
        "(('Close', 1), 2): {'symbol': 'B', 'text': '}]),'}",
    ]
    texts = [
        f"{{'Date': '2024-01-02', {field}, 'symbol': 'A', 'Close': 1.5, {field}}}"
        for field in unknown_fields
    ]
    parsed_df = legacy_messages.parse_legacy_records(topic(spark, texts))
    assert (
        collect_by_offset(parsed_df, "symbol", "close", "reason")
        == [("A", 1.5, None)] * 4
    )


@few_examples
@given_bars
def test_bars_round_trip_through_encoding_and_validation(spark, bars):
    stored_df = make_df(spark, "stock_prices", bars)
    validated_df = messages.validate(messages.encode(stored_df), load_message_schema())
    assert collect_sorted_rows(
        validated_df.filter("reason IS NULL"), *BAR_COLUMNS
    ) == collect_sorted_rows(stored_df, *BAR_COLUMNS)


@few_examples
@given_bars
def test_bars_round_trip_through_legacy_dict_repr(spark, bars):
    iso_date_bars = ({**bar, "date": bar["date"].isoformat()} for bar in bars)
    texts = [
        str({wire: bar[name] for wire, name in WIRE_TO_STORED_NAMES.items()})
        for bar in iso_date_bars
    ]
    parsed_df = legacy_messages.parse_legacy_records(topic(spark, texts))
    assert collect_by_offset(parsed_df, *BAR_COLUMNS) == [
        tuple(map(bar.get, BAR_COLUMNS)) for bar in bars
    ]


def test_key_profile_counts_top_level_keys_once_per_message(spark):
    values = [
        '{"a": 1, "a": 2, "Close": null}',
        "{'a': {'inner': NaN}}",
        "{'a': nan}",
        "{}",
    ]
    profile_df = messages.profile_json_keys(topic(spark, values), load_message_schema())
    assert collect_sorted_rows(profile_df, "key_name", "messages", "in_schema") == [
        ("Close", 1, True),
        ("a", 2, False),
    ]


def test_archive_scan_uses_provided_schema_file(spark, inputs, tmp_path):
    schema_file = tmp_path / "schema.json"
    schema_file.write_text(
        '{"type": "struct", "fields": [{"name": "Volume", "type": "double"}]}'
    )
    values = ['{"Volume": 1.5}', "{'Volume': nan}", '{"Volume":\n2}', ' {"Volume": 3}']
    inputs.add("topic_messages", records(values))
    scanned_df = jobs.schema_file_scan(spark, inputs.path, schema_file=str(schema_file))
    assert collect_sorted_rows(scanned_df, "volume") == [(None,), (1.5,)]


def test_quarantine_keeps_the_raw_value(spark, inputs, tmp_path):
    inputs.add(
        "topic_messages", records([b"\xff\xfe", None]) + records(["x"], topic="other")
    )
    rejected_df = jobs.message_rejects(spark, inputs.path, str(tmp_path))
    assert collect_by_offset(rejected_df, "reason", "size_bytes") == [
        ("malformed", 2),
        ("empty", 0),
    ]
    stored_df = FolderTable(f"{tmp_path}/rejected_messages").read(spark)
    assert collect_by_offset(stored_df, "value") == [(b"\xff\xfe",), (None,)]


def test_republished_bars_are_strict_json_and_match_stored_bars(spark, sample):
    published = jobs.encode_messages(spark, sample).toArrow()
    assert collect_sorted_rows(published, *BAR_COLUMNS) == collect_sorted_rows(
        run_sql(prices_sql.SORT_BY_DATE, sample)
    )
    for row in published.to_pylist():
        bar = {**row, "date": row["date"].isoformat()}
        fields = {
            wire: bar[name]
            for wire, name in WIRE_TO_STORED_NAMES.items()
            if bar[name] is not None
        }
        assert (row["msg_key"], json.loads(row["value"])) == (row["symbol"], fields)


def test_each_history_publish_returns_one_message_per_line(spark, sample, tmp_path):
    histories.history_publish(spark, sample, str(tmp_path))
    published_df = histories.history_publish(spark, sample, str(tmp_path))
    actual_df = published_df.withColumn("symbol", col("msg_key"))
    expected = run_sql(histories_sql.FILTER_DATE_RANGE, sample)
    assert_tables_equal(actual_df.select(*expected.column_names), expected)
    assert FolderTopic(f"{tmp_path}/topic").read(spark).count() == 2 * expected.num_rows


def test_publish_reads_back_only_newly_written_files(spark, inputs):
    inputs.add("topic_messages", records(["earlier"], start=7))
    folder_topic = FolderTopic(f"{inputs.path}/topic_messages.parquet")
    first_df, empty_df, second_df = (
        messages.publish(
            make_bars(spark, make_price_rows("A", closes)).coalesce(1), folder_topic
        )
        for closes in ([1.0, 2.0], [], [3.0])
    )
    assert second_df.inputFiles() and not {*first_df.inputFiles()} & {
        *second_df.inputFiles()
    }
    assert (
        collect_sorted_rows(first_df, "msg_offset"),
        collect_sorted_rows(empty_df),
    ) == ([(8,), (9,)], [])
    assert collect_sorted_rows(
        messages.decode_published_records(second_df), "msg_offset", "close"
    ) == [(10, 3.0)]
