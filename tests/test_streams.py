"""Tests that streams match batch results regardless of arrival order, batching or crashes."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketbars.operators.skew import SALT, salt_hot_keys
from marketbars.plans import (
    histories,
    histories_sql,
    prices,
    quality,
    streams,
    streams_sql,
    trends,
    trends_sql,
)
from marketbars.sources import messages
from marketbars.sources.inputs import Inputs
from marketbars.sources.tables import FolderTable
from marketbars.streaming import delivery
from marketbars.sources.topics import FolderTopic
from tests.helpers import (
    assert_tables_equal,
    timestamp_at,
    make_bars,
    day,
    numbered,
    price,
    records,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)

MESSAGE = '{"Date": "2024-01-04", "Close": 1.5, "symbol": "A"}'

# Job name -> (streaming input tables, static input tables).
JOB_INPUTS = {
    "stream_ingest_narrow": (["topic_messages"], []),
    "stream_ingest_full": (["topic_messages"], []),
    "stream_ingest_mixed": (["topic_messages"], []),
    "stream_upsert_bars": (["topic_messages"], ["stock_prices"]),
    "stream_feed_health": (["topic_messages"], []),
    "stream_price_summary": (["stock_prices"], []),
    "stream_trend_board": (["stock_prices"], []),
    "stream_publish_sessions": (["stock_prices"], []),
    "stream_drop_repeats": (["stock_prices"], []),
    "stream_model_scoring": (["stock_prices"], ["saved_models"]),
    "stream_request_delivery": (["stock_prices", "history_requests"], []),
}


@pytest.fixture
def crash_after(monkeypatch):
    """Inject a single failure right after the first append whose label has the given suffix."""

    def inject_failure(label_suffix: str) -> None:
        original_append = FolderTable.append

        def append_then_crash(table, rows, label=None):
            original_append(table, rows, label)
            if label and label.endswith(label_suffix):
                monkeypatch.setattr(FolderTable, "append", original_append)
                raise RuntimeError("staged crash")

        monkeypatch.setattr(FolderTable, "append", append_then_crash)

    return inject_failure


@pytest.mark.parametrize("name", JOB_INPUTS)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, data_dir, inputs, tmp_path, crash_after, name
):
    streaming_tables, static_tables = JOB_INPUTS[name]
    for table in streaming_tables + static_tables:
        rows = pq.read_table(data_dir / "sf0.001" / f"{table}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(rows))
        for batch_indices in np.array_split(
            shuffled_indices, 3 if table in streaming_tables else 1
        ):
            inputs.add(table, rows.take(batch_indices))
    job = getattr(streams, name)
    source = Inputs(inputs.path, files_per_batch=1)
    crash_after("-1")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        job(spark, source, str(tmp_path))
    expected = run_sql(getattr(streams_sql, name.upper()), inputs.path)
    assert_tables_equal(job(spark, source, str(tmp_path)), expected)


def test_messages_are_stored_or_quarantined_exactly_once(
    spark, inputs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "marketbars")
    inputs.add("topic_messages", records([MESSAGE] * 7 + ["junk"]))
    streams.stream_ingest_full(spark, inputs.path, str(tmp_path))
    assert (
        len([entry for entry in caplog.records if entry.name.startswith("marketbars")])
        == 5
    )
    assert streams.stream_ingest_full(spark, inputs.path, str(tmp_path)).count() == 7
    inputs.add("topic_messages", records([MESSAGE, None], start=8))
    assert streams.stream_ingest_full(spark, inputs.path, str(tmp_path)).count() == 8
    rejected_df = FolderTable(f"{tmp_path}/rejected_messages").read(spark)
    assert collect_sorted_rows(rejected_df, "msg_offset", "value") == [
        (7, b"junk"),
        (9, None),
    ]


def test_follow_mode_runs_until_stopped(spark, inputs, tmp_path):
    table = FolderTable(str(tmp_path / "own_table"))

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    inputs.add("topic_messages", records([MESSAGE]))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_ingest_narrow,
            spark,
            inputs.path,
            str(tmp_path),
            table,
            follow=True,
        )
        try:
            wait_for_batches(1)
            inputs.add("topic_messages", records([MESSAGE], start=1))
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2
    assert table.read(spark).columns[2:] == [
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
    ]


def test_late_row_merges_adjacent_sessions(spark, inputs):
    for seconds in ([0, 600, 900.000001], [300, 300]):
        inputs.add(
            "stock_prices",
            numbered(price("A", 0, 1.0, sent_at=timestamp_at(s)) for s in seconds),
        )
    sessions_df = streams.stream_publish_sessions(
        spark, Inputs(inputs.path, files_per_batch=1)
    )
    assert collect_sorted_rows(
        sessions_df, "session_start", "session_end", "row_count"
    ) == [
        (timestamp_at(0), timestamp_at(600), 4),
        (timestamp_at(900.000001), timestamp_at(900.000001), 1),
    ]


def test_delivery_window_is_inclusive_and_end_date_is_exclusive(spark, inputs):
    seconds = [29.999999, 30, 60, 90, 90.000001, 120, 120.000001]
    rows = numbered(
        price("A", n, 1.0, sent_at=timestamp_at(s)) for s in seconds for n in (0, 1)
    )
    inputs.add("stock_prices", 2 * rows)
    requests = [
        {
            "symbol": symbol,
            "requested_at": timestamp_at(s),
            "start_date": day(0),
            "end_date": day(1),
        }
        for symbol, s in [("A", 30), ("A", 60), ("a", 30), (None, 30)]
    ]
    inputs.add("history_requests", numbered(requests, "request_id"))
    assert collect_sorted_rows(streams.stream_request_delivery(spark, inputs.path)) == [
        (1, "A", 3, timestamp_at(30), timestamp_at(90)),
        (2, "A", 4, timestamp_at(60), timestamp_at(120)),
        (3, "a", 0, None, None),
        (4, None, 0, None, None),
    ]


def test_incremental_refresh_recovers_from_crash(
    spark, data_dir, tmp_path, crash_after
):
    source = str(data_dir / "sf0.001")
    crash_after(str(date(2024, 12, 15)))
    with pytest.raises(RuntimeError, match="staged crash"):
        trends.incremental_trend_refresh(spark, source, str(tmp_path))
    result_df = trends.incremental_trend_refresh(spark, source, str(tmp_path))
    assert_tables_equal(
        result_df, run_sql(trends_sql.INCREMENTAL_TREND_REFRESH, source)
    )


def test_history_to_trends_recovers_without_republishing(
    spark, data_dir, tmp_path, crash_after
):
    source = str(data_dir / "sf0.001")
    crash_after("-0")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        histories.history_to_trends(spark, source, str(tmp_path))
    result_df = histories.history_to_trends(spark, source, str(tmp_path))
    assert_tables_equal(result_df, run_sql(histories_sql.HISTORY_TO_TRENDS, source))
    published_df = FolderTopic(f"{tmp_path}/topic").read(spark)
    assert (
        published_df.count()
        == run_sql(histories_sql.FILTER_DATE_RANGE, source).num_rows
    )


def test_republishing_does_not_change_trends(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    topic = FolderTopic(str(tmp_path))
    histories.history_publish(spark, source, topic=topic)
    result_df = histories.history_to_trends(spark, source, topic=topic)
    assert_tables_equal(result_df, run_sql(histories_sql.HISTORY_TO_TRENDS, source))


def test_backlog_is_split_into_micro_batches(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr("marketbars.sources.files._BATCH_BYTES_PER_CORE", 1)
    for start in range(3):
        inputs.add("topic_messages", records([MESSAGE], start))
    assert streams.topic_stream_source(spark, inputs.path, str(tmp_path)).count() == 3
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_stream_rejects_state_from_different_job_or_parameters(spark, inputs, tmp_path):
    inputs.add("stock_prices", numbered([price("A", 0, 1.0)]))
    streams.stream_price_summary(spark, inputs.path, str(tmp_path))
    with pytest.raises(ValueError, match="state of stream_price_summary-30"):
        streams.stream_price_summary(spark, inputs.path, str(tmp_path), period=90)
    with pytest.raises(ValueError, match="state of stream_price_summary-30"):
        streams.stream_trend_board(spark, inputs.path, str(tmp_path))


def test_price_jobs_read_from_topic_and_ingested_table(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    table = FolderTable(f"{tmp_path}/prices")
    for close in (1.0, 2.0):
        messages.publish(make_bars(spark, [price("A", 0, close)]), topic)
    board_df = streams.stream_trend_board(spark, Inputs(topic=topic))
    assert collect_sorted_rows(board_df, "symbol", "close") == [("A", 2.0)]

    streams.stream_ingest_full(spark, Inputs(topic=topic), table=table)
    versions_df = quality.bar_revisions(spark, Inputs(prices=table))
    assert collect_sorted_rows(versions_df, "version_no", "close") == [
        (1, 1.0),
        (2, 2.0),
    ]
    compacted_df = prices.price_table_compact(spark, Inputs(prices=table))
    assert collect_sorted_rows(compacted_df, "close", "versions") == [(2.0, 2)]


def test_jobs_apply_correction_with_lower_offset_in_another_partition(
    spark, inputs, tmp_path
):
    inputs.add("topic_messages", records([MESSAGE], start=50))
    correction = MESSAGE.replace("1.5", "2.0")
    inputs.add(
        "topic_messages",
        records([correction], msg_partition=1, msg_time=timestamp_at(900)),
    )
    topic_source = Inputs(
        topic=FolderTopic(f"{inputs.path}/topic_messages.parquet", files_per_batch=1)
    )
    assert collect_sorted_rows(
        streams.stream_trend_board(spark, topic_source), "close"
    ) == [(2.0,)]
    assert collect_sorted_rows(
        streams.stream_price_summary(spark, topic_source), "last_close"
    ) == [(2.0,)]

    table_source = Inputs(prices=FolderTable(f"{tmp_path}/prices"))
    streams.stream_ingest_full(spark, inputs.path, table=table_source.prices)
    assert collect_sorted_rows(trends.detect_trends(spark, table_source), "close") == [
        (2.0,)
    ]
    assert collect_sorted_rows(
        trends.incremental_trend_refresh(spark, table_source), "close"
    ) == [(2.0,)]
    versions_df = quality.bar_revisions(spark, table_source)
    assert collect_sorted_rows(versions_df, "version_no", "close", "to_seq") == [
        (1, 1.5, 1),
        (2, 2.0, None),
    ]


def test_refresh_applies_late_rows_and_is_noop_without_new_data(
    spark, inputs, tmp_path
):
    output_dir = tmp_path / "trends"
    inputs.add("stock_prices", numbered(make_price_rows("A", range(1, 8))))
    trends.incremental_trend_refresh(spark, inputs.path, str(output_dir))
    inputs.add(
        "stock_prices", numbered([price("A", 6, 0.5), price("NEW", 0, 1.0)], start=8)
    )
    # A run filtered to one symbol must not mark the other symbol's rows as processed.
    trends.incremental_trend_refresh(
        spark, Inputs(inputs.path, symbols=["NEW"]), str(output_dir)
    )
    refreshed_df = trends.incremental_trend_refresh(spark, inputs.path, str(output_dir))
    expected = collect_sorted_rows(trends.detect_trends(spark, inputs.path))
    assert collect_sorted_rows(refreshed_df.drop("refreshed_in")) == expected
    assert expected[-2:] == [("A", day(6), 0.5, "Down"), ("NEW", day(0), 1.0, "Down")]

    files_before = set(output_dir.rglob("*"))
    trends.incremental_trend_refresh(spark, inputs.path, str(output_dir))
    assert set(output_dir.rglob("*")) == files_before


def test_new_row_rewrites_only_same_day_sessions(spark, inputs, tmp_path):
    hourly_rows = (
        price("A", 0, 1.0, sent_at=timestamp_at(3600 * hour)) for hour in range(5000)
    )
    inputs.add("stock_prices", numbered(hourly_rows))
    inputs.add(
        "stock_prices", [price("A", 0, 1.0, sent_at=timestamp_at(86_400 - 300), seq=0)]
    )
    source = Inputs(inputs.path, files_per_batch=1)
    sessions_df = streams.stream_publish_sessions(spark, source, str(tmp_path))
    actual = collect_sorted_rows(
        sessions_df, "session_start", "session_end", "row_count"
    )
    assert len(actual) == 5000 and actual[24] == (
        timestamp_at(86_400 - 300),
        timestamp_at(86_400),
        2,
    )
    (second_batch_path,) = tmp_path.glob("sessions/commit-*-1/*")
    assert spark.read.parquet(str(second_batch_path)).count() == 25


def test_requests_with_same_timestamp_are_distributed_across_tasks(
    spark, inputs, monkeypatch
):
    max_group_sizes = []

    def salt_and_record_max_group_size(skewed_df, lookup_df, key, spread_by):
        skewed_df, lookup_df = salt_hot_keys(skewed_df, lookup_df, key, spread_by)
        max_group_sizes.append(
            max(collect_sorted_rows(skewed_df.groupBy(*key, SALT).count(), "count"))[0]
        )
        return skewed_df, lookup_df

    monkeypatch.setattr(delivery, "salt_hot_keys", salt_and_record_max_group_size)
    rows = (price("A", 0, 1.0, sent_at=timestamp_at(n / 50)) for n in range(6000))
    inputs.add("stock_prices", numbered(rows))
    request = {
        "symbol": "A",
        "requested_at": timestamp_at(30.05),
        "start_date": day(0),
        "end_date": day(1),
    }
    inputs.add("history_requests", numbered([request] * 5000, "request_id"))
    actual = collect_sorted_rows(
        streams.stream_request_delivery(spark, inputs.path).drop("request_id")
    )
    assert actual == [("A", 3000, timestamp_at(30.06), timestamp_at(90.04))] * 5000
    # Four timelines get 5,000 lookups each; an even distribution is 625 rows per group.
    assert max(max_group_sizes) < 750


@pytest.mark.parametrize(
    "most_requests, most_rows", [(0, 0), (4, 1000), (1000, 20), (1000, 1000)]
)
def test_delivery_edge_cases_match_for_regular_and_hot_minutes(
    spark, inputs, monkeypatch, most_requests, most_rows
):
    monkeypatch.setattr(delivery, "MAX_PAIRED_REQUESTS", most_requests)
    monkeypatch.setattr(delivery, "MAX_PAIRED_ROWS", most_rows)
    seconds = [29.999999, 30, 60, 90, 90.000001, 120, 120.000001]
    rows = [
        price("A", n, 1.0, sent_at=timestamp_at(s))
        for s in seconds
        for n in (-1, 0, 1, 2)
    ]
    rows += [
        price(None, 0, 1.0, sent_at=timestamp_at(45)),
        price("A", 0, 1.0, sent_at=timestamp_at(45), date=None),
    ]
    rows += [
        price("B", 0, 1.0, sent_at=None),
        price("B", 0, 1.0, sent_at=timestamp_at(45), seq=None),
    ]
    inputs.add("stock_prices", 2 * numbered(rows))
    base_request = {
        "symbol": "A",
        "requested_at": timestamp_at(30),
        "start_date": day(0),
        "end_date": day(1),
    }
    overrides = [
        {},
        {"requested_at": timestamp_at(60)},
        {"symbol": "B"},
        {"symbol": None},
        {"requested_at": None},
        {"start_date": None},
        {"start_date": day(2)},
        {},
        {"request_id": 8},
    ]
    inputs.add(
        "history_requests",
        numbered(
            ({**base_request, **override} for override in overrides), "request_id"
        ),
    )
    assert collect_sorted_rows(streams.stream_request_delivery(spark, inputs.path)) == [
        (1, "A", 3, timestamp_at(30), timestamp_at(90)),
        (2, "A", 4, timestamp_at(60), timestamp_at(120)),
        (3, "B", 0, timestamp_at(45), timestamp_at(45)),
        (4, None, 0, None, None),
        *((request_id, "A", 0, None, None) for request_id in (5, 6, 7)),
        (8, "A", 6, timestamp_at(30), timestamp_at(90)),
    ]


@pytest.mark.parametrize("limit", ["MAX_PAIRED_REQUESTS", "MAX_PAIRED_ROWS"])
def test_timelines_are_built_only_for_hot_minutes(spark, inputs, monkeypatch, limit):
    timeline_symbols = set()

    def salt_and_record_symbols(skewed_df, lookup_df, key, spread_by):
        timeline_symbols.update(
            collect_sorted_rows(skewed_df, "symbol")
            + collect_sorted_rows(lookup_df, "symbol")
        )
        return salt_hot_keys(skewed_df, lookup_df, key, spread_by)

    monkeypatch.setattr(delivery, "salt_hot_keys", salt_and_record_symbols)
    monkeypatch.setattr(delivery, limit, 2)
    symbols = ["COLD"] * 2 + ["HOT"] * 3
    inputs.add("stock_prices", numbered(price(symbol, 0, 1.0) for symbol in symbols))
    base_request = {
        "requested_at": timestamp_at(),
        "start_date": day(0),
        "end_date": day(1),
    }
    requests = ({**base_request, "symbol": symbol} for symbol in symbols)
    inputs.add("history_requests", numbered(requests, "request_id"))
    actual = collect_sorted_rows(
        streams.stream_request_delivery(spark, inputs.path), "symbol", "delivered"
    )
    assert actual == [("COLD", 2)] * 2 + [("HOT", 3)] * 3
    assert timeline_symbols == {("HOT",)}


def test_minute_that_becomes_hot_in_later_batch_is_counted_without_join(
    spark, inputs, monkeypatch, capsys
):
    original_is_crowded = delivery._is_crowded

    def explain_and_check_skew(endpoints_df, rows_df):
        rows_df.explain()
        return original_is_crowded(endpoints_df, rows_df)

    monkeypatch.setattr(delivery, "_is_crowded", explain_and_check_skew)
    monkeypatch.setattr(delivery, "MAX_PAIRED_ROWS", 2)
    for start in (1, 3):
        inputs.add("stock_prices", numbered(2 * [price("A", 0, 1.0)], start=start))
    request = {
        "symbol": "A",
        "requested_at": timestamp_at(),
        "start_date": day(0),
        "end_date": day(1),
    }
    inputs.add("history_requests", numbered([request], "request_id"))
    result_df = streams.stream_request_delivery(
        spark, Inputs(inputs.path, files_per_batch=1)
    )
    assert collect_sorted_rows(result_df) == [
        (1, "A", 4, timestamp_at(), timestamp_at())
    ]
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Join" not in plans
