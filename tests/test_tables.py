"""Tests for folder tables, JDBC tables and Kafka topics."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import assert_true, col

from marketbars.plans import prices, prices_sql, streams, trends
from marketbars.schemas import INPUT_TABLE_SCHEMAS
from marketbars.sources.files import Folder
from marketbars.sources.inputs import Inputs
from marketbars.sources.jdbc import JdbcTable
from marketbars.sources.tables import FolderTable, KeyedTable
from marketbars.sources.topics import KafkaTopic, from_kafka_rows
from tests.helpers import (
    NAN,
    assert_tables_equal,
    timestamp_at,
    day,
    numbered,
    price,
    records,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def database():
    """Return a JDBC table in Spark's bundled in-memory Derby database; no server is required."""
    return JdbcTable(f"jdbc:derby:memory:{uuid4().hex};create=true", "prices")


def values(spark, rows_sql: str):
    return spark.sql(f"VALUES {rows_sql} AS rows(key, value)").coalesce(1)


def test_appends_accumulate_and_are_idempotent_per_label(spark, tmp_path):
    table = FolderTable(str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    for index, label in enumerate([None, None, "batch-1", "batch-1", "batch-11"]):
        table.append(values(spark, f"('a', {index})"), label)
    assert collect_sorted_rows(table.read(spark), "value") == [(0,), (1,), (2,), (4,)]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = FolderTable(str(tmp_path))
    snapshot_df = table.replace(values(spark, "('a', 1)"))
    table.replace(values(spark, "('b', 2)"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(table.read(spark)),
    ) == ([("a", 1)], [("b", 2)])
    assert len(table.superseded_folders(spark)) == 1


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = FolderTable(str(tmp_path))
    table.append(spark.range(1))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "staged failure").isNull()
    )
    with pytest.raises(Exception, match="staged failure"):
        table.append(failing_df, "x")
    assert table.read(spark).count() == 1
    table.append(spark.range(9), "x")
    assert table.read(spark).count() == 10


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], max_commits=2)
    table.upsert(values(spark, "('a', 1), ('a', 2), ('b', 1), ('b', 2)"), "first")
    table.upsert(values(spark, "('a', 3)"))
    assert collect_sorted_rows(table.read(spark)) == [("a", 3), ("b", 1), ("b", 2)]
    table.upsert(values(spark, "('c', 4)"))
    table.upsert(values(spark, "('a', 0)"), "first")
    assert len(table.superseded_folders(spark)) == 3
    assert collect_sorted_rows(table.read(spark)) == [
        ("a", 3),
        ("b", 1),
        ("b", 2),
        ("c", 4),
    ]
    assert collect_sorted_rows(table.with_current_rows(values(spark, "('a', 9)"))) == [
        ("a", 3),
        ("a", 9),
    ]


def test_small_commits_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], precedence=["value"], max_commits=2)
    table.upsert(
        spark.range(20_000).selectExpr("CAST(id AS STRING) AS key", "5 AS value"),
        "base",
    )
    table.upsert(values(spark, "('1', 9), ('2', 1)"))
    table.upsert(values(spark, "('1', 7), ('3', 6)"))
    superseded = table.superseded_folders(spark)
    assert len(superseded) == 2 and not any(
        "commit-base/" in path for path in superseded
    )
    upserted_df = table.read(spark).filter("key IN ('1', '2', '3')")
    assert collect_sorted_rows(upserted_df) == [("1", 9), ("2", 5), ("3", 6)]


def test_append_and_read_avoid_full_directory_listing(spark, tmp_path, monkeypatch):
    patterns, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda *args: patterns.append(args[1]) or original_names(*args)
    )
    monkeypatch.setattr("marketbars.sources.tables._COMMITS_PER_MANIFEST", 3)
    table = FolderTable(str(tmp_path))
    for batch_id in range(8):
        table.append(values(spark, f"('a', {batch_id})"), f"batch-{batch_id}")
    assert collect_sorted_rows(table.read(spark), "value") == [
        (batch_id,) for batch_id in range(8)
    ]
    assert patterns == [f"commit-batch-{batch_id}/*" for batch_id in range(8)]


def test_key_lookup_uses_predicate_pushdown(spark, tmp_path, capsys):
    table = KeyedTable(str(tmp_path), ["id"])
    table.upsert(spark.range(1000))
    table.with_current_rows(spark.range(1)).explain("formatted")
    assert "EqualTo(_part," in capsys.readouterr().out


def test_jdbc_skips_duplicate_lookup_after_first_new_batch(
    spark, database, monkeypatch
):
    lookups = []
    original_stored_ids = JdbcTable._stored_ids
    monkeypatch.setattr(
        JdbcTable,
        "_stored_ids",
        lambda *args: lookups.append(1) or original_stored_ids(*args),
    )
    for batch_id in (0, 1, 2, 2):
        batch_df = spark.range(1).selectExpr(
            f"{batch_id}L AS msg_offset", "0L AS msg_partition"
        )
        database.append(batch_df.coalesce(1), f"stream-{batch_id}")
    assert len(lookups) == 2
    assert spark.read.jdbc(database.url, database.name).count() == 3


def test_jdbc_append_preserves_all_rows(spark, inputs, database):
    row = price(" é'x ", 0, NAN, volume=2**63 - 1, seq=1)
    late_row = price(None, 0, 0.1, date=None, sent_at=timestamp_at(40 * 86400))
    inputs.add("stock_prices", numbered([row, row, late_row]))
    scanned_df = prices.price_table_append_scan(spark, inputs.path, table=database)
    assert_tables_equal(scanned_df, run_sql(prices_sql.PRICE_TABLE_SCAN, inputs.path))


@pytest.mark.parametrize(
    "column", ["id AS seq", "date_from_unix_date(nullif(id, 7)) AS date"]
)
def test_jdbc_read_is_partitioned(spark, database, column):
    df = spark.range(100).selectExpr(column)
    database.append(df)
    assert database.read(spark).rdd.getNumPartitions() == 16
    assert collect_sorted_rows(database.read(spark)) == collect_sorted_rows(df)


def test_jdbc_retry_completes_partial_batch_without_duplicates(spark, database):
    batch_df = spark.range(200).selectExpr(
        "id % 100 AS msg_partition", "id DIV 100 AS msg_offset"
    )
    database.append(batch_df.filter("(msg_partition + msg_offset) % 3 = 0"), "batch-0")
    database.append(batch_df, "batch-0")
    assert collect_sorted_rows(
        spark.read.jdbc(database.url, database.name)
    ) == collect_sorted_rows(batch_df)


def test_topic_to_jdbc_to_trends_end_to_end(spark, inputs, database, capsys):
    make_message = '{{"Date": "2024-01-04", "Close": {}, "symbol": "A"}}'.format
    inputs.add(
        "topic_messages",
        records([make_message(2)], msg_time=timestamp_at(9))
        + records([make_message(1)], start=1),
    )
    assert streams.stream_ingest_full(spark, inputs.path, table=database).count() == 2
    trends_df = trends.detect_trends(spark, Inputs(prices=database))
    trends_df.explain()
    assert "volume" not in capsys.readouterr().out
    assert collect_sorted_rows(trends_df) == [("A", day(0), 2, "Down")]


def test_connection_options_are_forwarded_without_exposing_credentials():
    # These hosts and credentials are made up for the test.
    topic = KafkaTopic(
        "broker.invalid:9092", "bars", {"kafka.ssl.key.password": "made-up"}
    )
    table = JdbcTable(
        "jdbc:x://db.invalid?password=made-up", "prices", {"password": "made-up"}
    )
    common_options = {
        "kafka.bootstrap.servers": topic.servers,
        "kafka.ssl.key.password": "made-up",
    }
    assert (
        topic.read_options().items() >= {**common_options, "subscribe": "bars"}.items()
    )
    assert topic.write_options().items() >= {**common_options, "topic": "bars"}.items()
    assert topic.since(1.5).read_options()["startingTimestamp"] == "1500"
    assert "made-up" not in f"{topic} {table}"


def test_kafka_rows_are_converted_to_topic_messages_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    converted_df = from_kafka_rows(spark.createDataFrame([], kafka_schema))
    assert (
        converted_df.schema
        == spark.createDataFrame([], INPUT_TABLE_SCHEMAS["topic_messages"]).schema
    )
