"""Tests that hot keys are distributed across tasks without changing results."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketbars.operators import downloads, revisions
from marketbars.operators.skew import SALT, in_hot_share, salt_hot_keys, salted_join
from marketbars.plans import dashboard, dashboard_sql, linear_sql, quality_sql
from marketbars.sources.inputs import read_prices, read_table
from tests.helpers import (
    INF,
    NAN,
    assert_tables_equal,
    timestamp_at,
    day,
    numbered,
    price,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)


@pytest.fixture(scope="module")
def sides(spark):
    key_expr = "CASE WHEN id < 2000 THEN 0 WHEN id < 2900 THEN id % 50 + 1 END AS key"
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS detail")
    return spark.range(3000).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_only_hot_keys_are_salted_and_replicated(sides):
    skewed_df, lookup_df = salt_hot_keys(*sides, ["key"], ["id"])
    assert skewed_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 200
    assert collect_sorted_rows(lookup_df.groupBy(col("key") == 0).count()) == [
        (False, 58),
        (True, 2 * 20),
    ]


def test_only_hot_key_bucket_is_flagged(spark):
    df = spark.range(20_000).selectExpr("if(id % 5 = 0, 0, id) AS key")
    hot_df = df.filter(in_hot_share(df, ["key"]))
    assert hot_df.filter("key = 0").count() == 4000 and hot_df.count() < 5000
    uniform_df = df.filter("key > 0")
    assert uniform_df.filter(in_hot_share(uniform_df, ["key"])).isEmpty()


@pytest.mark.parametrize("is_hot", [False, True])
def test_version_edge_cases_match_for_regular_and_hot_keys(
    spark, inputs, monkeypatch, is_hot
):
    monkeypatch.setattr(revisions, "in_hot_share", lambda df, key: lit(is_hot))
    rows = [price("A", 0, close) for close in (NAN, None, INF, -0.0, 0.0, None)]
    rows += [price("STEADY", 0, 1.0)] * 5 + [price("ONCE", 0, 1.0)]
    for close in (1.0, 2.0):
        rows += [
            price("", 0, close),
            price(None, 0, close),
            price("A", 0, close, date=None),
        ]
    inputs.add("stock_prices", 2 * numbered(rows))
    prices_df = read_prices(spark, inputs.path)
    columns = "symbol", "version_no", "close", "from_seq", "to_seq", "deliveries"
    actual = collect_sorted_rows(
        revisions.versions(prices_df, seqs_per_block=2), *columns
    )
    assert actual == [
        ("", 1, 1.0, 13, 16, 1),
        ("", 2, 2.0, 16, None, 1),
        ("A", 1, None, 1, 4, 3),
        ("A", 2, 0.0, 4, 6, 2),
        ("A", 3, None, 6, None, 1),
    ]
    assert "-0.0" not in repr(actual)

    out_of_order_df = prices_df.filter("symbol = ''").selectExpr(
        "*",
        "timestamp_seconds(100 - seq) AS msg_time",
        "0 AS msg_partition",
        "seq AS msg_offset",
    )
    actual = collect_sorted_rows(
        revisions.versions(out_of_order_df, seqs_per_block=2), *columns
    )
    assert actual == [("", 1, 2.0, 16, 13, 1), ("", 2, 1.0, 13, None, 1)]


def test_null_seq_counts_as_delivery_but_does_not_start_version(spark, inputs):
    rows = [
        price("A", 0, close, seq=seq)
        for seq, close in [(None, 1.0), (1, 1.0), (2, 2.0)]
    ]
    inputs.add("stock_prices", 2 * rows)
    versions_df = revisions.versions(read_prices(spark, inputs.path))
    assert collect_sorted_rows(
        versions_df, "version_no", "from_seq", "to_seq", "deliveries"
    ) == [
        (1, 1, 2, 2),
        (2, 2, None, 1),
    ]


@pytest.mark.parametrize("seqs_per_block", [1, 7, 1000])
def test_versions_are_independent_of_block_size(spark, inputs, seqs_per_block):
    rng = np.random.default_rng(0)
    rows = [price("HOT", 0, close) for close in rng.choice([1.0, 1.0, 2.0, NAN], 200)]
    rows += [price("HOT", 0, None), *[price("STEADY", 0, 1.0)] * 20]
    rows = numbered(rng.permutation(rows), start=-50)
    inputs.add("stock_prices", rows + rows[::3])
    versions_df = revisions.versions(read_prices(spark, inputs.path), seqs_per_block)
    assert_tables_equal(versions_df, run_sql(quality_sql.BAR_REVISIONS, inputs.path))


@pytest.mark.parametrize(
    "name",
    [
        "requested_history",
        "missing_symbols",
        "backfill_ranges",
        "chart_series",
        "format_metrics",
    ],
)
def test_dashboard_jobs_match_sql_with_skewed_requests(spark, inputs, name):
    rng = np.random.default_rng(0)
    symbols = rng.choice(["HOT", "COLD", "hot", None], 2000, p=[0.9, 0.01, 0.01, 0.08])
    ranges = rng.integers(-1, (50, 5), (2000, 2)).tolist()
    requests = [
        {
            "symbol": symbol,
            "requested_at": timestamp_at(),
            "start_date": day(start),
            "end_date": day(start + length) if start % 11 else None,
            "days_to_show": rng.choice([None, -1, 9, 400]),
            "show_volume": rng.choice([None, True, False]),
        }
        for symbol, (start, length) in zip(symbols, ranges)
    ]
    inputs.add("history_requests", numbered(requests, "request_id"))
    inputs.add("dashboard_requests", 2 * numbered(requests, "view_id"))
    prices = make_price_rows("HOT", [*range(35), None, 0.125]) + make_price_rows(
        "COLD", [3, 0, -0.001], start=9
    )
    inputs.add("stock_prices", numbered(prices))
    expected = run_sql(getattr(dashboard_sql, name.upper()), inputs.path)
    assert_tables_equal(getattr(dashboard, name)(spark, inputs.path), expected)


@pytest.mark.parametrize("name", ["chart_series", "format_metrics"])
def test_each_salt_bucket_ranks_full_history_with_edge_cases(spark, inputs, name):
    views = [
        {"symbol": "HOT", "days_to_show": 400 if n % 20 == 0 else 7} for n in range(400)
    ]
    views += [{"symbol": symbol} for symbol in ("ONCE", "NULLS", "UNKNOWN", "", None)]
    views += [{"symbol": "HOT", "days_to_show": 364, "show_volume": False}]
    inputs.add("dashboard_requests", 2 * numbered(views, "view_id"))
    prices = (
        make_price_rows("HOT", range(400, 0, -1))
        + make_price_rows("UNSEEN", [1, 2])
        + make_price_rows("", [1, 2])
    )
    prices += (
        make_price_rows("ONCE", [5])
        + make_price_rows("NULLS", [NAN, None])
        + [price("HOT", 398, INF)]
    )
    prices += [price(None, 0, 1.0), price("HOT", 0, 1.0, date=None)]
    inputs.add("stock_prices", 2 * numbered(prices))
    expected = run_sql(getattr(dashboard_sql, name.upper()), inputs.path)
    assert_tables_equal(getattr(dashboard, name)(spark, inputs.path), expected)


@pytest.mark.parametrize("rows_per_block", [1, 16, 1000])
def test_download_forecasts_are_independent_of_block_size(
    spark, inputs, rows_per_block
):
    rng = np.random.default_rng(0)
    rows = []
    for row_no in range(-40, 200, 3):
        tickers = [
            ticker
            for ticker, probability in zip("ABC", (1, 0.9, 0.3))
            if rng.random() < probability
        ]
        labels = product(("Open", "High", "Low", "Close", "Volume"), tickers)
        cells = [
            {"field": f, "ticker": t, "value": rng.uniform(5, 9)} for f, t in labels
        ]
        row = {"download_id": 1, "row_no": row_no, "date": day(row_no // 7)}
        rows.append({**row, "cells": cells if row_no % 32 else None})
    short_download = [
        {**row, "download_id": 2, "row_no": n} for n, row in enumerate(rows[20:35])
    ]
    inputs.add("ticker_frames", rows + short_download)
    forecasts_df = downloads.forecast(
        read_table(spark, inputs.path, "ticker_frames"), rows_per_block
    )
    expected = run_sql(linear_sql.DOWNLOAD_FORECAST, inputs.path)
    assert_tables_equal(forecasts_df.select(*expected.column_names), expected)
