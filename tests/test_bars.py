"""Test bar cleaning, indicators and summaries on series small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col
from pytest import approx

from marketbars.operators import bars, indicators, summary, trends
from marketbars.plans import prices
from marketbars.sources.tables import FolderTable
from tests.helpers import (
    CLOSES,
    INF,
    NAN,
    make_bars,
    collect_column,
    day,
    numbered,
    price,
    collect_sorted_rows,
    make_price_rows,
)


def test_compaction_keeps_entire_latest_row_and_overwrites_on_rerun(
    spark, inputs, tmp_path
):
    latest_row = price("A", 0, NAN, seq=9, high=INF, volume=None)
    null_key_rows = [price(None, 0, 1.0), price("A", 0, 1.0, date=None)]
    inputs.add(
        "stock_prices",
        numbered([latest_row, latest_row, price("A", 0, 5.0), *null_key_rows]),
    )
    prices.price_table_compact(spark, inputs.path, str(tmp_path))
    prices.price_table_compact(spark, inputs.path, str(tmp_path))
    compacted = FolderTable(f"{tmp_path}/bars").read(spark)
    assert collect_sorted_rows(compacted) == [
        ("A", day(0), 9.5, None, 9.0, None, None, None, 9, 2)
    ]
    assert collect_sorted_rows(
        FolderTable(f"{tmp_path}/keyless_rows").read(spark), "seq"
    ) == [(4,), (5,)]


def test_loading_orders_and_limits_bars(spark, inputs):
    inputs.add(
        "stock_prices",
        numbered(make_price_rows("a", CLOSES) + 2 * make_price_rows("A", CLOSES)[::-1]),
    )
    latest_bars = prices.latest_n_bars(
        spark, inputs.path, symbols=["A", "none"], lookback=3
    )
    assert [(row.recency, row.close) for row in latest_bars.collect()] == [
        (1, 19),
        (2, 13),
        (3, 17),
    ]
    ordered_rows = prices.sort_by_date(spark, inputs.path).collect()
    assert [(row.symbol, row.close) for row in ordered_rows] == [
        (s, c) for s in "Aa" for c in CLOSES
    ]


def test_rejects_column_names_differing_only_in_case(spark):
    assert bars.lower_case_columns(spark.sql("SELECT 1 AS Close")).columns == ["close"]
    with pytest.raises(ValueError, match="close"):
        bars.lower_case_columns(spark.sql("SELECT 1 AS Close, 2 AS close"))


def test_moving_average_and_trend(spark):
    columns = {"ma_5": indicators.moving_average(), "trend": indicators.trend()}
    result = make_bars(spark, make_price_rows("A", CLOSES)[::-1]).withColumns(columns)
    assert collect_column(result, "ma_5") == [None] * 4 + [
        12,
        13,
        13,
        13.6,
        14.8,
        15.4,
        15,
        16.6,
    ]
    assert (
        collect_column(result, "trend")
        == ["Down"] * 5 + "Up Down Up Up Up Down Up".split()
    )


def test_trend_is_per_symbol_and_down_for_ties_and_null_closes(spark):
    result = trends.get_recent_trends(
        make_bars(
            spark,
            make_price_rows("CYCLE", [0.1, 0.7, 0.2, 0.3, 1e9] * 4),
            make_price_rows("HOLE", [1, 2, 3, 4, 5, 6, None, 8, 9, 10, 11, 12, 13]),
            make_price_rows("RISE", range(1, 41)),
            make_price_rows("SHORT", [1, 2]),
        )
    )
    labels = {}
    for symbol, _, trend in collect_sorted_rows(result, "symbol", "date", "trend"):
        labels[symbol] = labels.get(symbol, "") + trend[0]
    assert labels == {
        "CYCLE": "D" * 10,
        "HOLE": "DDUDDDDDDU",
        "RISE": "U" * 10,
        "SHORT": "DD",
    }


def test_returns_forward_fill_closes_and_avoid_division_by_zero(spark):
    result = indicators.with_filled_returns(
        make_bars(spark, make_price_rows("A", [None, 10, None, 12, 0, 5]))
    )
    assert collect_column(result, "daily_return") == [
        None,
        None,
        0,
        approx(0.2),
        -1,
        None,
    ]


def test_price_series_never_mixes_adjusted_and_unadjusted_closes(spark):
    partially_adjusted = [price("A", 0, 10.0, adj_close=5.0), price("A", 1, 12.0)]
    adjustment_removed = [price("B", 0, 10.0, adj_close=5.0), price("B", 0, 10.0)]
    price_series = indicators.adjusted_prices(
        make_bars(spark, partially_adjusted, adjustment_removed)
    )
    assert collect_sorted_rows(price_series) == [
        ("A", day(0), 5.0, "adj_close"),
        ("A", day(1), None, "adj_close"),
        ("B", day(0), 10.0, "close"),
    ]


def test_summary(spark):
    input_bars = make_bars(
        spark,
        make_price_rows("A", CLOSES),
        make_price_rows("B", [5]),
        make_price_rows("C", [0, 5]),
        make_price_rows("D", [5, None]),
    )
    assert collect_sorted_rows(
        summary.summarise(input_bars).drop("period_bars", "last_date")
    ) == [
        ("A", 12, 19, 6, approx(46.153846), 20, 9),
        ("B", 1, 5, None, None, 6, 4),
        ("C", 2, 5, 5, None, 6, -1),
        ("D", 2, None, None, None, 11, 4),
    ]


def test_candles_skip_missing_values(spark):
    week_rows = [
        price("A", 0, 10.0, open=None),
        price("A", 1, None, open=7.0, volume=None),
    ]
    candles = summary.aggregate_candles(make_bars(spark, week_rows), ["week"])
    assert collect_sorted_rows(candles) == [
        ("A", "week", day(-3), 7, 11, 9, 10, 100, 2)
    ]


@pytest.mark.parametrize("period", [1, 7, 50])
def test_breakout_lookback_is_exactly_one_period(spark, period):
    closes = [99] + [10] * (period - 1) + [20, 30]
    breakouts = summary.detect_breakouts(
        make_bars(spark, make_price_rows("A", closes)), [period]
    )
    highs = breakouts.filter(col("side") == "high")
    assert collect_sorted_rows(highs, "date", "price", "previous_extreme") == [
        (day(period + 1), 31, 21)
    ]
