"""Test jobs on small inputs against hand-computed results.

A job and its reference SQL can misinterpret a requirement in the same way, so these cases pin
the behavior for ties, nulls and thresholds.
"""

import json
import math
from datetime import date

from pytest import approx

from marketbars.plans import (
    daily_series,
    dashboard,
    linear,
    listings,
    market,
    prices,
    quality,
    streams,
    trends,
)
from marketbars.sources.tables import KeyedTable
from tests.helpers import (
    CLOSES,
    INF,
    NAN,
    timestamp_at,
    day,
    numbered,
    price,
    records,
    make_responses,
    collect_sorted_rows,
    make_price_rows,
)


def line(close):
    """Return the prediction for `close` from the linear regression fitted to `CLOSES`."""
    return (76 + 2 * close) / 7


def add_prices(inputs, *row_lists):
    inputs.add("stock_prices", numbered(row for rows in row_lists for row in rows))
    return inputs.path


def add_requests(inputs, *ranges):
    rows = (
        {"symbol": symbol, "start_date": day(start), "end_date": end and day(end)}
        for symbol, start, end in ranges
    )
    inputs.add("history_requests", numbered(rows, "request_id"))


def add_models(inputs, *models):
    rows = (
        {
            "symbol": symbol,
            "saved_at": timestamp_at(seconds),
            "slope": slope,
            "intercept": 1.0,
        }
        for symbol, seconds, slope in models
    )
    inputs.add("saved_models", numbered(rows, "model_id"))


def approx_rows(*rows):
    return [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_bar_quality_audit(spark, inputs):
    rows = [
        price("A", 0, 5.0, high=5.0, low=4.5, volume=0, adj_close=NAN),
        price(None, 0, INF, volume=-1),
        price("A", 0, 5.0, high=4.0, low=6.0),
        *[price("A", 0, 5.0, open=0.0, seq=4)] * 2,
    ]
    violations = quality.bar_quality_audit(spark, add_prices(inputs, rows))
    assert collect_sorted_rows(violations, "seq", "rule_name") == [
        *((2, rule) for rule in ("bad_volume", "missing_key", "missing_price")),
        (3, "high_below_low"),
        (4, "non_positive_price"),
        (4, "outside_range"),
    ]


def test_calendar_gaps(spark, inputs):
    other_rows = [price("B", n, None) for n in (0, 1, 2, 4, 5, 6)] + [
        price(None, 3, 1.0)
    ]
    source = add_prices(inputs, other_rows, [price("A", 1, 1.0), price("A", 5, 1.0)])
    assert collect_sorted_rows(quality.calendar_gaps(spark, source)) == [
        ("A", day(2), day(4), 2)
    ]


def test_adjustment_events(spark, inputs):
    rows = [
        price("A", n, 1.0, adj_close=v)
        for n, v in enumerate([1.0, 1.002, None, 0.0, 0.501])
    ]
    events = quality.adjustment_events(spark, add_prices(inputs, rows))
    assert collect_sorted_rows(events) == [("A", day(4), day(1), 0.501, 1.002, 0.5)]


def test_return_outliers(spark, inputs):
    # Fifteen returns of 1 and fifteen of -0.5: their mean is 0.25, and each deviates by 0.75.
    closes = [1.0, 2.0] * 15 + [1.0, 4.0]
    histories = (
        make_price_rows("A", closes),
        make_price_rows("SHORT", closes[1:]),
        make_price_rows("FLAT", [1.0] * 31 + [9.0]),
    )
    outliers = quality.return_outliers(spark, add_prices(inputs, *histories))
    assert collect_sorted_rows(outliers) == approx_rows(
        ("A", day(31), 4.0, 3.0, 2.75 / 0.75 / math.sqrt(30 / 29))
    )


def test_heavy_symbols(spark, inputs):
    counts = {"A": 197, "ONE_PERCENT": 2, "HALF": 1, None: 50}
    source = add_prices(
        inputs, *([price(symbol, 0, 1.0)] * n for symbol, n in counts.items())
    )
    heavy_hitters = quality.heavy_symbols(spark, source)
    assert collect_sorted_rows(heavy_hitters) == [
        ("A", 197, 200),
        ("ONE_PERCENT", 2, 200),
    ]


def test_listing_coverage(spark, inputs):
    successful = make_responses("symbol\nA\nB\nC", id_column="listing_id")
    failed = make_responses("symbol\nD", id_column="listing_id", start=2, status=500)
    inputs.add("listing_responses", successful + failed)
    other_rows = [price("B", 0, 1.0), price("C", 0, 1.0, date=None), price("D", 1, 1.0)]
    source = add_prices(inputs, 2 * make_price_rows("A", [1, 2]), other_rows)
    assert collect_sorted_rows(listings.listing_coverage(spark, source)) == [
        ("A", 2, day(1), "current"),
        ("B", 1, day(0), "stale"),
        ("C", 0, None, "never_stored"),
        ("D", 1, day(1), "unlisted"),
    ]


def test_vendor_reconciliation(spark, inputs):
    vendor_bars = {1: ("2.5", "200"), 3: (None, "7"), 4: ("5", "500"), 5: ("6", "600")}
    time_series = {
        str(day(n)): {"4. close": close, "5. volume": v}
        for n, (close, v) in vendor_bars.items()
    }
    inputs.add(
        "daily_responses",
        make_responses(json.dumps({"Time Series (Daily)": time_series}), "{}"),
    )
    source = add_prices(inputs, make_price_rows("A", [1, 2, 3, None, None]))
    assert collect_sorted_rows(daily_series.vendor_reconciliation(spark, source)) == [
        ("A", 1, 4, 1, 1, 2, 1, 0.5)
    ]


def test_trend_streaks(spark, inputs):
    source = add_prices(inputs, make_price_rows("A", [*CLOSES, None]))
    assert [
        row[1:] for row in collect_sorted_rows(trends.trend_streaks(spark, source))
    ] == [
        (day(0), day(4), "Down", 5, 10, 14),
        (day(5), day(5), "Up", 1, 15, 15),
        (day(6), day(6), "Down", 1, 11, 11),
        (day(7), day(9), "Up", 3, 16, 17),
        (day(10), day(10), "Down", 1, 13, 13),
        (day(11), day(11), "Up", 1, 19, 19),
        (day(12), day(12), "Down", 1, None, None),
    ]


def test_trend_window_sweep(spark, inputs):
    source = add_prices(inputs, make_price_rows("A", [1, 4, 0, 4, 2, 4, 4, 5]))
    assert collect_sorted_rows(trends.trend_window_sweep(spark, source)) == [
        (3, "Down", 2, 1, 0.5, 0.125),
        (3, "Up", 1, 1, 1.0, 1.0),
        (5, "Up", 1, 1, 1.0, 0.25),
    ]


def test_trend_backtest(spark, inputs):
    source = add_prices(
        inputs, make_price_rows("A", CLOSES), make_price_rows("B", [4, 0, 2])
    )
    assert collect_sorted_rows(trends.trend_backtest(spark, source)) == approx_rows(
        ("A", 4, 2, 11 / 15 * 13 / 16 - 1, 0.9), ("B", 0, 0, 0.0, -0.5)
    )


def test_market_breadth(spark, inputs):
    source = add_prices(
        inputs,
        make_price_rows("A", range(1, 7)),
        make_price_rows("B", [3, 3, None, 3, 2], start=1),
    )
    assert [
        row[1:] for row in collect_sorted_rows(market.market_breadth(spark, source))
    ] == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 1, 0, 0, 1),
        (2, 0, 1, 0, 1, 2),
        (2, 0, 1, 0, 0, 3),
        (2, 0, 1, 0, 0, 4),
        (2, 1, 1, 1, 0, 4),
    ]


def test_top_movers(spark, inputs):
    tied_series = (make_price_rows(symbol, [1, 2]) for symbol in "aABCDEFGHI")
    other_series = (
        make_price_rows("Z", [1, 3]),
        make_price_rows("FLAT", [1, 1]),
        make_price_rows("DOWN", [4, 1]),
    )
    movers = market.top_movers(
        spark,
        add_prices(
            inputs, *tied_series, *other_series, make_price_rows("ZERO", [1, 0])
        ),
    )
    assert collect_sorted_rows(movers, "side", "place", "symbol") == [
        *(("gainer", rank, symbol) for rank, symbol in enumerate("ZABCDEFGHI", 1)),
        ("loser", 1, "DOWN"),
    ]


def test_return_risk_profile(spark, inputs):
    adjusted = [
        price("A", n, 9.0, adj_close=v) for n, v in enumerate([2.0, None, 4.0, 2.0])
    ]
    source = add_prices(inputs, adjusted, make_price_rows("B", [5]))
    assert collect_sorted_rows(
        market.return_risk_profile(spark, source)
    ) == approx_rows(
        ("A", 3, 0.0, 0.25, 0.75 * math.sqrt(2), 0.5), ("B", 1, 0.0, None, None, 0.0)
    )


def test_watchlist_correlation(spark, inputs):
    inputs.add("watchlist", [{"symbol": "W", "list_order": 1}])
    histories = {"W": [1, 2] * 5 + [1], "AGAINST": [4, 1] * 5 + [4], "FLAT": [3] * 11}
    rows = (make_price_rows(symbol, closes) for symbol, closes in histories.items())
    source = add_prices(inputs, *rows, make_price_rows("SHORT", [1, 2] * 5))
    assert collect_sorted_rows(
        market.watchlist_correlation(spark, source)
    ) == approx_rows(
        ("AGAINST", "W", 10, -1.0, -3.75 / 1.5), ("FLAT", "W", 10, None, 0.0)
    )


def test_model_store_upsert(spark, inputs):
    add_models(
        inputs, ("A", 0, 9.0), ("SHORT", 5, 2.0), ("SHORT", 5, 3.0), ("SHORT", 0, 4.0)
    )
    source = add_prices(
        inputs, make_price_rows("A", CLOSES), make_price_rows("SHORT", CLOSES[:11])
    )
    assert collect_sorted_rows(linear.model_store_upsert(spark, source)) == approx_rows(
        ("A", 2 / 7, 76 / 7, "trained", 1), ("SHORT", 3.0, 1.0, "kept", 3)
    )


def test_history_with_forecast(spark, inputs):
    source = add_prices(
        inputs, make_price_rows("A", CLOSES), make_price_rows("B", [None])
    )
    assert collect_sorted_rows(linear.history_with_forecast(spark, source))[
        11:
    ] == approx_rows(
        ("A", date(2024, 1, 19), 19.0, "history"),
        ("A", date(2024, 1, 20), line(13), "forecast"),
        ("B", day(0), None, "history"),
    )


def test_forecast_ranking(spark, inputs):
    current_series = (
        make_price_rows("B", CLOSES),
        make_price_rows("A", CLOSES),
        make_price_rows("FLAT", [5] * 12),
    )
    source = add_prices(
        inputs, *current_series, make_price_rows("STALE", range(1, 13), start=-1)
    )
    assert collect_sorted_rows(
        linear.forecast_ranking(spark, source, count=2)
    ) == approx_rows(
        (1, "FLAT", 5.0, 5.0, 0.0, "Down"),
        (2, "A", 19.0, line(13), (line(13) / 19 - 1) * 100, "Up"),
    )


def test_recursive_forecast(spark, inputs):
    source = add_prices(
        inputs, make_price_rows("A", CLOSES), make_price_rows("OPEN", [*CLOSES, None])
    )
    assert collect_sorted_rows(
        linear.recursive_forecast(spark, source, steps=3)
    ) == approx_rows(("A", 1, line(13)), ("A", 2, line(19)), ("A", 3, line(line(13))))


def test_linear_vs_naive(spark, inputs):
    # Absolute errors on the two test closes: 3 and 23 / 7 (linear), 4 and 6 (last-close baseline).
    errors = linear.linear_vs_naive(
        spark, add_prices(inputs, make_price_rows("A", CLOSES))
    )
    assert collect_sorted_rows(errors) == approx_rows(
        ("A", 2, 22 / 7, math.sqrt(485) / 7, 5.0, math.sqrt(26))
    )


def test_linear_walk_forward(spark, inputs):
    source = add_prices(
        inputs,
        make_price_rows("A", [*range(1, 13), 99]),
        make_price_rows("FLAT", [5] * 12 + [9]),
    )
    assert collect_sorted_rows(
        linear.linear_walk_forward(spark, source)
    ) == approx_rows(("A", day(11), 10, 13.0, 99.0), ("FLAT", day(11), 10, 5.0, 9.0))


def test_rounding_preserves_sign_of_small_negative_change(spark, inputs):
    source = add_prices(inputs, make_price_rows("A", [100] * 11 + [100.001]))
    assert collect_sorted_rows(
        linear.round_outputs(spark, source), "change_pct_text"
    ) == [("-0.00%",)]


def test_requested_forecast(spark, inputs, tmp_path):
    add_requests(
        inputs, ("A", 0, 12), ("A", 0, 12), ("A", 0, 11), ("A", 5, 5), (None, 0, 12)
    )
    source = add_prices(inputs, make_price_rows("A", [99, *CLOSES, 99], start=-1))
    expected_forecast = (
        10,
        "ok",
        line(13),
        1 - 970 / 49 / 18,
        19.0,
        -3100 / 133,
        date(2024, 1, 20),
    )
    assert collect_sorted_rows(
        linear.requested_forecast(spark, source, str(tmp_path))
    ) == approx_rows(
        (1, "A", *expected_forecast),
        (2, "A", *expected_forecast),
        (3, "A", 9, "insufficient_history", *[None] * 5),
        (4, "A", 0, "no_data", *[None] * 5),
        (5, None, 0, "no_data", *[None] * 5),
    )
    models = KeyedTable(f"{tmp_path}/models", ["symbol"]).read(spark)
    assert collect_sorted_rows(models, "symbol", "slope", "request_id") == approx_rows(
        ("A", 2 / 7, 2)
    )


def test_requested_history_and_missing_symbols(spark, inputs):
    ranges = (
        ("A", 1, 3),
        ("A", 2, 3),
        ("A", 3, 1),
        ("A", 1, None),
        ("a", 1, 3),
        ("A", -5, -1),
    )
    add_requests(inputs, *ranges)
    source = add_prices(
        inputs, make_price_rows("A", [1, None, 3, 4]), [price("A", 2, 7.0)]
    )
    history = dashboard.requested_history(spark, source)
    assert collect_sorted_rows(history, "request_id", "bar_no", "close") == [
        (1, 1, None),
        (1, 2, 7),
        (2, 1, 7),
    ]
    assert collect_sorted_rows(dashboard.missing_symbols(spark, source)) == [
        (3, "A", "invalid_request"),
        (4, "A", "invalid_request"),
        (5, "a", "unknown_symbol"),
        (6, "A", "no_bars_in_range"),
    ]


def test_backfill_ranges(spark, inputs):
    add_requests(
        inputs, ("A", 0, 3), ("A", 1, 2), ("A", 3, 4), ("A", 5, 9), ("A", 4, 4)
    )
    source = add_prices(
        inputs, 2 * make_price_rows("A", [1, None]), make_price_rows("B", range(6))
    )
    assert collect_sorted_rows(dashboard.backfill_ranges(spark, source)) == [
        ("A", day(0), day(4), 3, 2, 2),
        ("A", day(5), day(9), 1, 0, 1),
    ]


def test_chart_series(spark, inputs):
    views = [
        {"symbol": "A", "days_to_show": 2, "show_volume": False},
        {"symbol": "A"},
        {},
    ]
    inputs.add("dashboard_requests", 2 * numbered(views, "view_id"))
    points = dashboard.chart_series(
        spark, add_prices(inputs, make_price_rows("A", range(1, 9)))
    )
    assert collect_sorted_rows(points, "view_id", "point_no", "close", "volume") == [
        *((1, n, n + 1, None) for n in range(1, 8)),
        *((2, n, n, 100 * n) for n in range(1, 9)),
    ]


def test_incomplete_bars_are_dropped_but_count_as_history(spark, inputs):
    corrections = [price("A", 8, 1.0, volume=None), price("A", 9, NAN)]
    source = add_prices(
        inputs,
        make_price_rows("A", range(10)),
        corrections,
        2 * make_price_rows("B", range(9)),
    )
    complete_counts = prices.drop_incomplete(spark, source).groupBy("symbol").count()
    assert collect_sorted_rows(complete_counts) == [("A", 8), ("B", 9)]
    assert collect_sorted_rows(prices.min_history_guard(spark, source)) == [
        ("A", 10, "ok"),
        ("B", 9, "insufficient_history"),
    ]
    assert collect_sorted_rows(dashboard.latest_close(spark, source)) == [
        ("A", day(9), None),
        ("B", day(8), 8),
    ]


def test_stream_upsert_bars(spark, inputs):
    def make_message(day_index, **fields):
        return json.dumps({"symbol": "A", "Date": str(day(day_index)), **fields})

    newer_records = records(
        [make_message(0), make_message(2, Close=3), make_message(1, Close="9")],
        msg_time=timestamp_at(9),
    )
    inputs.add(
        "topic_messages", newer_records + records([make_message(2, Close=4)], start=3)
    )
    merged = streams.stream_upsert_bars(
        spark, add_prices(inputs, make_price_rows("A", [1, 2]))
    )
    assert collect_sorted_rows(merged, "date", "close", "origin") == [
        (day(0), None, "topic"),
        (day(1), 2, "stored"),
        (day(2), 3, "topic"),
    ]


def test_stream_feed_health(spark, inputs):
    first_hour = records(
        ["{'a': NaN}", "{'a': nan}", None], msg_time=timestamp_at(3599.999999)
    )
    second_hour = records(["{}"], start=3, msg_time=timestamp_at(3600), msg_key=b"A")
    inputs.add(
        "topic_messages", first_hour + second_hour + records(["{}"], topic="other")
    )
    assert collect_sorted_rows(streams.stream_feed_health(spark, inputs.path)) == [
        ("other", timestamp_at(0), 1, 2, 1, 0),
        ("stock_data", timestamp_at(0), 3, 20, 3, 2),
        ("stock_data", timestamp_at(3600), 1, 2, 0, 0),
    ]


def test_stream_drop_repeats(spark, inputs):
    source = add_prices(
        inputs, [price("A", 0, close) for close in (1.0, 2.0, 1.0, NAN, None)]
    )
    assert collect_sorted_rows(streams.stream_drop_repeats(spark, source), "close") == [
        (None,),
        (1,),
        (2,),
    ]


def test_stream_model_scoring(spark, inputs):
    add_models(inputs, ("A", 5, 3.0), ("A", 5, 2.0), ("A", 0, 9.0))
    replayed = [price("A", 0, 4.0, seq=0)] * 2
    source = add_prices(
        inputs, make_price_rows("A", [0, NAN]), make_price_rows("B", [1]), replayed
    )
    scores = streams.stream_model_scoring(spark, source)
    assert collect_sorted_rows(
        scores, "seq", "model_id", "prediction", "change_pct"
    ) == [
        (0, 2, 9.0, 125.0),
        (1, 2, 1.0, None),
        (3, None, None, None),
    ]
