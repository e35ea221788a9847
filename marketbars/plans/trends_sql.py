"""DuckDB SQL equivalents of the `trends` jobs."""

from marketbars.plans.prices_sql import BARS, KEYED_PRICES

HISTORY_WINDOW = "WINDOW history AS (PARTITION BY symbol ORDER BY date)"


def with_trend(bars_query: str) -> str:
    """Build SQL that adds the five-bar moving average, its delta and the trend to `bars_query`."""
    close_sum = " + ".join(f"lag(close, {offset}) OVER history" for offset in range(5))
    return f"""
    SELECT *, ({close_sum}) / 5 AS ma_5,
           if(ma_5 IS NULL, NULL, (close - lag(close, 5) OVER history) / 5) AS ma_delta,
           if(ma_delta > 0, 'Up', 'Down') AS trend
    FROM ({bars_query}) {HISTORY_WINDOW}
    """


BARS_WITH_TREND = with_trend(BARS)

RETURNS = f"""
SELECT symbol, date, close, close / lag(close) OVER history - 1 AS daily_return
FROM ({BARS}) WHERE close > 0 {HISTORY_WINDOW}
"""

DETECT_TRENDS = (
    f"SELECT symbol, date, close, trend FROM ({BARS_WITH_TREND}) WHERE recency <= 10"
)

INCREMENTAL_TREND_REFRESH = f"""
SELECT * FROM ({DETECT_TRENDS})
JOIN (
    SELECT symbol,
           CASE WHEN max(sent_at) < TIMESTAMPTZ '2024-11-01 00:00:00+00' THEN 1
                WHEN max(sent_at) < TIMESTAMPTZ '2024-12-15 00:00:00+00' THEN 2
                ELSE 3 END AS refreshed_in
    FROM ({KEYED_PRICES}) GROUP BY symbol
) USING (symbol)
"""

PREV_CLOSE = f"""
SELECT symbol, date, close, lag(close) OVER history AS prev_close FROM ({BARS}) {HISTORY_WINDOW}
"""

NEXT_CLOSE_TARGET = f"""
SELECT symbol, date, close, lead(close) OVER history AS target FROM ({BARS}) {HISTORY_WINDOW}
"""

DAILY_RETURNS = f"""
SELECT symbol, date, close, filled / nullif(lag(filled) OVER history, 0) - 1 AS daily_return
FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS filled
    FROM ({BARS})
) {HISTORY_WINDOW}
"""

MOVING_AVERAGE = (
    f"SELECT symbol, date, close, ma_5 AS moving_average FROM ({BARS_WITH_TREND})"
)

MOVING_AVERAGE_DELTA = f"SELECT symbol, date, close, ma_delta FROM ({BARS_WITH_TREND})"

TREND_LABEL = f"SELECT symbol, date, close, trend FROM ({BARS_WITH_TREND})"

MOVING_AVERAGE_TREND = (
    f"SELECT symbol, date, close, ma_5, ma_delta, trend FROM ({BARS_WITH_TREND})"
)

ADJUSTED_PRICE_SERIES = f"""
WITH bars AS ({BARS})
SELECT symbol, date, if(adjusted, adj_close, close) AS price,
       if(adjusted, 'adj_close', 'close') AS basis
FROM bars JOIN (SELECT symbol, count(adj_close) > 0 AS adjusted FROM bars GROUP BY 1) USING (symbol)
"""

TREND_STREAKS = f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, trend, count(*) AS bars,
       arg_min_null(close, date) AS start_close, arg_max_null(close, date) AS end_close
FROM (
    SELECT *, recency + row_number() OVER (PARTITION BY symbol, trend ORDER BY date) AS streak
    FROM ({BARS_WITH_TREND})
)
GROUP BY symbol, trend, streak
"""

TREND_WINDOW_SWEEP = f"""
SELECT window_bars, if(close > earlier, 'Up', 'Down') AS trend, count(*) AS signals,
       count(*) FILTER ((close > earlier) = (next_return > 0)) AS hits,
       hits / signals AS hit_rate, avg(next_return) AS mean_next_return
FROM (
    SELECT *, lag(close, window_bars) OVER series AS earlier,
           lead(daily_return) OVER series AS next_return
    FROM (SELECT *, unnest([3, 5, 10, 20, 30]) AS window_bars FROM ({RETURNS}))
    WINDOW series AS (PARTITION BY symbol, window_bars ORDER BY date)
)
WHERE earlier IS NOT NULL AND next_return IS NOT NULL
GROUP BY 1, 2
"""

TREND_BACKTEST = f"""
WITH labelled AS (
    SELECT *, coalesce(close > lag(close, 5) OVER history, false) AS up FROM ({RETURNS}) {HISTORY_WINDOW}
), positions AS (
    SELECT *, lag(up, 1, false) OVER history AS held, lag(up, 2, false) OVER history AS held_before
    FROM labelled {HISTORY_WINDOW}
)
SELECT symbol, count(*) FILTER (held) AS bars_held,
       count(*) FILTER (held AND NOT held_before) AS entries,
       product(if(held, 1 + daily_return, 1)) - 1 AS strategy_return,
       arg_max(close, date) / arg_min(close, date) - 1 AS hold_return
FROM positions GROUP BY symbol
"""
