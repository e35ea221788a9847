"""DuckDB SQL equivalents of the `dashboard` jobs."""

from marketbars.plans.daily_series_sql import LATEST_VENDOR_BARS
from marketbars.plans.prices_sql import BAR_COLUMNS, BARS


def format_fixed(expr: str, places: int = 2) -> str:
    """Return SQL that formats a number to `places` decimal places, rounding half to even."""
    scale = 10**places
    digits = f"printf('%.{places}f', round_even(abs({expr}) * {scale}, 0) / {scale})"
    return f"if({expr} < 0, '-', '') || {digits}"


METRICS = """
count(*) AS bars, max(date) AS last_date, arg_max_null(close, date) AS last_close,
last_close - max(close) FILTER (recency = 2) AS price_change,
(last_close / nullif(max(close) FILTER (recency = 2), 0) - 1) * 100 AS change_pct,
max(high) AS period_high, min(low) AS period_low
"""

DASHBOARD_SUMMARY = f"""
SELECT symbol, response_id, {METRICS}
FROM ({LATEST_VENDOR_BARS}) WHERE recency <= 30 GROUP BY symbol, response_id
"""

PRICE_SUMMARY = f"""
SELECT symbol, period_bars, {METRICS}
FROM ({BARS}) JOIN (VALUES (7), (30), (365)) periods(period_bars) ON recency <= period_bars
GROUP BY symbol, period_bars
"""

_DEFAULT_SUMMARY = f"({PRICE_SUMMARY}) WHERE period_bars = 30"

LATEST_CLOSE = f"SELECT symbol, last_date, last_close FROM {_DEFAULT_SUMMARY}"

ONE_DAY_CHANGE = f"SELECT symbol, price_change, change_pct FROM {_DEFAULT_SUMMARY}"

PERIOD_HIGH_LOW = f"SELECT symbol, period_high, period_low FROM {_DEFAULT_SUMMARY}"

PERIOD_CANDLES = f"""
SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({BARS}))
GROUP BY 1, 2, 3
"""

_SHOWN_BARS = f"""
SELECT * FROM (SELECT DISTINCT * FROM dashboard_requests) JOIN ({BARS}) USING (symbol)
WHERE recency <= least(greatest(coalesce(days_to_show, 30), 7), 365)
"""

CHART_SERIES = f"""
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY date) AS point_no, symbol, date,
       open, high, low, close, if(show_volume IS false, NULL, volume) AS volume
FROM ({_SHOWN_BARS})
"""

FORMAT_METRICS = f"""
SELECT view_id, symbol, '$' || {format_fixed("last_close")} AS price_text,
       '$' || {format_fixed("price_change")} AS change_text,
       {format_fixed("change_pct")} || '%' AS change_pct_text,
       '$' || {format_fixed("period_high")} AS high_text,
       '$' || {format_fixed("period_low")} AS low_text
FROM (SELECT view_id, symbol, {METRICS} FROM ({_SHOWN_BARS}) GROUP BY view_id, symbol)
"""

REQUESTED_HISTORY = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY date) AS bar_no,
       {BAR_COLUMNS}
FROM history_requests JOIN ({BARS}) USING (symbol)
WHERE start_date <= date AND date < end_date
"""

MISSING_SYMBOLS = f"""
SELECT request_id, symbol,
       CASE WHEN symbol IS NULL OR (start_date < end_date) IS NOT true THEN 'invalid_request'
            WHEN symbol NOT IN (SELECT symbol FROM ({BARS})) THEN 'unknown_symbol'
            ELSE 'no_bars_in_range' END AS reason
FROM history_requests ANTI JOIN ({REQUESTED_HISTORY}) USING (request_id)
"""

BACKFILL_RANGES = f"""
WITH bars AS ({BARS}), asked AS (
    SELECT *, start_date > max(end_date) OVER (
        PARTITION BY symbol ORDER BY start_date, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS follows_gap
    FROM history_requests WHERE symbol IS NOT NULL AND start_date < end_date
), ranges AS (
    SELECT symbol, min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS requests
    FROM (
        SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY symbol ORDER BY start_date) AS n
        FROM asked
    )
    GROUP BY symbol, n
)
SELECT ranges.*, count(bars.date) AS stored_days, count(days.date) - stored_days AS missing_days
FROM ranges
LEFT JOIN (SELECT DISTINCT date FROM bars) days ON start_date <= days.date AND days.date < end_date
LEFT JOIN bars ON bars.symbol = ranges.symbol AND bars.date = days.date
GROUP BY 1, 2, 3, 4
"""
