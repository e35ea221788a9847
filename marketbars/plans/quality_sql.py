"""DuckDB SQL equivalents of the `quality` jobs."""

from marketbars.plans.prices_sql import BARS, FINITE_PRICES, KEYED_PRICES
from marketbars.plans.trends_sql import HISTORY_WINDOW, RETURNS

BAR_QUALITY_AUDIT = " UNION ".join(
    f"SELECT seq, '{name}' AS rule_name, symbol, date FROM ({FINITE_PRICES}) WHERE {condition}"
    for name, condition in {
        "missing_key": "symbol IS NULL OR date IS NULL",
        "missing_price": "list_count([open, high, low, close]) < 4",
        "non_positive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
        "high_below_low": "high < low",
        "outside_range": (
            "low <= high AND (open < low OR open > high OR close < low OR close > high)"
        ),
        "bad_volume": "volume IS NULL OR volume < 0",
    }.items()
)

BAR_REVISIONS = f"""
WITH deliveries AS (
    SELECT *, (open, high, low, close, adj_close, volume) AS numbers,
           numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY symbol, date ORDER BY seq)
               AS is_change
    FROM (SELECT DISTINCT * FROM ({KEYED_PRICES}))
), numbered AS (
    SELECT *,
           count(*) FILTER (is_change) OVER (PARTITION BY symbol, date ORDER BY seq) AS version_no
    FROM deliveries
)
SELECT symbol, date, version_no, open, high, low, close, adj_close, volume, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY symbol, date ORDER BY version_no) AS to_seq,
       count(*) AS deliveries
FROM numbered
GROUP BY symbol, date, version_no, open, high, low, close, adj_close, volume
QUALIFY count(*) OVER (PARTITION BY symbol, date) > 1
"""

CALENDAR_GAPS = f"""
WITH bars AS ({BARS})
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM (SELECT symbol, date, lead(date) OVER history AS next_date FROM bars {HISTORY_WINDOW})
JOIN (SELECT DISTINCT date AS day FROM bars) ON date < day AND day < next_date
GROUP BY symbol, date
"""

ADJUSTMENT_EVENTS = f"""
SELECT symbol, date, lag(date) OVER history AS previous_date, adj_close / close AS factor,
       lag(factor) OVER history AS previous_factor, factor / previous_factor AS jump
FROM ({BARS}) WHERE close > 0 AND adj_close > 0 {HISTORY_WINDOW}
QUALIFY jump > 1.002 OR jump < 0.998
"""

RETURN_OUTLIERS = f"""
SELECT *, (daily_return - avg(daily_return) OVER recent) / stddev_samp(daily_return) OVER recent
              AS z_score
FROM ({RETURNS})
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(daily_return) OVER recent = 30 AND stddev_samp(daily_return) OVER recent >= 1e-9
    AND abs(z_score) > 3
"""

HEAVY_SYMBOLS = """
SELECT symbol, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM stock_prices WHERE symbol IS NOT NULL GROUP BY symbol
QUALIFY estimated_rows * 100 >= total_rows
"""
