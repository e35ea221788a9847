"""DuckDB SQL equivalents of the `forests` jobs that require no model training."""

from marketbars.plans.linear_sql import PAIRS
from marketbars.plans.prices_sql import BARS
from marketbars.plans.trends_sql import HISTORY_WINDOW, with_trend

_RECENT_EXAMPLES = f"""
SELECT *, close / nullif(lag(close) OVER history, 0) - 1 AS daily_return,
       count(*) OVER (PARTITION BY symbol) AS recent_bars
FROM ({with_trend(f"SELECT * FROM ({BARS}) WHERE recency <= 30")}) {HISTORY_WINDOW}
QUALIFY open + high + low + volume + ma_5 IS NOT NULL
"""

FOREST_FEATURES = f"""
SELECT symbol, date, open, high, low, volume, ma_5, daily_return, close
FROM ({_RECENT_EXAMPLES}) WHERE recent_bars >= 10
"""

MODEL_ELIGIBILITY = f"""
SELECT symbol, count(*) AS bars,
       count(b.open + b.high + b.low + b.close + b.volume) AS complete_bars,
       count(p.x) AS linear_pairs, linear_pairs >= 10 AS linear_ok,
       count(f.ma_5) AS forest_rows, count(*) >= 10 AND forest_rows >= 1 AS forest_ok
FROM ({BARS}) b
LEFT JOIN ({PAIRS}) p USING (symbol, date)
LEFT JOIN ({_RECENT_EXAMPLES}) f USING (symbol, date)
GROUP BY symbol
"""
