"""DuckDB SQL equivalents of the `prices` jobs, plus shared subqueries."""


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


BAR_COLUMNS = "symbol, date, open, high, low, close, adj_close, volume"

FINITE_PRICES = f"""
SELECT seq, symbol, date, {finite_or_null("open")} AS open, {finite_or_null("high")} AS high,
       {finite_or_null("low")} AS low, {finite_or_null("close")} AS close, {finite_or_null("adj_close")} AS adj_close,
       volume, sent_at
FROM stock_prices
"""

KEYED_PRICES = (
    f"SELECT * FROM ({FINITE_PRICES}) WHERE symbol IS NOT NULL AND date IS NOT NULL"
)

BARS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS recency
FROM (
    SELECT * FROM ({KEYED_PRICES})
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) = 1
)
"""

PRICE_TABLE_COMPACT = f"""
SELECT {BAR_COLUMNS}, seq, versions
FROM ({BARS})
JOIN (SELECT symbol, date, count(DISTINCT seq) AS versions FROM stock_prices GROUP BY ALL)
USING (symbol, date)
"""

PRICE_TABLE_APPEND = FINITE_PRICES

PRICE_TABLE_SCAN = (
    f"SELECT symbol, date, open, high, low, close, volume FROM ({FINITE_PRICES})"
)

PRICE_TABLE_APPEND_SCAN = PRICE_TABLE_SCAN

FILTER_SYMBOLS = f"SELECT {BAR_COLUMNS} FROM ({BARS}) JOIN watchlist USING (symbol)"

LATEST_N_BARS = f"""
SELECT symbol, recency, date, open, high, low, close, volume
FROM ({BARS}) JOIN watchlist USING (symbol)
WHERE recency <= 30
"""

TAIL_N_BARS = f"SELECT {BAR_COLUMNS} FROM ({BARS}) WHERE recency <= 30"

SORT_BY_DATE = f"SELECT {BAR_COLUMNS} FROM ({BARS}) ORDER BY symbol, date"

DROP_INCOMPLETE = f"""
SELECT {BAR_COLUMNS} FROM ({BARS}) WHERE open + high + low + close + volume IS NOT NULL
"""

MIN_HISTORY_GUARD = f"""
SELECT symbol, count(*) AS bars, if(count(*) >= 10, 'ok', 'insufficient_history') AS status
FROM ({BARS}) GROUP BY symbol
"""
