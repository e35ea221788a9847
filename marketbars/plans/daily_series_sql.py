"""DuckDB reference queries for the `daily_series` jobs."""

from marketbars.plans.messages_sql import valid_date
from marketbars.plans.prices_sql import BARS

_DOCUMENTS = r"""
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
FROM daily_responses
"""

_DAYS = rf"""
WITH entries AS (
    SELECT response_id, symbol, fetched_at,
           unnest(map_entries(try_cast(doc -> 'Time Series (Daily)' AS MAP(VARCHAR, JSON))))
               AS entry
    FROM ({_DOCUMENTS}) WHERE status < 400
), texts AS (
    SELECT *, entry.value ->> ['/1. open', '/2. high', '/3. low', '/4. close'] AS prices
    FROM entries
)
SELECT response_id, symbol, fetched_at, {valid_date("entry.key")} AS date,
       try_cast(prices[1] AS DOUBLE) AS open, try_cast(prices[2] AS DOUBLE) AS high,
       try_cast(prices[3] AS DOUBLE) AS low, try_cast(prices[4] AS DOUBLE) AS close,
       try_cast(regexp_extract(entry.value ->> '/5. volume', '^[+-]?\d+$') AS BIGINT) AS volume,
       date IS NOT NULL AND volume IS NOT NULL
           AND list_count(prices) = len([p FOR p IN [open, high, low, close] IF isfinite(p)])
           AS is_sound
FROM texts
"""

_VALID_DAYS = f"SELECT * FROM ({_DAYS}) QUALIFY bool_and(is_sound) OVER (PARTITION BY response_id)"

LATEST_VENDOR_BARS = f"""
SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY date DESC) AS recency
FROM ({_VALID_DAYS})
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
"""

DAILY_SERIES_INGEST = f"""
SELECT response_id, symbol, date, open, high, low, close, volume FROM ({_VALID_DAYS})
"""

CAST_VENDOR_FIELDS = DAILY_SERIES_INGEST

ROUTE_BAD_PAYLOADS = f"""
SELECT response_id, symbol,
       CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_json'
            WHEN NOT list_contains(json_keys(doc), 'Time Series (Daily)') THEN 'no_series'
            ELSE 'bad_series' END AS reason,
       if(reason = 'no_series', coalesce(doc ->> 'Note', 'Unknown error'), NULL) AS note
FROM ({_DOCUMENTS}) ANTI JOIN ({_VALID_DAYS}) USING (response_id)
"""

MERGE_DAILY_SERIES = f"""
WITH vendor AS (
    SELECT * FROM ({_VALID_DAYS})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), bars AS ({BARS})
SELECT symbol, date, v.open, v.high, v.low, v.close, b.adj_close, v.volume,
       CASE WHEN b.seq IS NULL THEN 'inserted'
            WHEN (v.open, v.high, v.low, v.close, v.volume)
                 IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.volume) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM vendor v LEFT JOIN bars b USING (symbol, date)
UNION ALL
SELECT symbol, date, open, high, low, close, adj_close, volume, 'unchanged'
FROM bars ANTI JOIN vendor USING (symbol, date)
"""

VENDOR_RECONCILIATION = f"""
WITH bars AS ({BARS}), compared AS (
    SELECT symbol, response_id, min(date) AS first_date, max(date) AS last_date,
           count(*) AS vendor_days, count(b.seq) AS shared_days,
           count(b.seq) FILTER (v.close IS DISTINCT FROM b.close) AS close_differs,
           count(b.seq) FILTER (v.volume IS DISTINCT FROM b.volume) AS volume_differs,
           max(abs(v.close - b.close)) AS max_close_gap
    FROM ({LATEST_VENDOR_BARS}) v LEFT JOIN bars b USING (symbol, date)
    GROUP BY symbol, response_id
)
SELECT symbol, response_id, vendor_days, vendor_days - shared_days AS not_stored,
       (SELECT count(*) FROM bars
        WHERE bars.symbol = compared.symbol AND date BETWEEN first_date AND last_date)
           - shared_days AS stored_only,
       close_differs, volume_differs, max_close_gap
FROM compared
"""
