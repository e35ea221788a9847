"""DuckDB SQL equivalents of the `listings` jobs."""

from marketbars.plans.prices_sql import BARS

_LINES = r"""
WITH numbered AS (
    SELECT listing_id, fetched_at, generate_subscripts(lines, 1) - 1 AS record_no,
           unnest(lines) AS line
    FROM (
        SELECT *, [l FOR l IN regexp_split_to_array(body, '\r?\n|\r$') IF trim(l) <> ''] AS lines
        FROM listing_responses WHERE status = 200
    )
), split AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
)
SELECT split.*, head.fields AS header
FROM split JOIN (SELECT * FROM split WHERE record_no = 0) head USING (listing_id)
WHERE list_contains(head.fields, 'symbol')
QUALIFY max(len(split.fields)) OVER (PARTITION BY listing_id) = len(head.fields)
"""

_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in ("symbol", "name", "exchange", "asset_type", "state")
)

LISTING_SCAN = f"""
SELECT listing_id, fetched_at, record_no, {_FIELDS} FROM ({_LINES}) WHERE record_no > 0
"""

SYMBOL_UNIVERSE = f"""
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY symbol) AS list_order,
       symbol, is_fallback
FROM (
    SELECT listing_id, symbol, false AS is_fallback FROM ({LISTING_SCAN}) WHERE symbol IS NOT NULL
    UNION ALL
    SELECT listing_id, unnest(['AAPL', 'MSFT']), true
    FROM listing_responses ANTI JOIN ({_LINES}) USING (listing_id)
)
"""

LISTING_MASTER = f"""
SELECT symbol, name, exchange, asset_type, state, listing_id,
       min(fetched_at) OVER (PARTITION BY symbol) AS first_seen,
       count(DISTINCT listing_id) OVER (PARTITION BY symbol) AS listings
FROM ({LISTING_SCAN}) WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY fetched_at DESC, listing_id DESC, record_no DESC
) = 1
"""

LISTING_COVERAGE = f"""
SELECT symbol, coalesce(days, 0) AS stored_days, last_date,
       CASE WHEN listing_id IS NULL THEN 'unlisted'
            WHEN days IS NULL THEN 'never_stored'
            WHEN last_date = max(last_date) OVER () THEN 'current'
            ELSE 'stale' END AS coverage
FROM ({LISTING_MASTER})
FULL JOIN (SELECT symbol, count(*) AS days, max(date) AS last_date FROM ({BARS}) GROUP BY symbol)
USING (symbol)
"""
