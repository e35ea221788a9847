"""DuckDB SQL equivalents of the `messages` jobs.

DuckDB's JSON parser does not support single quotes, so they are replaced with double quotes. This
is only correct if no message mixes both quote styles; the decoder tests cover that case.
"""

from marketbars.plans.prices_sql import BARS, finite_or_null

_PRICE_KEYS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
}


def valid_date(expr: str) -> str:
    """Build SQL that parses a string expression as a yyyy-MM-dd date, or null if invalid."""
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_cast({expr} AS DATE), NULL)"


def _is_number(key: str) -> str:
    return f"json_type(doc -> '{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"


def _number(key: str) -> str:
    value = finite_or_null(f"try_cast(doc ->> '{key}' AS DOUBLE)")
    return f"if({_is_number(key)}, {value}, NULL)"


def _literal(key: str) -> str:
    return (
        rf"regexp_extract(text, '[{{ ]\(?''{key}''(?:, ''[^'']*''\))?: ([^,}}]*)', 1)"
    )


def _literal_number(key: str) -> str:
    return finite_or_null(f"try_cast({_literal(key)} AS DOUBLE)")


_VOLUME = "if(json_type(doc -> 'Volume') LIKE '%BIGINT', try_cast(doc ->> 'Volume' AS BIGINT), NULL)"
_PRICES = ", ".join(f"{_number(key)} AS {name}" for name, key in _PRICE_KEYS.items())
_LITERAL_PRICES = ", ".join(
    f"{_literal_number(key)} AS {name}" for name, key in _PRICE_KEYS.items()
)
_MISTYPED_PRICE = " OR ".join(
    f"(json_type(doc -> '{key}') <> 'NULL' AND NOT {_is_number(key)})"
    for key in _PRICE_KEYS.values()
)

PARSED_RECORDS = r"""
SELECT *,
       CASE WHEN json_valid(quoted) AND regexp_matches(quoted, '^\s*\{')
                 AND NOT regexp_matches(quoted, '":\s*(nan|-?inf)\s*[,}]')
            THEN quoted::JSON END AS doc
FROM (SELECT *, try(decode(value)) AS text, replace(text, '''', '"') AS quoted FROM topic_messages)
"""

_DECODED = f"""
SELECT *, doc ->> 'Date' AS date, {_PRICES}, {_VOLUME} AS volume, doc ->> 'symbol' AS symbol
FROM ({PARSED_RECORDS}) WHERE topic = 'stock_data'
"""

_IS_DICT_TEXT = "(text LIKE '{''%}' OR text LIKE '{(''%}')"

VALIDATED_MESSAGES = rf"""
SELECT * REPLACE ({valid_date("date[:10]")} AS date),
       CASE WHEN value IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
            WHEN doc IS NULL AND {_IS_DICT_TEXT} THEN 'legacy'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {_MISTYPED_PRICE} OR (json_type(doc -> 'Volume') <> 'NULL' AND volume IS NULL)
                THEN 'bad_type'
            WHEN json_type(doc -> 'symbol') IS DISTINCT FROM 'VARCHAR' OR symbol = ''
                THEN 'no_symbol'
            WHEN {valid_date("date[:10]")} IS NULL THEN 'bad_date' END AS reason
FROM ({_DECODED})
"""

NORMALIZE_COLUMN_CASE = f"""
SELECT msg_partition, msg_offset, date, open, high, low, close, doc ->> 'Volume' AS volume
FROM ({_DECODED})
"""

_WIRE_NAMES = (
    'date AS "Date", open AS "Open", high AS "High", low AS "Low", close AS "Close"'
)

DECODE_NARROW = f"""
SELECT msg_partition, msg_offset, {_WIRE_NAMES}, volume AS "Volume" FROM ({NORMALIZE_COLUMN_CASE})
"""

DECODE_FULL = f"""
SELECT msg_partition, msg_offset, {_WIRE_NAMES},
       adj_close AS "Adj Close", volume AS "Volume", symbol
FROM ({_DECODED})
"""

RENAME_TO_STORED = f"""
SELECT msg_partition, msg_offset, date, open, high, low, close, adj_close, volume, symbol
FROM ({_DECODED})
"""

MESSAGE_REJECTS = f"""
SELECT msg_partition, msg_offset, reason, coalesce(octet_length(value), 0) AS size_bytes
FROM ({VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

DECODE_LEGACY_MESSAGES = rf"""
WITH literals AS (
    SELECT msg_partition, msg_offset, {_LITERAL_PRICES},
           regexp_extract({_literal("symbol")}, '^''(.*)''$', 1) AS symbol,
           regexp_extract({_literal("Date")}, '^(?:Timestamp\()?''(.{{10}})', 1) AS day,
           try_cast({_literal("Volume")} AS DECIMAL(38, 10)) AS shares
    FROM ({PARSED_RECORDS}) WHERE topic = 'stock_data' AND {_IS_DICT_TEXT}
)
SELECT msg_partition, msg_offset, symbol, {valid_date("day")} AS date,
       open, high, low, close, adj_close,
       if(shares = floor(shares), try_cast(shares AS BIGINT), NULL) AS volume
FROM literals WHERE symbol <> '' AND date IS NOT NULL
"""

WIRE_KEY_CENSUS = f"""
SELECT key_name, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       key_name IN ('Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'symbol')
           AS in_schema
FROM (SELECT msg_time, unnest(list_distinct(json_keys(doc))) AS key_name FROM ({_DECODED}))
GROUP BY key_name
"""

SCHEMA_FILE_SCAN = rf"""
SELECT date, open, high, low, close, adj_close, volume, symbol
FROM ({_DECODED}) WHERE text LIKE '{{%}}' AND NOT regexp_matches(text, '[\r\n]')
"""

TOPIC_PUBLISH = f"""
SELECT 'stock_data' AS topic, symbol AS msg_key, count(*) AS messages FROM ({BARS}) GROUP BY symbol
"""
