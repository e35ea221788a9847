"""DuckDB SQL batch queries that reproduce the final output tables of the `streams` jobs."""

from marketbars.plans.dashboard_sql import METRICS
from marketbars.plans.linear_sql import CURRENT_MODELS
from marketbars.plans.messages_sql import (
    DECODE_LEGACY_MESSAGES,
    NORMALIZE_COLUMN_CASE,
    PARSED_RECORDS,
    VALIDATED_MESSAGES,
)
from marketbars.plans.prices_sql import BAR_COLUMNS, BARS, KEYED_PRICES
from marketbars.plans.trends_sql import HISTORY_WINDOW, BARS_WITH_TREND

TOPIC_STREAM_SOURCE = """
SELECT topic, msg_time, msg_partition, msg_offset, octet_length(msg_key)::INTEGER AS msg_key_bytes,
       octet_length(value)::INTEGER AS value_bytes
FROM topic_messages WHERE topic = 'stock_data'
"""

STREAM_INGEST_NARROW = NORMALIZE_COLUMN_CASE

STREAM_INGEST_FULL = f"""
SELECT msg_partition, msg_offset, {BAR_COLUMNS} FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
"""

STREAM_INGEST_MIXED = f"""
{STREAM_INGEST_FULL}
UNION ALL
SELECT * FROM ({DECODE_LEGACY_MESSAGES})
SEMI JOIN (FROM ({VALIDATED_MESSAGES}) WHERE reason = 'legacy') USING (msg_partition, msg_offset)
"""

# Only valid when the entire topic is processed in a single micro-batch.
BATCH_PREVIEW = (
    f"{STREAM_INGEST_FULL} ORDER BY symbol, date, msg_partition, msg_offset LIMIT 5"
)

STREAM_UPSERT_BARS = f"""
WITH winners AS (
    SELECT * FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT {BAR_COLUMNS}, 'topic' AS origin FROM winners
UNION ALL
SELECT {BAR_COLUMNS}, 'stored' FROM ({BARS}) ANTI JOIN winners USING (symbol, date)
"""

STREAM_PRICE_SUMMARY = (
    f"SELECT symbol, {METRICS} FROM ({BARS}) WHERE recency <= 30 GROUP BY symbol"
)

STREAM_TREND_BOARD = f"""
SELECT symbol, date, close, ma_5, trend, lag(trend) OVER history AS previous_trend,
       (trend <> previous_trend) IS true AS turned
FROM ({BARS_WITH_TREND}) {HISTORY_WINDOW}
QUALIFY recency = 1
"""

STREAM_FEED_HEALTH = f"""
SELECT topic, to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS hour_start,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       count(*) - count(msg_key) AS unkeyed, count(*) - count(doc) AS unreadable
FROM ({PARSED_RECORDS}) GROUP BY 1, 2
"""

STREAM_PUBLISH_SESSIONS = """
WITH pauses AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY symbol ORDER BY sent_at))
                  > 300000000 AS follows_pause
    FROM stock_prices WHERE symbol IS NOT NULL
)
SELECT symbol, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY symbol ORDER BY sent_at) AS burst
    FROM pauses
)
GROUP BY symbol, burst
"""

STREAM_DROP_REPEATS = f"SELECT DISTINCT {BAR_COLUMNS} FROM ({KEYED_PRICES})"

STREAM_MODEL_SCORING = f"""
SELECT DISTINCT seq, symbol, date, close, model_id, intercept + slope * close AS prediction,
       (prediction - close) / nullif(close, 0) * 100 AS change_pct
FROM ({KEYED_PRICES}) LEFT JOIN ({CURRENT_MODELS}) USING (symbol)
WHERE close IS NOT NULL
"""

STREAM_REQUEST_DELIVERY = """
SELECT request_id, asked.symbol, count(DISTINCT seq) AS delivered, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM history_requests asked
LEFT JOIN stock_prices sent
    ON sent.symbol = asked.symbol AND start_date <= date AND date < end_date
    AND epoch_us(sent_at) BETWEEN epoch_us(requested_at) AND epoch_us(requested_at) + 60000000
GROUP BY request_id, asked.symbol
"""
