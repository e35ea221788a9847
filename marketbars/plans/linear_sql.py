"""DuckDB SQL equivalents of the `linear` jobs."""

from marketbars.plans.dashboard_sql import format_fixed
from marketbars.plans.histories_sql import FRAME_VALUES, ROW_TICKERS
from marketbars.plans.prices_sql import BARS
from marketbars.plans.trends_sql import BARS_WITH_TREND


def _pairs(bars_sql: str, key: str, order_by: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS pairs,
           row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC) <= (pairs + 4) // 5
               AS is_test
    FROM (
        SELECT *, lag(close) OVER series AS x, lead(close) OVER series AS y
        FROM ({bars_sql}) WINDOW series AS (PARTITION BY {key} ORDER BY {order_by})
        QUALIFY x + y + open + high + low + close + volume IS NOT NULL
    )
    """


def _forecasts(bars_sql: str, key: str, order_by: str) -> str:
    return f"""
    WITH examples AS ({_pairs(bars_sql, key, order_by)}), lines AS (
        SELECT {key}, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM examples WHERE pairs >= 10 AND NOT is_test GROUP BY {key}
    ), tested AS (
        SELECT {key}, slope, intercept, arg_max(close, {order_by}) AS input_close,
               if(min(y) = max(y), (max(abs(intercept + slope * x - y)) <= 1e-9)::DOUBLE,
                  1 - sum((intercept + slope * x - y) ** 2) / regr_syy(y, x)) AS score
        FROM examples JOIN lines USING ({key}) WHERE is_test GROUP BY {key}, slope, intercept
    ), newest AS (
        SELECT {key}, arg_max(date, {order_by}) AS last_date,
               arg_max_null(close, {order_by}) AS last_close
        FROM ({bars_sql}) GROUP BY {key}
    )
    SELECT * REPLACE (coalesce(pairs, 0) AS pairs),
           if(pairs >= 10, 'ok', 'insufficient_history') AS status,
           intercept + slope * input_close AS prediction,
           (prediction - last_close) / nullif(last_close, 0) * 100 AS change_pct,
           if(pairs >= 10, last_date + 1, NULL) AS forecast_date
    FROM newest
    LEFT JOIN (SELECT DISTINCT {key}, pairs FROM examples) USING ({key})
    LEFT JOIN tested USING ({key})
    """


PAIRS = _pairs(BARS, "symbol", "date")

CURRENT_MODELS = """
SELECT * FROM saved_models
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC, model_id DESC) = 1
"""

_FORECASTS = _forecasts(BARS, "symbol", "date")
_FITTED = f"SELECT * FROM ({_FORECASTS}) WHERE status = 'ok'"

LINEAR_FORECAST = f"""
SELECT symbol, pairs, status, slope, intercept, prediction, score, change_pct, forecast_date
FROM ({_FORECASTS})
"""

_DOWNLOADED_BARS = f"""
SELECT download_id, row_no, symbol, date, {FRAME_VALUES}
FROM ticker_frames
JOIN (SELECT DISTINCT download_id, symbol FROM ({ROW_TICKERS})) USING (download_id)
"""

DOWNLOAD_FORECAST = f"""
SELECT download_id, symbol, pairs, status, prediction, score, change_pct, forecast_date
FROM ({_forecasts(_DOWNLOADED_BARS, "download_id, symbol", "row_no")})
"""

_REQUESTED_BARS = f"""
SELECT request_id, bars.* FROM history_requests JOIN ({BARS}) bars USING (symbol)
WHERE start_date <= date AND date < end_date
"""

REQUESTED_FORECAST = f"""
SELECT request_id, symbol, coalesce(pairs, 0) AS pairs, coalesce(status, 'no_data') AS status,
       prediction, score, if(status = 'ok', last_close, NULL) AS last_close, change_pct,
       forecast_date
FROM history_requests
LEFT JOIN ({_forecasts(_REQUESTED_BARS, "request_id", "date")}) USING (request_id)
"""

LINEAR_FIT = f"SELECT symbol, slope, intercept FROM ({_FITTED})"

MODEL_STORE = LINEAR_FIT

MODEL_STORE_UPSERT = f"""
SELECT symbol, coalesce(trained.slope, saved.slope) AS slope,
       coalesce(trained.intercept, saved.intercept) AS intercept,
       if(trained.slope IS NULL, 'kept', 'trained') AS origin, model_id AS old_model_id
FROM ({LINEAR_FIT}) trained FULL JOIN ({CURRENT_MODELS}) saved USING (symbol)
"""

LINEAR_TRAINING_SET = f"""
SELECT symbol, date, close, x AS prev_close, y AS target, if(is_test, 'test', 'train') AS subset
FROM ({PAIRS}) WHERE pairs >= 10
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT symbol, date, close,
       if(recency <= (count(*) OVER (PARTITION BY symbol) + 4) // 5, 'test', 'train') AS subset
FROM ({BARS})
"""

R2_SCORE = f"SELECT symbol, score FROM ({_FITTED})"

LINEAR_PREDICT = f"SELECT symbol, input_close, prediction FROM ({_FITTED})"

FORECAST_CHANGE_PCT = (
    f"SELECT symbol, last_close, prediction, change_pct FROM ({_FITTED})"
)

NEXT_FORECAST_DATE = f"SELECT symbol, last_date, forecast_date FROM ({_FITTED})"

ROUND_OUTPUTS = f"""
SELECT symbol, round_even(f.prediction * 100, 0) / 100 AS prediction,
       round_even(f.score * 100, 0) / 100 AS score,
       '$' || {format_fixed("f.prediction")} AS prediction_text,
       {format_fixed("change_pct")} || '%' AS change_pct_text,
       {format_fixed("f.score * 100", places=1)} || '%' AS score_text
FROM ({_FITTED}) f
"""

HISTORY_WITH_FORECAST = f"""
SELECT symbol, date, close AS price, 'history' AS kind FROM ({BARS})
UNION ALL
SELECT symbol, forecast_date, prediction, 'forecast' FROM ({_FITTED})
"""

FORECAST_RANKING = f"""
SELECT (row_number() OVER (ORDER BY round(change_pct, 6) DESC, symbol))::INTEGER AS place, *
FROM (
    SELECT symbol, last_close, prediction, (prediction / last_close - 1) * 100 AS change_pct, trend
    FROM ({_FITTED}) JOIN ({BARS_WITH_TREND}) USING (symbol)
    WHERE date = (SELECT max(date) FROM ({BARS})) AND close > 0
)
QUALIFY place <= 20
"""

RECURSIVE_FORECAST = f"""
WITH RECURSIVE path AS (
    SELECT symbol, slope, intercept, (1 - recency)::INTEGER AS step, close AS estimate
    FROM ({LINEAR_FIT}) JOIN ({BARS}) USING (symbol) WHERE recency <= 2
    QUALIFY count(close) OVER (PARTITION BY symbol) = 2
    UNION ALL
    SELECT symbol, slope, intercept, step + 2, intercept + slope * estimate
    FROM path WHERE step <= 8
)
SELECT symbol, step, estimate AS prediction FROM path WHERE step >= 1
"""

LINEAR_VS_NAIVE = f"""
WITH models AS MATERIALIZED ({LINEAR_FIT})
SELECT symbol, count(*) AS test_pairs, avg(abs(intercept + slope * x - y)) AS model_mae,
       sqrt(avg((intercept + slope * x - y) ** 2)) AS model_rmse,
       avg(abs(close - y)) AS naive_mae, sqrt(avg((close - y) ** 2)) AS naive_rmse
FROM ({PAIRS}) JOIN models USING (symbol) WHERE is_test GROUP BY symbol
"""

LINEAR_WALK_FORWARD = f"""
SELECT symbol, date, count(*) OVER known AS train_pairs,
       avg(y) OVER known + (x - avg(x) OVER known)
           * if(min(x) OVER known = max(x) OVER known, 0, regr_slope(y, x) OVER known)
           AS prediction,
       y AS actual
FROM ({PAIRS})
WINDOW known AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY train_pairs >= 10
"""

SAVED_MODEL_DRIFT = f"""
SELECT model_id, symbol, count(miss) AS pairs, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM saved_models
LEFT JOIN (
    SELECT model_id, intercept + slope * x - y AS miss
    FROM ({PAIRS}) JOIN saved_models USING (symbol)
    WHERE epoch_us(saved_at) < epoch_us(date)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY saved_at DESC, model_id DESC) = 1
) USING (model_id)
GROUP BY model_id, symbol
"""
