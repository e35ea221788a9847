"""DuckDB SQL equivalents of the `market` jobs."""

from marketbars.plans.prices_sql import BARS
from marketbars.plans.trends_sql import (
    ADJUSTED_PRICE_SERIES,
    HISTORY_WINDOW,
    RETURNS,
    BARS_WITH_TREND,
)

MARKET_BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline
FROM (
    SELECT date, count(*) AS symbols, count(*) FILTER (trend = 'Up') AS trending_up,
           count(*) FILTER (close > earlier) AS advancers,
           count(*) FILTER (close < earlier) AS decliners,
           count(*) FILTER (close = earlier) AS unchanged
    FROM (SELECT *, lag(close) OVER history AS earlier FROM ({BARS_WITH_TREND}) {HISTORY_WINDOW})
    GROUP BY date
)
"""

TOP_MOVERS = f"""
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY date, side ORDER BY abs(daily_return) DESC, symbol
       ))::INTEGER AS place,
       symbol, close, daily_return
FROM ({RETURNS}) WHERE daily_return <> 0
QUALIFY place <= 10
"""

PERIOD_BREAKOUTS = " UNION ALL ".join(
    f"""
    SELECT symbol, date, {period} AS period_bars, '{side}' AS side, {side} AS price,
           {agg_func}({side}) OVER period AS previous_extreme
    FROM ({BARS})
    WINDOW period AS (
        PARTITION BY symbol ORDER BY date ROWS BETWEEN {period} PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER period = {period} AND price {comparison_op} previous_extreme
    """
    for period in (30, 365)
    for side, agg_func, comparison_op in (("high", "max", ">"), ("low", "min", "<"))
)

RETURN_RISK_PROFILE = f"""
SELECT symbol, count(*) AS bars, arg_max(price, date) / arg_min(price, date) - 1 AS total_return,
       avg(step) AS mean_return, stddev_samp(step) AS volatility, max(drawdown) AS max_drawdown
FROM (
    SELECT *, price / lag(price) OVER history - 1 AS step,
           1 - price / max(price) OVER history AS drawdown
    FROM ({ADJUSTED_PRICE_SERIES}) WHERE price > 0 {HISTORY_WINDOW}
)
GROUP BY symbol
"""

WATCHLIST_CORRELATION = f"""
WITH moves AS (SELECT symbol, date, daily_return AS r FROM ({RETURNS}) WHERE r IS NOT NULL)
SELECT own.symbol, watched.symbol AS watch_symbol, count(*) AS common_days,
       if(count(DISTINCT own.r) > 1 AND count(DISTINCT watched.r) > 1, corr(own.r, watched.r), NULL)
           AS correlation,
       if(count(DISTINCT watched.r) > 1, regr_slope(own.r, watched.r), NULL) AS beta
FROM moves own JOIN moves watched USING (date)
WHERE watched.symbol IN (SELECT symbol FROM watchlist) AND own.symbol <> watched.symbol
GROUP BY 1, 2 HAVING count(*) >= 10
"""

RENAMED_SYMBOL_GROUPS = f"""
WITH RECURSIVE bars AS ({BARS}), links AS (
    SELECT a.symbol AS one, b.symbol AS other
    FROM bars a JOIN bars b USING (date, open, high, low, close, volume)
    WHERE volume > 0 GROUP BY 1, 2 HAVING count(*) >= 5
), reached(symbol, member) AS (
    SELECT symbol, symbol FROM bars WHERE recency = 1
    UNION
    SELECT symbol, other FROM reached JOIN links ON member = one
)
SELECT reached.symbol, first(member ORDER BY date DESC, member) AS current_symbol,
       count(*) AS group_size
FROM reached JOIN bars ON bars.symbol = member AND recency = 1
GROUP BY reached.symbol
"""
