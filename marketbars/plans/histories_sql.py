"""DuckDB SQL equivalents of the `histories` jobs."""

from marketbars.plans.messages_sql import valid_date
from marketbars.plans.prices_sql import BAR_COLUMNS, BARS, finite_or_null
from marketbars.plans.trends_sql import with_trend


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _price(name: str) -> str:
    return finite_or_null(f"try_cast({_cell(name)} AS DOUBLE)")


def _first_cell(field: str) -> str:
    return finite_or_null(
        f"[c.value FOR c IN cells IF c.ticker = symbol AND c.field = '{field}'][1]"
    )


_LINES = rf"""
WITH files AS (
    SELECT *, regexp_split_to_array(content, '\r?\n|\r$') AS lines,
           string_split(lower(lines[1]), ',') AS header
    FROM history_files
), numbered AS (
    SELECT * EXCLUDE (content, lines), generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line
    FROM files
    WHERE list_has_all(header, ['date', 'close']) AND len(list_distinct(header)) = len(header)
)
SELECT *, {valid_date(_cell("date"))} AS date, {_price("open")} AS open, {_price("high")} AS high,
       {_price("low")} AS low, {_price("close")} AS close, {_price("adj close")} AS adj_close,
       try_cast(regexp_extract({_cell("volume")}, '^[+-]?\d+$') AS BIGINT) AS volume
FROM (SELECT *, string_split(line, ',') AS cells FROM numbered WHERE line_no > 1 AND line <> '')
"""

TAG_SYMBOL = f"SELECT file_id, line_no, {BAR_COLUMNS} FROM ({_LINES})"

_IN_RANGE = "start_date <= date AND date < end_date"

FILTER_DATE_RANGE = f"{TAG_SYMBOL} WHERE {_IN_RANGE}"

_QUALIFY_LATEST_LINE = """
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
"""

HISTORY_SCAN = f"""
SELECT {BAR_COLUMNS}, file_id FROM ({_LINES}) WHERE date IS NOT NULL {_QUALIFY_LATEST_LINE}
"""

HISTORY_TO_TRENDS = f"""
SELECT symbol, date, close, trend
FROM ({with_trend(f"SELECT * FROM ({_LINES}) WHERE {_IN_RANGE} {_QUALIFY_LATEST_LINE}")})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 10
"""

FRAME_VALUES = f"""
{_first_cell("Open")} AS open, {_first_cell("High")} AS high, {_first_cell("Low")} AS low,
{_first_cell("Close")} AS close, {_first_cell("Adj Close")} AS adj_close,
{_first_cell("Volume")} AS volume
"""

ROW_TICKERS = """
SELECT *, unnest(list_distinct([c.ticker FOR c IN cells])) AS symbol FROM ticker_frames
"""

FLATTEN_TICKER_COLUMNS = f"""
SELECT * REPLACE (if(volume = floor(volume), try_cast(volume AS BIGINT), NULL) AS volume)
FROM (SELECT download_id, row_no, symbol, date, {FRAME_VALUES} FROM ({ROW_TICKERS}))
"""

DOWNLOAD_PRICE_LINE = f"""
WITH bases AS (
    SELECT download_id, cell.ticker AS symbol,
           if(bool_or(cell.field = 'Adj Close'), 'adj_close', 'close') AS basis
    FROM (SELECT download_id, unnest(cells) AS cell FROM ticker_frames)
    WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT download_id, row_no, symbol, date,
       if(basis = 'close', {_first_cell("Close")}, {_first_cell("Adj Close")}) AS price, basis
FROM ticker_frames JOIN bases USING (download_id)
"""

REPAIR_PRICE_GAPS = f"""
WITH stored AS ({BARS}), days AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS oldest, max(date) AS newest FROM stored GROUP BY symbol)
    JOIN (SELECT DISTINCT date FROM stored) ON date BETWEEN oldest AND newest
), known AS (
    SELECT {BAR_COLUMNS}, 'stored' AS origin FROM stored
    UNION ALL
    SELECT {BAR_COLUMNS}, 'download' FROM ({HISTORY_SCAN}) ANTI JOIN stored USING (symbol, date)
), filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER so_far AS last_close,
           last_value(adj_close IGNORE NULLS) OVER so_far AS last_adjusted
    FROM days LEFT JOIN known USING (symbol, date)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY date)
)
SELECT {BAR_COLUMNS}, origin FROM filled WHERE origin IS NOT NULL
UNION ALL
SELECT symbol, date, last_close, last_close, last_close, last_close, last_adjusted, 0, 'carried'
FROM filled WHERE origin IS NULL
"""
