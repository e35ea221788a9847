"""Build price series and training pairs for each ticker in each downloaded frame.

Unlike deduplicated bars, a download may contain duplicate dates, so its row count is not bounded
by the calendar. Downloads are therefore processed in blocks of row numbers, and only block
summaries are combined per download.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketbars.functions.numbers import is_constant
from marketbars.operators import linear
from marketbars.operators.bars import SeriesSpec
from marketbars.operators.skew import salted_join
from marketbars.schemas import OHLCV
from marketbars.session import checkpoint, get_shuffle_partitions
from marketbars.sources import frames

ROWS_PER_BLOCK = 2**14

_SERIES_KEY = ("download_id", "symbol")
_BLOCK = SeriesSpec(key=("download_id", "block"), order="row_no")
_TICKER_IN_BLOCK = SeriesSpec(key=(*_BLOCK.key, "symbol"), order="row_no")


def select_price_basis(df: DataFrame) -> DataFrame:
    """Select the `basis` per download and ticker: `adj_close` if any cell has it, else `close`."""
    cells = df.select("download_id", inline("cells")).filter(col("ticker").isNotNull())
    basis = when(bool_or(col("field") == "Adj Close"), "adj_close").otherwise("close")
    return cells.groupBy("download_id", col("ticker").alias("symbol")).agg(
        basis.alias("basis")
    )


def build_price_series(df: DataFrame, basis_df: DataFrame) -> DataFrame:
    """Return a `price` for each row and each ticker in its download, using the ticker's `basis`."""
    # Append each ticker's basis as an extra cell so that the ticker appears even in empty rows.
    adjusted_flag = (col("basis") == "adj_close").cast("double").alias("value")
    basis_cell = struct(
        lit("basis").alias("field"), col("symbol").alias("ticker"), adjusted_flag
    )
    bases_by_download = basis_df.groupBy("download_id").agg(
        collect_list(basis_cell).alias("bases")
    )
    joined = salted_join(df, bases_by_download, ["download_id"], ["row_no"])
    cells = concat(
        frames.label_cells(col("cells")),
        frames.label_cells(col("bases"), {"basis": "is_adjusted"}),
    )
    is_adjusted = col("is_adjusted") == 1
    return frames.explode_by_ticker(
        joined, cells, ("close", "adj_close", "is_adjusted")
    ).select(
        *("download_id", "row_no", "symbol", "date"),
        when(is_adjusted, col("adj_close")).otherwise(col("close")).alias("price"),
        when(is_adjusted, "adj_close").otherwise("close").alias("basis"),
    )


def forecast(df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Forecast per download and ticker, as in `linear.forecast`. Rows missing the ticker are gaps.

    A typical download fits in one block, so it needs no block summaries and only one shuffle.
    """
    df = df.withColumn("block", expr(f"row_no div {rows_per_block}"))
    download_stats = df.groupBy("download_id").agg(
        is_constant(col("block")).alias("is_one_block")
    )
    multi_block_ids = download_stats.filter("NOT is_one_block")
    if multi_block_ids.isEmpty():
        return _fit_forecasts(_single_block_bars(df))
    single_block_df, multi_block_df = (
        df.join(multi_block_ids, "download_id", how) for how in ("anti", "semi")
    )
    multi_block_bars = _with_train_test_split(
        checkpoint(_with_neighbours(_with_block_boundaries(multi_block_df)))
    )
    return _fit_forecasts(_single_block_bars(single_block_df)).unionByName(
        _fit_forecasts(multi_block_bars)
    )


def _fit_forecasts(bars: DataFrame) -> DataFrame:
    latest_aggs = (
        F.max(when(col("row_no") == col("final.row_no"), col("close"))).alias(
            "last_close"
        ),
        F.max("final.date").alias("last_date"),
    )
    return linear.forecast_from_splits(bars, _SERIES_KEY, "row_no", latest_aggs)


def _single_block_bars(df: DataFrame) -> DataFrame:
    """Build bars with train/test labels for downloads that fit in a single block."""
    last_row = F.max(struct("row_no", "date")).over(_BLOCK.whole())
    boundary_columns = {"before": lit(None), "after": lit(None), "final": last_row}
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "download_id")
    pair_windows = _TICKER_IN_BLOCK.so_far(), _TICKER_IN_BLOCK.whole()
    split_label = linear.pair_split_label(*map(count_if("is_pair").over, pair_windows))
    return _with_neighbours(partitioned.withColumns(boundary_columns)).withColumn(
        "subset", split_label
    )


def _with_block_boundaries(df: DataFrame) -> DataFrame:
    """Add the closes `before` and `after` each row's block, and the download's `final` row."""
    blocks = SeriesSpec(key=("download_id",), order="block")
    prev_close_cells = _closes_as("prev_close")
    target_cells = _closes_as("target")
    boundaries = df.groupBy(*_BLOCK.key).agg(
        lag(max_by(prev_close_cells, "row_no"))
        .over(blocks.oldest_first())
        .alias("before"),
        lead(min_by(target_cells, "row_no")).over(blocks.oldest_first()).alias("after"),
        F.max(F.max(struct("row_no", "date"))).over(blocks.whole()).alias("final"),
    )
    return df.join(boundaries, [*_BLOCK.key])


def _with_neighbours(df: DataFrame) -> DataFrame:
    """Explode rows with block boundaries into one bar per ticker, with previous and next closes."""
    block_window = _BLOCK.oldest_first()
    prev_close_cells = _closes_as("prev_close")
    target_cells = _closes_as("target")
    neighbours = {
        "before": coalesce(lag(prev_close_cells).over(block_window), "before", array()),
        "after": coalesce(lead(target_cells).over(block_window), "after", array()),
    }
    cells = concat(frames.label_cells(col("cells")), "before", "after")
    close_columns = ("prev_close", "target")
    return (
        frames.explode_by_ticker(
            df.withColumns(neighbours), cells, (*OHLCV, *close_columns)
        )
        .withColumn("is_pair", linear.is_pair())
        .select(
            *_TICKER_IN_BLOCK.key, "row_no", "close", *close_columns, "is_pair", "final"
        )
    )


def _closes_as(column: str) -> Column:
    """Return a row's close cells, relabelled as `column` for use by an adjacent row."""
    closes = F.filter("cells", lambda cell: cell["field"] == "Close")
    return frames.label_cells(closes, {"Close": column})


def _with_train_test_split(bars: DataFrame) -> DataFrame:
    """Split each series' pairs chronologically, using per-block running counts and block offsets."""
    blocks = SeriesSpec(key=_SERIES_KEY, order="block")
    pair_count = count_if("is_pair")
    block_counts = bars.groupBy(*_TICKER_IN_BLOCK.key).agg(
        (F.sum(pair_count).over(blocks.so_far()) - pair_count).alias("pairs_before"),
        F.sum(pair_count).over(blocks.whole()).alias("pairs_in_all"),
    )
    pair_rank = col("pairs_before") + pair_count.over(_TICKER_IN_BLOCK.so_far())
    split_label = linear.pair_split_label(pair_rank, col("pairs_in_all"))
    return bars.join(block_counts, [*_TICKER_IN_BLOCK.key]).withColumn(
        "subset", split_label
    )
