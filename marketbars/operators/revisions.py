"""Build the version history of republished bars.

Deliveries of a non-skewed bar are processed in one task, where each *run* of equal values is a
version. Deliveries per bar are unbounded, so hot keys are split into blocks by arrival order and
each block is reduced to its runs. Only a block's first and last run can cross a block boundary,
so only those are merged per bar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from marketbars.operators.bars import (
    SeriesSpec,
    arrival_order_columns,
    nullify_non_finite_prices,
    drop_null_keys,
    order_key,
)
from marketbars.operators.skew import in_hot_share
from marketbars.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS
from marketbars.session import checkpoint, get_shuffle_partitions

SEQS_PER_BLOCK = 2**18

_VERSION = (*BAR_KEY, "version_no", "values.*", "from_seq", "to_seq", "deliveries")
_BAR = SeriesSpec(key=BAR_KEY, order="arrival")
_BLOCK = SeriesSpec(key=(*BAR_KEY, "block"), order="arrival")
_BORDER_RUNS = SeriesSpec(key=(*BAR_KEY, "inner_block"), order="arrival")


def versions(prices: DataFrame, seqs_per_block: int = SEQS_PER_BLOCK) -> DataFrame:
    """Return one row per version for each bar with at least two versions.

    A version is valid from `from_seq` until `to_seq`, which is null for the current version. Rows
    from a topic use message order, with one millisecond of message time counting as one `seq`.
    """
    columns = dict.fromkeys(
        [*BAR_KEY, "seq", *arrival_order_columns(prices), *BAR_VALUES]
    )
    df = nullify_non_finite_prices(drop_null_keys(prices)).select(*columns)
    # Only the blockwise path isolates rows with a null seq. File statistics usually rule them out.
    no_null_seqs = df.filter(col("seq").isNull()).isEmpty()
    needs_blocks = in_hot_share(df, BAR_KEY) if no_null_seqs else lit(True)
    single_pass_df = _build_versions_single_pass(df.filter(~needs_blocks))
    return single_pass_df.unionByName(
        _build_versions_blockwise(df.filter(needs_blocks), seqs_per_block)
    )


def _build_versions_single_pass(df: DataFrame) -> DataFrame:
    """Deduplicate deliveries and find their runs with a single shuffle and sort."""
    # Adding zero normalizes -0.0 to 0.0, matching what `distinct` does for hot keys.
    df = df.withColumns({name: col(name) + 0.0 for name in PRICE_COLUMNS})
    dedup_window = Window.partitionBy(*BAR_KEY).orderBy("arrival", "values")
    same_arrival, same_values = (
        col(name).eqNullSafe(lag(name).over(dedup_window))
        for name in ("arrival", "values")
    )
    deliveries = _partition_deliveries(df, _BAR).withColumn(
        "is_copy", same_arrival & same_values
    )
    return (
        _find_runs(deliveries.filter(~col("is_copy")), _BAR)
        .filter((col("run_no") > 1) | col("to_seq").isNotNull())
        .withColumn("version_no", col("run_no").cast("bigint"))
        .select(*_VERSION)
    )


def _build_versions_blockwise(df: DataFrame, seqs_per_block: int) -> DataFrame:
    """Deduplicate before shuffling into blocks, then merge runs across block boundaries."""
    arrival_expr = (
        "unix_millis(msg_time)" if "msg_time" in arrival_order_columns(df) else "seq"
    )
    blocks = df.distinct().withColumn(
        "block", expr(f"{arrival_expr} div {seqs_per_block}")
    )
    is_revised = col("is_inner") | (F.max("version_no").over(_BORDER_RUNS.whole()) > 1)
    numbered_runs = _number_boundary_runs(
        _find_runs(_partition_deliveries(blocks, _BLOCK), _BLOCK)
    )
    runs = checkpoint(
        numbered_runs.withColumn("is_revised", is_revised).filter("is_revised")
    )
    boundary_versions = (
        runs.filter(~col("is_inner"))
        .groupBy(*BAR_KEY, "version_no", "values")
        .agg(
            min_by("from_seq", "arrival").alias("from_seq"),
            max_by("to_seq", "arrival").alias("to_seq"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
    block_starts = runs.filter(col("run_no") == 1).select(*_BLOCK.key, "version_no")
    inner_versions = (
        runs.filter("is_inner")
        .drop("version_no")
        .join(block_starts, [*_BLOCK.key])
        .withColumn("version_no", col("version_no") + col("run_no") - 1)
    )
    return boundary_versions.select(*_VERSION).unionByName(
        inner_versions.select(*_VERSION)
    )


def _partition_deliveries(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Repartition by the series key, adding derived columns only after the shuffle."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *series.key).select(
        *series.key,
        order_key(arrival_order_columns(df)).alias("arrival"),
        col("seq").alias("from_seq"),
        struct(*BAR_VALUES).alias("values"),
    )


def _find_runs(deliveries: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the runs per bar or block, numbered by `run_no`. The last has a null `to_seq`."""
    window = series.oldest_first()
    position_cols = {
        "is_change": ~col("values").eqNullSafe(lag("values").over(window)),
        "place": row_number().over(window),
        "block_end": count("*").over(series.whole()) + 1,
    }
    run_cols = {
        "run_no": row_number().over(window),
        "to_seq": lead("from_seq").over(window),
        "deliveries": coalesce(lead("place").over(window), "block_end") - col("place"),
    }
    return (
        deliveries.withColumns(position_cols)
        .filter("is_change")
        .withColumns(run_cols)
        .drop(*position_cols)
    )


def _number_boundary_runs(runs: DataFrame) -> DataFrame:
    """Assign the bar-level `version_no` and `to_seq` to the first and last run of each block.

    Interior runs, flagged `is_inner`, stay partitioned by block and have no valid `version_no` yet.
    """
    is_first = col("run_no") == 1
    window = _BORDER_RUNS.oldest_first()
    is_inner = ~is_first & col("to_seq").isNotNull()
    is_change = ~col("values").eqNullSafe(lag("values").over(window))
    boundary_cols = {
        "versions_passed": when(is_first, is_change.cast("int")).otherwise(
            col("run_no") - 1
        ),
        "to_seq": coalesce("to_seq", lead("from_seq").over(window)),
    }
    return (
        runs.withColumns(
            {"is_inner": is_inner, "inner_block": when(is_inner, col("block"))}
        )
        .withColumns(boundary_cols)
        .withColumn("version_no", F.sum("versions_passed").over(_BORDER_RUNS.so_far()))
    )
