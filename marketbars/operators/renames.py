"""Detect ticker renames by grouping symbols that share identical bars.

Two symbols are linked if enough of their bars have the same *fingerprint* (the `print` column):
date, prices and volume. A fingerprint may be shared by many symbols, so they are never compared
pairwise. They are compared with a few *pivots* among them, and a fingerprint is resolved once its
non-pivot symbols all belong to one connected component. Any number of copies of a history thus
takes a single pass. A second pass with more pivots resolves fingerprints shared by few symbols.

The symbols of an unresolved fingerprint are then subdivided by each additional fingerprint they
have, forming composite keys of two fingerprints, then three, and so on. Linked symbols stay
together under their first common fingerprints, so the result is exact. Symbols that share five
fingerprints are linked by definition, which bounds the number of passes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
)

from marketbars.functions.numbers import is_constant
from marketbars.operators import components
from marketbars.operators.bars import is_complete
from marketbars.operators.skew import salted_join
from marketbars.schemas import OHLCV
from marketbars.session import checkpoint

MIN_SHARED_DAYS = 5

_FINGERPRINT_COLUMNS = ("date", *OHLCV)
_NUM_PIVOTS = 16


def group_renamed_symbols(
    bars: DataFrame, min_shared_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Return every symbol with its group size and the group member that has the latest bar."""
    last_dates = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    histories = checkpoint(
        _collect_shared_fingerprints(bars).filter(size("prints") >= min_shared_days)
    )
    # The number of symbols with shared bars bounds the rows per fingerprint, pivot or group.
    max_key_rows = histories.count()
    symbols = checkpoint(
        _with_root(
            last_dates, _find_component_roots(histories, min_shared_days, max_key_rows)
        )
    )
    groups = symbols.groupBy("root").agg(
        min_by("symbol", struct(-unix_date("last_date"), "symbol")).alias(
            "current_symbol"
        ),
        count("*").alias("group_size"),
    )
    members = salted_join(
        symbols, groups, ["root"], ["symbol"], largest_key=max_key_rows
    )
    return members.select("symbol", "current_symbol", "group_size")


def _find_component_roots(
    histories: DataFrame, min_shared_days: int, max_key_rows: int
) -> DataFrame:
    """Map each linked symbol (`node`) to the first symbol of its connected component (`root`)."""
    # Prefix filter: of n shared fingerprints, at least one is outside a symbol's n - 1 most common.
    prefix = F.slice("prints", 1, size("prints") - (min_shared_days - 1))
    symbol_fingerprints = histories.select(
        "symbol",
        posexplode(prefix).alias("place", "print"),
        col("symbol").alias("root"),
    )
    roots = None
    for iteration in range(min_shared_days + 1):
        if iteration > 1:
            symbol_fingerprints = _extend_fingerprints(
                symbol_fingerprints, histories, min_shared_days - iteration
            )
        with_pivots = checkpoint(
            _with_pivots(
                symbol_fingerprints, _NUM_PIVOTS if iteration else 1, max_key_rows
            )
        )
        merged = components.roots(
            _verify_candidate_links(
                with_pivots, histories, min_shared_days, max_key_rows
            )
        )
        roots = (
            merged
            if roots is None
            else checkpoint(_remap_roots(roots, merged, max_key_rows))
        )
        symbol_fingerprints = checkpoint(
            _filter_unresolved(with_pivots, roots, max_key_rows)
        )
        if symbol_fingerprints.isEmpty():
            break
    return roots


def _extend_fingerprints(
    symbol_fingerprints: DataFrame, histories: DataFrame, min_remaining: int
) -> DataFrame:
    """Extend each key with every later fingerprint that has at least `min_remaining` after it."""
    first = col("place") + 1
    last = size("prints") - 1 - min_remaining
    return (
        symbol_fingerprints.join(histories, "symbol")
        .withColumn("place", explode(sequence(first, last)))
        .withColumn("print", concat_ws(", ", "print", get("prints", col("place"))))
        .drop("prints")
    )


def _remap_roots(roots: DataFrame, merged: DataFrame, max_key_rows: int) -> DataFrame:
    """Update every symbol's root after some components have been `merged` into others."""
    root_mapping = merged.toDF("root", "new_root")
    remapped = salted_join(
        roots, root_mapping, ["root"], ["node"], "left", max_key_rows
    )
    return remapped.select(
        "node", coalesce("new_root", "root").alias("root")
    ).unionByName(merged)


def _collect_shared_fingerprints(bars: DataFrame) -> DataFrame:
    """Collect the fingerprints each symbol shares with any other into `prints`, rarest first."""
    traded_bars = bars.filter(is_complete() & (col("volume") > 0)).select(
        "symbol", *_FINGERPRINT_COLUMNS
    )
    # A symbol has one bar per date, so a fingerprint's date and any of its symbols identify it.
    fingerprint_id = concat_ws(" ", unix_date("date"), F.min("symbol"))
    shared_fingerprints = (
        traded_bars.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(count("*").alias("holders"), fingerprint_id.alias("print"))
        .filter(col("holders") > 1)
    )
    rarest_first = sort_array(collect_list(struct("holders", "print")))
    return (
        salted_join(traded_bars, shared_fingerprints, _FINGERPRINT_COLUMNS, ["symbol"])
        .groupBy("symbol")
        .agg(rarest_first["print"].alias("prints"))
    )


def _with_pivots(
    symbol_fingerprints: DataFrame, num_pivots: int, max_key_rows: int
) -> DataFrame:
    """Add a `pivots` column with the first `num_pivots` symbols that have the row's fingerprint."""
    row_num = row_number().over(Window.partitionBy("print").orderBy("symbol"))
    pivots = (
        symbol_fingerprints.withColumn("place", row_num)
        .filter(col("place") <= num_pivots)
        .groupBy("print")
        .agg(collect_list(struct("symbol", "root")).alias("pivots"))
    )
    return salted_join(
        symbol_fingerprints, pivots, ["print"], ["symbol"], largest_key=max_key_rows
    )


def _verify_candidate_links(
    with_pivots: DataFrame,
    histories: DataFrame,
    min_shared_days: int,
    max_key_rows: int,
) -> DataFrame:
    """Return the roots of cross-component symbol-pivot pairs that share enough fingerprints."""
    candidates = (
        with_pivots.select(
            "symbol", "root", inline("pivots").alias("pivot", "pivot_root")
        )
        .filter((col("pivot") < col("symbol")) & (col("pivot_root") != col("root")))
        .distinct()
        .join(histories, "symbol")
    )
    pivot_histories = histories.toDF("pivot", "pivot_prints")
    return (
        salted_join(
            candidates, pivot_histories, ["pivot"], ["symbol"], largest_key=max_key_rows
        )
        .filter(size(array_intersect("prints", "pivot_prints")) >= min_shared_days)
        .select("root", "pivot_root")
    )


def _filter_unresolved(
    with_pivots: DataFrame, roots: DataFrame, max_key_rows: int
) -> DataFrame:
    """Keep the non-pivot rows of fingerprints whose non-pivot symbols span multiple components."""
    non_pivots = with_pivots.filter(col("symbol") > array_max("pivots.symbol"))
    symbol_fingerprints = _with_root(
        non_pivots.select("symbol", "place", "print"), roots
    )
    statuses = symbol_fingerprints.groupBy("print").agg(
        (~is_constant(col("root"))).alias("is_open")
    )
    return salted_join(
        symbol_fingerprints,
        statuses.filter("is_open"),
        ["print"],
        ["symbol"],
        "semi",
        max_key_rows,
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
    return joined.withColumn("root", coalesce("root", "symbol"))
