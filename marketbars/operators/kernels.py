"""Apply NumPy functions per symbol, for the few models that Spark cannot fit natively."""

import zlib
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    flatten,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

import marketbars
from marketbars.session import get_shuffle_partitions

Kernel = Callable[[np.ndarray, np.random.Generator], np.ndarray]
BatchKernel = Callable[
    [list[np.ndarray], list[np.random.Generator]], Iterable[np.ndarray]
]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(marketbars)


def repartition_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition by symbol with an explicit partition count to prevent AQE coalescing."""
    return bars.repartition(get_shuffle_partitions(bars.sparkSession), "symbol")


def collect_rows_by_date(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate a symbol's rows matching `condition` into an array of structs sorted by date."""
    return sort_array(collect_list(when(condition, struct("date", *columns))))


def apply_kernel(kernel: Kernel, rows: Column, columns: Sequence[str]) -> Column:
    """Apply `kernel` to the matrix of `columns` from the `rows` array and flatten the result.

    Null input returns null. The random generator is seeded from the symbol alone, so results are
    deterministic across runs and retries, and independent of other symbols.
    """
    return apply_batch_kernel(partial(map, kernel), rows, columns)


def apply_batch_kernel(
    kernel: BatchKernel, rows: Column, columns: Sequence[str]
) -> Column:
    """Like `apply_kernel`, but the kernel takes a batch of symbols and returns a result for each."""
    register_pickle_by_value()
    num_columns = len(columns)

    @pandas_udf("array<double>")
    def run_batch(symbols: pd.Series, flat_matrices: pd.Series) -> pd.Series:
        not_null = flat_matrices.notna()
        matrices = [
            values.reshape(-1, num_columns) for values in flat_matrices[not_null]
        ]
        rngs = [
            np.random.default_rng(zlib.crc32(symbol.encode()))
            for symbol in symbols[not_null]
        ]
        results = map(np.ravel, kernel(matrices, rngs))
        return pd.Series(
            [next(results) if is_present else None for is_present in not_null],
            dtype=object,
        )

    matrix = transform(
        rows, lambda row: array(*(row[name].cast("double") for name in columns))
    )
    return run_batch("symbol", flatten(matrix))
