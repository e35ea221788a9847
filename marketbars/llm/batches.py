"""Run NumPy kernels on Arrow batches in size-bounded chunks.

Kernels return a mapping from column names to sequences of equal length.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.operators.kernels import register_pickle_by_value

Columns = Mapping[str, Sequence]

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` of data in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in slice_by_size(sizes + _ROW_OVERHEAD_BYTES, max_bytes):
            yield batch[row_slice]


def rows_to_columns(rows: Iterable[Sequence], col_names: Sequence[str]) -> Columns:
    """Transpose rows into a mapping from column name to values."""
    return dict(zip(col_names, list(zip(*rows)) or [()] * len(col_names)))


def map_texts(
    kernel: Callable[..., Columns], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `kernel` as a struct-returning Arrow UDF, passing it one list per input column."""
    register_pickle_by_value()
    arrow_schema = _arrow_schema(schema)

    def run(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, inputs), "input0"
        ):
            result = kernel(*(column.to_pylist() for column in chunk.columns))
            yield pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()

    inputs = struct(
        *(column.alias(f"input{i}") for i, column in enumerate((text, *extra_cols)))
    )
    # Mark as nondeterministic so the optimiser does not rerun the UDF for each downstream filter.
    return arrow_udf(run, schema).asNondeterministic()(inputs)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to the Arrow batches of each partition."""
    register_pickle_by_value()
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in kernel(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(run, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames and apply `kernel` to each group. Group sizes must be bounded."""
    register_pickle_by_value()
    arrow_schema = _arrow_schema(schema)

    def run(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(kernel(left_table, right_table), arrow_schema)

    return (
        left_df.groupBy(*key_cols)
        .cogroup(right_df.groupBy(*key_cols))
        .applyInArrow(run, schema)
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
