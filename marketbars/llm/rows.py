"""Helpers for adding result columns to DataFrames with arbitrary ids and existing columns."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

ROW_KEY = ["id", "tag"]
_MAX_ID = 2**63 - 1


def row_key(id_column: str = "doc_id", *content_columns: str) -> list[Column]:
    """Build a sortable row key of two longs, `id` and `tag`, that handles duplicate or null ids.

    Null ids sort last. Rows with the same id are ordered by a hash of `content_columns`, which
    defaults to `text`. Rows share a key only if both their id and their content are equal.
    """
    row_id = F.col(id_column).cast("long")
    return [
        coalesce(row_id, lit(_MAX_ID)).alias("id"),
        xxhash64(row_id.isNull(), *(content_columns or ["text"])).alias("tag"),
    ]


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(F.col(column).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count(1) if (name := "_" * n + base_name) not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def join_annotation(
    docs: DataFrame, lookup: DataFrame, col: str
) -> tuple[DataFrame, str]:
    """Left-join `col` from `lookup` (unique by row key) and return the result and column alias."""
    key = [unique_column_name(docs, name) for name in ROW_KEY]
    name = unique_column_name(docs, col)
    keyed = docs.withColumns(dict(zip(key, row_key())))
    return (
        keyed.join(lookup.select(*ROW_KEY, col).toDF(*key, name), key, "left").drop(
            *key
        ),
        name,
    )
