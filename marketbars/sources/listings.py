"""Parse ticker-listing vendor responses: CSV with a header and one record per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    countDistinct,
    exists,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from marketbars.functions.columns import evaluate_once, index_of
from marketbars.functions.csv_text import (
    drop_header,
    quoted_fields,
    split_lines,
    unquote,
)

# Default symbols returned when the vendor's listing is invalid.
FALLBACK_SYMBOLS = ("AAPL", "MSFT")

DETAIL_COLUMNS = ("name", "exchange", "asset_type", "state")
_STATUS_OK = 200


def validate(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `header`, the `records` and the rejection `reason` to each response.

    `reason` is null, `http_error`, `no_symbol_column` or `too_many_fields`. The body is retained
    only for invalid responses.
    """
    non_blank_lines = F.filter(split_lines(col("body")), lambda line: trim(line) != "")
    rows, header = col("_rows"), col("header")
    reason = (
        when(~col("status").eqNullSafe(_STATUS_OK), "http_error")
        .when(header.isNull() | ~array_contains(header, "symbol"), "no_symbol_column")
        .when(
            exists(rows, lambda fields: size(fields) > size(header)), "too_many_fields"
        )
    )
    return (
        responses_df.withColumn(
            "_rows", evaluate_once(transform(non_blank_lines, quoted_fields))
        )
        .withColumn("header", evaluate_once(transform(get(rows, 0), unquote)))
        .withColumns({"records": drop_header(rows), "reason": reason})
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
        .drop("_rows")
    )


def get_invalid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the invalid responses with their bodies."""
    return validated_df.filter(col("reason").isNotNull()).drop("header", "records")


def records(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into records of string fields. Empty or missing fields are null."""
    exploded_df = validated_df.filter(col("reason").isNull()).select(
        "listing_id",
        "fetched_at",
        "header",
        posexplode("records").alias("place", "fields"),
    )
    return exploded_df.select(
        "listing_id",
        "fetched_at",
        (col("place") + 1).cast("bigint").alias("record_no"),
        *(
            _get_field(col("fields"), name).alias(name)
            for name in ("symbol", *DETAIL_COLUMNS)
        ),
    )


def extract_symbol_lists(
    validated_df: DataFrame, fallback: Sequence[str] = FALLBACK_SYMBOLS
) -> DataFrame:
    """Return each response's symbols in ascending order, using `fallback` for invalid responses.

    Duplicates are preserved. Each array is sorted within its row to avoid a shuffle.
    """
    symbols = array_compact(
        transform("records", lambda fields: _get_field(fields, "symbol"))
    )
    is_fallback = col("reason").isNotNull()
    resolved_symbols = when(is_fallback, lit(list(fallback))).otherwise(symbols)
    exploded_df = validated_df.select(
        "listing_id",
        posexplode(sort_array(resolved_symbols)).alias("place", "symbol"),
        is_fallback.alias("is_fallback"),
    )
    list_order = (col("place") + 1).cast("bigint").alias("list_order")
    return exploded_df.select("listing_id", list_order, "symbol", "is_fallback")


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record per symbol, with its first-seen time and distinct listing count."""
    latest_record = max_by(
        struct(*DETAIL_COLUMNS, "listing_id"),
        struct("fetched_at", "listing_id", "record_no"),
    )
    return (
        records_df.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            latest_record.alias("record"),
            F.min("fetched_at").alias("first_seen"),
            countDistinct("listing_id").alias("listings"),
        )
        .select("symbol", "record.*", "first_seen", "listings")
    )


def _get_field(fields: Column, name: str) -> Column:
    return nullif(unquote(get(fields, index_of(col("header"), name))), lit(""))
