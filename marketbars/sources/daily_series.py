"""Parse daily-series vendor responses: JSON objects that map dates to string-valued fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    forall,
    format_string,
    from_json,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    max_by,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from marketbars.functions.columns import any_of, evaluate_once, let
from marketbars.functions.dates import parse_date
from marketbars.functions.json_text import (
    is_present,
    is_string,
    parse_object,
    build_variant_schema,
)
from marketbars.functions.numbers import parse_decimal, parse_integer
from marketbars.schemas import OHLCV

# Vendor JSON keys for the series, the daily fields and the error message.
SERIES_KEY = "Time Series (Daily)"
PRICE_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_KEY = "5. volume"
NOTE_KEY = "Note"

DEFAULT_NOTE = "Unknown error"
_MIN_HTTP_ERROR_STATUS = 400
_FIELD_KEYS = (*PRICE_KEYS.values(), VOLUME_KEY)
_DAY_SCHEMA = StructType([StructField(key, StringType()) for key in _FIELD_KEYS])
_MAYBE_UNQUOTED_PATTERN = r'\. \w++"\s*+:\s*+[^"]|\\u00'


def validate(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `days`, the rejection `reason` and the vendor's `note` to each response.

    `reason` is null for a valid response, otherwise the first match of `http_error`, `not_json`,
    `no_series` and `bad_series`. One invalid day rejects the whole response. The body is retained
    only for rejected responses.
    """
    body, days = col("body"), col("days")
    is_http_ok = coalesce(col("status") < _MIN_HTTP_ERROR_STATUS, lit(False))
    reason = (
        when(~is_http_ok, "http_error")
        .when((size(days) > 0) & forall(days, isnotnull) & ~_has_unquoted_value(), None)
        .when(parse_object(body, StructType(), strict=True).isNull(), "not_json")
        .when(~array_contains(json_object_keys(body), SERIES_KEY), "no_series")
        .otherwise("bad_series")
    )
    document = col("_document")
    note = coalesce(document[NOTE_KEY], lit(DEFAULT_NOTE))
    deduplicated_body = when(
        is_http_ok & document.isNull(), _deduplicate_json_keys(body)
    )
    series = coalesce(
        document[SERIES_KEY], _parse_body(col("_reduced"), _DAY_SCHEMA)[SERIES_KEY]
    )
    parsed_days = transform(let(series, _deduplicate_map_entries), _parse_day)
    return (
        responses_df.withColumn(
            "_document", evaluate_once(when(is_http_ok, _parse_body(body, _DAY_SCHEMA)))
        )
        .withColumn("_reduced", evaluate_once(deduplicated_body))
        .withColumn("days", evaluate_once(parsed_days))
        .withColumn("reason", reason)
        .withColumn("note", when(col("reason") == "no_series", note))
        .withColumn("body", when(col("reason").isNotNull(), body))
        .drop("_document", "_reduced")
    )


def good(validated_df: DataFrame) -> DataFrame:
    """Return the responses that contain a valid series."""
    return validated_df.filter(col("reason").isNull()).select(
        "response_id", "symbol", "fetched_at", "days"
    )


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their bodies, for a quarantine table."""
    return validated_df.filter(col("reason").isNotNull()).drop("days")


def latest(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response per symbol, falling back to the latest rejected one."""
    response = struct("response_id", "fetched_at", "days", "reason", "note")
    sort_key = struct(col("reason").isNull(), "fetched_at", "response_id")
    latest_df = validated_df.groupBy("symbol").agg(
        max_by(response, sort_key).alias("response")
    )
    return latest_df.select("symbol", "response.*")


def to_bars(validated_df: DataFrame) -> DataFrame:
    """Explode each valid response into one bar per day, tagged with the requested symbol."""
    days_df = good(validated_df).select(
        "response_id", "symbol", "fetched_at", inline("days")
    )
    return days_df.select("response_id", "symbol", "date", *OHLCV, "fetched_at")


def _parse_body(body: Column, day_schema: StructType) -> Column:
    schema = (
        StructType()
        .add(SERIES_KEY, MapType(StringType(), day_schema))
        .add(NOTE_KEY, "string")
    )
    return parse_object(body, schema, strict=True)


def _deduplicate_json_keys(body: Column) -> Column:
    """Rebuild the JSON body with only the last series and the last entry for each date.

    Typed parsing fails on a non-object value even if a duplicate key overrides it, so values are
    read as strings here. Escaped quotes are masked first so that no string parses as an object.
    """
    masked_body = regexp_replace(body, r'\\[\\"]|\\u0022', "?")
    series = parse_object(
        masked_body, StructType().add(SERIES_KEY, "string"), strict=True
    )[SERIES_KEY]
    days = from_json(
        series, MapType(StringType(), StringType()), {"allowSingleQuotes": "false"}
    )
    entries = transform(
        let(days, _deduplicate_map_entries),
        lambda day: format_string('"%s":%s', day["key"], day["value"]),
    )
    return concat(lit(f'{{"{SERIES_KEY}":{{'), array_join(entries, ","), lit("}}"))


def _has_unquoted_value() -> Column:
    """Check for non-string daily fields. Only bodies matching a regex prefilter are reparsed."""
    body = coalesce("_reduced", "body")
    days = let(
        _parse_body(body, build_variant_schema(*_FIELD_KEYS))[SERIES_KEY],
        _deduplicate_map_entries,
    )["value"]
    return body.rlike(_MAYBE_UNQUOTED_PATTERN) & exists(
        days,
        lambda day: any_of(
            is_present(day[key]) & ~is_string(day[key]) for key in _FIELD_KEYS
        ),
    )


def _deduplicate_map_entries(series: Column) -> Column:
    """Return the last map entry for each key, since Spark's JSON parser retains duplicate keys."""
    keys = map_keys(series)
    entries = map_entries(series)
    last_entries = transform(
        array_distinct(keys),
        lambda key: element_at(
            entries, -array_position(reverse(keys), key).cast("int")
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_entries
    )


def _parse_day(entry: Column) -> Column:
    """Parse an entry into a bar, or null if it lacks a date or volume or has a malformed price."""
    fields = entry["value"]
    bar = struct(
        parse_date(entry["key"]).alias("date"),
        *(parse_decimal(fields[key]).alias(name) for name, key in PRICE_KEYS.items()),
        parse_integer(fields[VOLUME_KEY]).alias("volume"),
    )

    def nullify_if_invalid(day: Column) -> Column:
        price_errors = (
            fields[key].isNotNull() & day[name].isNull()
            for name, key in PRICE_KEYS.items()
        )
        return when(
            day["date"].isNotNull() & day["volume"].isNotNull() & ~any_of(price_errors),
            day,
        )

    return let(bar, nullify_if_invalid)
