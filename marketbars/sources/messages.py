"""Encode, decode and validate price bars as JSON messages.

The decoders accept topic records from both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    map_keys,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from marketbars.functions import json_text
from marketbars.functions.columns import any_of, evaluate_once, let
from marketbars.functions.dates import leading_date
from marketbars.functions.numbers import finite
from marketbars.schemas import (
    BAR_COLUMNS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    WIRE_TO_STORED_NAMES,
    load_message_schema,
)
from marketbars.sources.legacy_messages import is_dict_text, parse_legacy_records
from marketbars.sources.topics import Topic, make_headers

_MAX_PARTITIONS = 2**20
# Match strings that Spark coerced from a float or NaN, and from any non-string, respectively.
_REFORMATTED_VALUE_PATTERN = r'\A(?:-?\d++\.|")'
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d.E]++\z|true\z|false\z|["{\[])'


def encode(bars: DataFrame, headers: Mapping[str, Column] | None = None) -> DataFrame:
    """Serialize each bar as a strict UTF-8 JSON message keyed by symbol, omitting null fields."""
    values = {wire: col(stored) for wire, stored in WIRE_TO_STORED_NAMES.items()}
    values["Date"] = col("date").cast("string")
    payload = to_json(struct(*(value.alias(wire) for wire, value in values.items())))
    return bars.select(
        col("symbol").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        make_headers(headers or {}).alias("headers"),
    )


def publish(
    bars: DataFrame, topic: Topic, headers: Mapping[str, Column] | None = None
) -> DataFrame:
    """Publish one message per bar and return the resulting topic records."""
    return topic.publish(encode(bars, headers))


def decode_published_records(records: DataFrame) -> DataFrame:
    """Add bar columns to records from `encode`, without validation. Cast key and value to text."""
    string_cols = {name: col(name).cast("string") for name in ("msg_key", "value")}
    fields = inline(array(from_json("value", load_message_schema())))
    decoded = to_stored_names(records.withColumns(string_cols).select("*", fields))
    return decoded.withColumn("date", col("date").cast("date"))


def decode(
    records: DataFrame, schema: StructType, keep: Sequence[str | Column] = MESSAGE_ID
) -> DataFrame:
    """Return the `keep` columns and parsed schema fields of every record, rejecting none.

    A missing, non-finite or mistyped field becomes null without affecting the other fields.
    If the value is not a JSON object, all fields are null.
    """

    def is_reformatted(parsed: Column) -> Column:
        return any_of(
            parsed[name].rlike(_REFORMATTED_VALUE_PATTERN)
            for name in _get_field_names_by_type(schema, StringType)
        )

    fields = (col("_fields")[name].alias(name) for name in schema.names)
    return _with_parsed_fields(records, schema, is_reformatted).select(*keep, *fields)


def to_stored_names(decoded: DataFrame) -> DataFrame:
    """Rename message fields to the price table's column names."""
    return decoded.withColumnsRenamed(WIRE_TO_STORED_NAMES)


def validate(
    records: DataFrame, schema: StructType, allow_empty_symbol: bool = False
) -> DataFrame:
    """Add the bar columns under their stored names, and a rejection `reason` (null if valid).

    The reason is the first match among `empty`, `legacy` (dict text from the old producer),
    `malformed`, `bad_type`, `no_symbol` and `bad_date`.
    """
    missing = WIRE_TO_STORED_NAMES.keys() - set(schema.names)
    if missing:
        raise ValueError(f"The message schema lacks {sorted(missing)}")

    def may_be_mistyped(parsed: Column) -> Column:
        max_abs = array_max(
            array(
                *(
                    F.abs(parsed[n])
                    for n in _get_field_names_by_type(schema, DoubleType)
                )
            )
        )
        return (max_abs >= float("inf")) | parsed["symbol"].rlike(
            _MAYBE_NON_STRING_PATTERN
        )

    text = _value_as_text()
    fields = col("_fields")
    mistyped = col("_fields.mistyped")
    bar = {stored: fields[wire] for wire, stored in WIRE_TO_STORED_NAMES.items()}
    is_allowed = (bar["symbol"] != "") | lit(allow_empty_symbol)
    bar["symbol"] = when(
        is_allowed & ~array_contains(mistyped, "symbol"), bar["symbol"]
    )
    bar["date"] = leading_date(bar["date"])
    numeric_fields = lit(_get_field_names_by_type(schema, DoubleType, LongType))
    reason = (
        when(col("value").isNull() | text.rlike(r"\A\s*+\z"), "empty")
        .when(
            fields.isNull(), when(is_dict_text(text), "legacy").otherwise("malformed")
        )
        .when(arrays_overlap(mistyped, numeric_fields), "bad_type")
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("date").isNull(), "bad_date")
    )
    parsed_records = _with_parsed_fields(records, schema, may_be_mistyped)
    return parsed_records.withColumns(bar).withColumn("reason", reason).drop("_fields")


def validate_mixed(records: DataFrame, schema: StructType) -> DataFrame:
    """Like `validate`, but parse `legacy` messages instead of rejecting them."""
    is_legacy = coalesce(is_dict_text(_value_as_text()) & ~is_readable(), lit(False))
    parsed_legacy = parse_legacy_records(records.filter(is_legacy))
    return validate(records.filter(~is_legacy), schema).unionByName(parsed_legacy)


def get_accepted_bars(validated: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Return the bars from valid messages, with each message's timestamp, partition and offset."""
    return validated.filter(col("reason").isNull()).select(
        *MESSAGE_ORDER, *BAR_COLUMNS, *extra
    )


def as_price_rows(bars: DataFrame) -> DataFrame:
    """Convert accepted messages to price rows by adding `seq` and `sent_at`.

    `seq` identifies a message and increases within its partition. It gives no ordering across
    partitions, so the rows retain `MESSAGE_ORDER` to determine which is the latest.
    """
    seq = col("msg_offset") * _MAX_PARTITIONS + col("msg_partition")
    return bars.withColumns({"seq": seq, "sent_at": col("msg_time")})


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their raw value and reason, for a quarantine table."""
    return validated.filter(col("reason").isNotNull()).select(
        *MESSAGE_ORDER,
        "value",
        "reason",
        coalesce(octet_length("value"), lit(0)).cast("bigint").alias("size_bytes"),
    )


def is_readable() -> Column:
    """Check whether a record's value is a well-formed JSON object, regardless of its fields."""
    return json_text.parse_object(_value_as_text(), StructType()).isNotNull()


def to_archive_lines(records: DataFrame) -> DataFrame:
    """Return single-line, brace-enclosed values as text in `value`, for a JSON Lines file."""
    line = col("value")
    return records.select(_value_as_text().alias("value")).filter(
        line.startswith("{")
        & line.endswith("}")
        & ~line.contains("\n")
        & ~line.contains("\r")
    )


def profile_json_keys(records: DataFrame, schema: StructType) -> DataFrame:
    """Profile each top-level JSON key: message count, first and last seen, and schema presence."""
    fields = json_text.parse_object(
        _value_as_text(), MapType(StringType(), StringType())
    )
    keys = explode(array_distinct(map_keys(fields))).alias("key_name")
    return (
        records.select("msg_time", keys)
        .groupBy("key_name")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("key_name").isin(schema.names))
    )


def _value_as_text() -> Column:
    return json_text.try_decode_utf8(col("value"))


def _with_parsed_fields(
    records: DataFrame, schema: StructType, needs_reparse: Callable[[Column], Column]
) -> DataFrame:
    """Add a `_fields` struct of typed fields and `mistyped` names, or null if not a JSON object.

    Most messages need only one parse with the schema's types. The few that fail it, or whose
    result is flagged by `needs_reparse`, are parsed again as variants.
    """

    def from_typed(parsed: Column) -> Column:
        values = (
            (
                finite(parsed[field.name])
                if field.dataType == DoubleType()
                else parsed[field.name]
            )
            for field in schema
        )
        is_reliable = parsed.isNotNull() & ~needs_reparse(parsed).eqNullSafe(True)
        return when(is_reliable, _build_fields_struct(schema, values, array()))

    def from_variants(parsed: Column) -> Column:
        values, type_checks = zip(
            *(_cast_variant(parsed[field.name], field) for field in schema)
        )
        mistyped = (
            when(json_text.is_present(parsed[name]) & ~type_matches, name)
            for name, type_matches in zip(schema.names, type_checks)
        )
        return when(
            parsed.isNotNull(), _build_fields_struct(schema, values, array(*mistyped))
        )

    typed = json_text.parse_object(_value_as_text(), schema)
    variants = json_text.parse_object(
        _value_as_text(), json_text.build_variant_schema(*schema.names)
    )
    fields = coalesce(let(typed, from_typed), let(variants, from_variants))
    return records.withColumn("_fields", evaluate_once(fields))


def _build_fields_struct(
    schema: StructType, values: Iterable[Column], mistyped: Column
) -> Column:
    aliased = (value.alias(name) for name, value in zip(schema.names, values))
    return struct(
        *aliased, array_compact(mistyped.cast("array<string>")).alias("mistyped")
    )


def _cast_variant(value: Column, field: StructField) -> tuple[Column, Column]:
    """Return the variant cast to the field's type, and whether its JSON type matched."""
    match field.dataType:
        case DoubleType():
            return json_text.as_number(value), json_text.is_number(value)
        case LongType():
            return json_text.as_integer(value), json_text.as_integer(value).isNotNull()
        case StringType():
            return json_text.as_raw_text(
                value, _value_as_text(), field.name
            ), json_text.is_string(value)
    raise ValueError(
        f"A message field is a double, long or string, unlike {field.simpleString()}"
    )


def _get_field_names_by_type(schema: StructType, *data_types: type) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, data_types)]
