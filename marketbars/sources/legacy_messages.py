"""Parse bars that the legacy producer serialized as Python dict reprs.

Messages look like `{'Date': Timestamp('2024-01-02 00:00:00'), 'Close': nan, ...}`, sometimes with
tuple keys such as `('Close', 'ABC')`. They are tokenized, never evaluated as code. The parser
tracks bracket depth so that unknown fields are skipped regardless of their key or nesting.
"""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_repeat,
    col,
    concat,
    decode,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from marketbars.functions.columns import evaluate_once, let
from marketbars.functions.dates import leading_date
from marketbars.functions.json_text import QUOTED_STRING_PATTERN, try_decode_utf8
from marketbars.functions.numbers import parse_decimal, parse_integer, whole_number
from marketbars.schemas import PRICE_COLUMNS, WIRE_TO_STORED_NAMES

_UNQUOTED_PATTERN = r"""[^'"\\()\[\]{},]++|\\."""
# A token is a bracket, a comma, or the text between them. Parentheses with no nested brackets
# count as text, so a typical dict entry is a single token.
_TEXT_PATTERN = rf"""(?:{_UNQUOTED_PATTERN}|{QUOTED_STRING_PATTERN}|['"]|\((?:{_UNQUOTED_PATTERN}|{QUOTED_STRING_PATTERN}|,)*+\))++"""
_TOKEN_PATTERN = rf"(?s){_TEXT_PATTERN}|."
_KEY_PATTERN = rf"\A\s*+\(?({QUOTED_STRING_PATTERN})(?:\s*+,\s*+{QUOTED_STRING_PATTERN})*+\)?\s*+:\s*+"

# String literals consist of plain text, valid code point escapes and single-character escapes.
_HEX_PATTERN = "[0-9a-fA-F]"
_CODE_POINT_PATTERN = rf"x{_HEX_PATTERN}{{2}}|(?!(?:u|U0000)[dD][^0-7])(?:u|U000{_HEX_PATTERN}|U0010){_HEX_PATTERN}{{4}}"
_STRING_SEGMENT_PATTERN = rf"[^\\]++|\\(?:{_CODE_POINT_PATTERN}|.)"


def is_dict_text(text: Column) -> Column:
    """Check whether the text looks like a dict repr with string or tuple keys."""
    return (text.startswith("{'") | text.startswith("{('")) & text.endswith("}")


def parse_legacy_records(records_df: DataFrame) -> DataFrame:
    """Filter to dict-repr records and add the parsed bar columns and a rejection `reason`.

    `reason` is `no_symbol`, `bad_date` or null. Dates are read without time zone conversion.
    """
    text = try_decode_utf8(col("value"))
    values = let(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _extract_field_values
    )
    raw_columns = {
        name: col("_values")[index]
        for index, name in enumerate(WIRE_TO_STORED_NAMES.values())
    }
    raw_df = (
        records_df.filter(is_dict_text(text))
        .withColumn("_values", evaluate_once(values))
        .withColumns(raw_columns)
        .drop("_values")
    )
    bar_columns = {name: parse_decimal(col(name)) for name in PRICE_COLUMNS}
    bar_columns["volume"] = _parse_integer(col("volume"))
    bar_columns["symbol"] = nullif(_parse_string_literal(col("symbol")), lit(""))
    bar_columns["date"] = leading_date(
        regexp_extract("date", r"""\A(?:Timestamp\()?['"](.*)""", 1)
    )
    reason = when(col("symbol").isNull(), "no_symbol").when(
        col("date").isNull(), "bad_date"
    )
    return raw_df.withColumns(bar_columns).withColumn("reason", reason)


def _extract_field_values(tokens: Column) -> Column:
    """Extract the last raw value of each known field, in `WIRE_TO_STORED_NAMES` order."""

    def build_state(
        depth: Column, position: Column, start: Column, values: Column
    ) -> Column:
        fields = {"depth": depth, "place": position, "start": start, "values": values}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def consume_token(acc: Column, token: Column) -> Column:
        depth, position, start, values = (
            acc[n] for n in ("depth", "place", "start", "values")
        )
        is_entry_end = (depth == 1) & token.isin(",", "}")
        entry = array_join(F.slice(tokens, start, position - start), "")
        return build_state(
            depth + token.isin(*"([{").cast("int") - token.isin(*")]}").cast("int"),
            position + 1,
            when(is_entry_end, position + 1).otherwise(start),
            when(is_entry_end, _update_field_values(values, entry)).otherwise(values),
        )

    initial_values = array_repeat(lit(None).cast("string"), len(WIRE_TO_STORED_NAMES))
    return aggregate(
        tokens, build_state(lit(0), lit(1), lit(2), initial_values), consume_token
    )["values"]


def _update_field_values(values: Column, entry: Column) -> Column:
    """Return `values` updated from a single `key: value` entry, ignoring unknown fields."""
    field = _strip_quotes(regexp_extract(entry, _KEY_PATTERN, 1))
    value = trim(regexp_extract(entry, f"(?s){_KEY_PATTERN}(.*)", 2))
    return let(
        array_position(lit(list(WIRE_TO_STORED_NAMES)), field) - 1,
        lambda field_index: transform(
            values, lambda old, i: when(i == field_index, value).otherwise(old)
        ),
    )


def _parse_integer(literal: Column) -> Column:
    """Parse an integer such as 10 or 10.0. Plain digits are parsed directly to keep all 64 bits."""
    return when(literal.rlike("[.eE]"), whole_number(parse_decimal(literal))).otherwise(
        parse_integer(literal)
    )


def _parse_string_literal(literal: Column) -> Column:
    """Unquote and unescape a string literal. Return null for any other input."""
    unquoted = _strip_quotes(literal)
    segments = transform(
        regexp_extract_all(unquoted, lit(_STRING_SEGMENT_PATTERN), 0), _unescape
    )
    text = when(unquoted.contains("\\"), array_join(segments, "")).otherwise(unquoted)
    return when(literal.rlike(rf"\A{QUOTED_STRING_PATTERN}\z"), text)


def _strip_quotes(literal: Column) -> Column:
    return literal.substr(lit(2), length(literal) - 2)


def _unescape(piece: Column) -> Column:
    code_point = unhex(lpad(substring(piece, 3, 8), 8, "0"))
    return (
        when(~piece.startswith("\\"), piece)
        .when(length(piece) == 2, translate(substring(piece, 2, 1), "nrt", "\n\r\t"))
        .otherwise(decode(concat(lit(codecs.BOM_UTF32_BE), code_point), "UTF-32"))
    )
