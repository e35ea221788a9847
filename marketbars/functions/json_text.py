"""Strict, type-preserving JSON parsing.

`from_json` alone is too permissive for validation: it ignores trailing content, and coerces the
string "NaN" to a number and the number 5 to a string. `parse_object` rejects trailing content.
Where coercion matters, fields are read as variants, which are slower but preserve the source type.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from marketbars.functions.columns import let
from marketbars.functions.numbers import finite

QUOTED_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_UNQUOTED_TOKEN_PATTERN = (
    rf"""\G((?:{QUOTED_STRING_PATTERN}|[\s{{}}\[\],:]++)*+)([^\s"'{{}}\[\],:]++)"""
)
# Failed parses are slow, so pre-filter text whose first entry is clearly not valid JSON.
_OBJECT_START_PATTERN = (
    rf"""\A\s*+\{{\s*+(?:\}}|{QUOTED_STRING_PATTERN}\s*+:\s*+(?!\w++\())"""
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def build_variant_schema(*field_names: str) -> StructType:
    """Build a schema of variant fields, each of which accepts any JSON value."""
    return StructType([StructField(name, VariantType()) for name in field_names])


def parse_object(
    text: Column, schema: StructType | MapType, strict: bool = False
) -> Column:
    """Parse text as exactly one JSON object, returning null for any other input.

    Also returns null if a field does not match the schema. Single quotes and the NaN literal are
    allowed unless `strict` is set.
    """
    # The sentinel is the second array element only if the text is exactly one value. Its key is
    # random so that producers cannot spoof it.
    sentinel = f"_{secrets.token_hex(8)}"
    wrapped_json = concat(lit('{"list":['), text, lit(f',{{"{sentinel}":""}}]}}'))
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(sentinel, StringType())])
    wrapper_schema = StructType().add("list", ArrayType(schema)).add("error", "string")
    options = {
        "columnNameOfCorruptRecord": "error",
        **(_STRICT_JSON_OPTIONS if strict else {}),
    }

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["error"].isNull() & get(parsed["list"], 1)[sentinel].isNotNull()
        )
        return when(is_valid, parsed["list"][0])

    return when(
        text.rlike(_OBJECT_START_PATTERN),
        let(from_json(wrapped_json, wrapper_schema, options), unwrap),
    )


def is_present(value: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_number(value: Column) -> Column:
    """Return whether a variant is an unquoted number, including NaN."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def is_string(value: Column) -> Column:
    """Return whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite, unquoted number; otherwise return null."""
    return when(is_number(value), finite(value.try_cast("double")))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit integer variant to bigint. Other values, such as 10.0 or "10", return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_raw_text(value: Column, text: Column, field_name: str) -> Column:
    """Return the source text of the variant `value`, read from `field_name` in the JSON `text`.

    Parsing would reformat a literal such as 19661700.0, so non-integer numbers, which are rare,
    are quoted and re-parsed as strings.
    """
    quoted_json = regexp_replace(text, _UNQUOTED_TOKEN_PATTERN, '$1"$2"')
    raw_token = from_json(quoted_json, StructType().add(field_name, "string"))[
        field_name
    ]
    is_non_integer = is_number(value) & as_integer(value).isNull()
    return when(is_non_integer, raw_token).otherwise(value.try_cast("string"))
