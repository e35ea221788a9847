"""Parse CSV documents stored in a string column.

Each document has its own header, so `from_csv`, which requires a fixed schema, cannot be used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    when,
)

_LINE_END_PATTERN = r"\r?\n|\r\z"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(text, _LINE_END_PATTERN)


def first_line(text: Column) -> Column:
    """Return the first line without splitting the rest of the text."""
    return split_lines(substring_index(text, "\n", 1))[0]


def drop_header(lines: Column) -> Column:
    """Return all lines except the first."""
    return F.slice(lines, 2, size(lines))


def quoted_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas in double quotes are not delimiters."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
