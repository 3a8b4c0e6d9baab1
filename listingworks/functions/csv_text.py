"""Parse CSV records and fields from a string column.

``from_csv`` reads one record per value and pads or truncates it to fit the schema. Recovering corrupt files
requires reading many records per value and preserving each record's actual field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_ENDS_INSIDE_QUOTES = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def split_csv_records(content: Column) -> Column:
    """Split file content into records on unquoted LF or CRLF, skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def parse_csv_fields(record: Column) -> Column:
    """Split a record into unquoted field values. A field counts as quoted only if it starts with a quote."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record's last field has an unclosed quote, as in a truncated file."""
    return record.rlike(_ENDS_INSIDE_QUOTES)


def _unquote(field: Column) -> Column:
    pattern = f'(?s)^"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
