"""Parse the common CSV dialect, where quotes are escaped by doubling and backslashes are literal.

A quote opens a quoted field only at the start of that field. The patterns use possessive
quantifiers to avoid backtracking, so matching time is linear in the input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.text import empty_to_null

_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!"))[^,]*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_fields(record: Column) -> Column:
    """Split a record with no line terminator into raw fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(
        F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    )


def parse_fields(record: Column) -> Column:
    """Split a record and apply ``field_text`` to each field.

    A single ``transform`` keeps the generated code size independent of the number of fields.
    """
    return F.transform(split_fields(record), field_text)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    first_field_pattern = (
        f"{_QUOTED_TAIL_PATTERN}[^,]*+" if starts_in_quotes else _CLOSED_FIELD_PATTERN
    )
    is_closed = line.rlike(rf"^{first_field_pattern}(?:,{_CLOSED_FIELD_PATTERN})*+\z")
    return F.when(line.contains('"'), ~is_closed).otherwise(starts_in_quotes)
