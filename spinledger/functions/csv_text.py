"""Parse a column of CSV text into records, fields and typed values.

Spark's CSV reader works on files and ``from_csv`` on single records, and neither reports a
record's field count. All quantifiers below are possessive, so matching runs in linear time and
cannot overflow the stack, regardless of file or field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

from spinledger.functions.instants import parse_timestamp

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A quote only opens at the start of a field. An unclosed quote consumes the rest of the text.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_NUMBER_PATTERNS = {
    "bigint": r"-?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}


def split_records(content: Column | str) -> Column:
    """Split a file into records, header included. Skip empty lines and keep quoted line breaks."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def extract_first_record(content: Column | str) -> Column:
    """Return the first record of a file, or null if it has none."""
    return regexp_substr(content, lit(_RECORD_PATTERN))


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if a quote is unclosed."""
    terminated = concat(record, lit(","))
    return when(~record.contains('"'), split(record, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        transform(
            regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1), _unquote
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def cast_field(column: str, data_type: DataType) -> Column:
    """Cast a column of CSV fields to ``data_type``. Empty or malformed values become null."""
    type_name = data_type.simpleString()
    if type_name == "timestamp":
        return parse_timestamp(column, separator=" ")
    if type_name in _NUMBER_PATTERNS:
        is_valid = rf"{column} RLIKE r'\A{_NUMBER_PATTERNS[type_name]}\z'"
        return expr(f"if({is_valid}, try_cast({column} AS {type_name}), NULL)")
    return expr(f"nullif({column}, '')")
