"""Strict parsing of CSV records, fields and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from starhaul.functions.columns import ColumnOrName, as_column

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

NUMERIC_TYPES = ("int", "bigint", "double")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Only a quote at the start of a field opens a quoted section. Possessive quantifiers keep the regex engine from
# recursing, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AND_COMMA_PATTERN = f"({_FIELD_PATTERN}),"


def narrowest_type_index(column: str) -> Column:
    """Return the index of the narrowest type in ``NUMERIC_TYPES`` that fits a string.

    Non-numeric strings return ``len(NUMERIC_TYPES)``, and null or empty strings return null.
    """
    return expr(f"""CASE WHEN nvl({column}, '') = '' THEN NULL
                 WHEN NOT {column} RLIKE r'{_DECIMAL_PATTERN}' THEN 3
                 WHEN NOT {column} RLIKE r'{_INTEGER_PATTERN}' THEN 2
                 WHEN try_cast({column} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
                 WHEN try_cast({column} AS bigint) IS NOT NULL THEN 1
                 ELSE 2 END""")


def strict_cast_sql(column: str, data_type: str) -> str:
    """Return SQL that casts a string to one of ``NUMERIC_TYPES``, or null unless it exactly matches that format.

    A plain cast is too lenient for ingestion: it trims whitespace and accepts ``NaN`` and ``1d``.
    """
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"


def finite_sql(column: str) -> str:
    """Return SQL that replaces non-finite doubles, such as values that overflowed when parsed, with null."""
    return f"if(abs({column}) < double('inf'), {column}, NULL)"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return trim(text) == ""


def split_records(text: ColumnOrName) -> Column:
    """Split a CSV file's content into non-empty records. LF or CRLF ends a record, except inside quotes."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(csv_record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(csv_record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    has_quotes = as_column(csv_record).contains('"')
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(csv_record, ",")
    )


def field_at(csv_record: ColumnOrName, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or an empty string if the record is too short."""
    raw_field = regexp_extract(
        csv_record, rf"\A(?:{_FIELD_PATTERN},){{{index}}}+({_FIELD_PATTERN})", 1
    )
    return transform(array(raw_field), _unquote)[0]


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
