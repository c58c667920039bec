"""Column expressions for parsing the storefronts' CSV dialect.

Fields are comma-delimited, and records end with LF, CRLF or CR. A field that starts with a double quote may contain
commas, line breaks and quotes escaped as ``""``; text after the closing quote is part of the field. Other quotes and
backslashes are literal characters. Empty lines and a leading byte-order mark are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.numbers import (
    parse_loose_real,
    parse_loose_whole,
    parse_real,
    parse_whole,
)
from starmill.functions.times import parse_time
from starmill.schema import REAL, TEXT, TIME, WHOLE, Columns

# Strings that represent null in exports, including the empty field. Matching is exact, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# File ingestion statuses.
OK = "ok"
MISSING = "missing"
EMPTY = "empty"
MALFORMED = "malformed"

# Every quantifier is possessive, so matching takes linear time and constant stack on text of any length.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED}"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_REGULAR_FIELD = r'(?>"(?:[^"\r\n]++|"")*+"|(?!")[^,\r\n]*+)'
_FIELD_PARTS = rf',(?:"({_QUOTED})")?+([^,]*+)'

_PARSERS = {TEXT: F.col, WHOLE: parse_whole, REAL: parse_real, TIME: parse_time}
_LENIENT_PARSERS = _PARSERS | {WHOLE: parse_loose_whole, REAL: parse_loose_real}


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_header(text: Column) -> Column:
    return text.rlike(r"[^\r\n]")


def has_record_after_header(text: Column) -> Column:
    return text.rlike(rf"\A[\r\n]*+{_RECORD}[\r\n]++[^\r\n]")


def is_complete(text: Column, max_fields: int | None = None) -> Column:
    """Check that all quoted fields are closed and that no record exceeds ``max_fields``, if given."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return text.rlike(rf"\A(?:{_FIELD}(?:,{_FIELD}){quantifier}+(?:[\r\n]++|\z))*+\z")


def is_spark_parsable(line: Column) -> Column:
    """Check whether Spark's CSV reader parses a non-empty line according to this dialect.

    Parsing differs for unclosed quotes, text after a closing quote, blank lines and lines containing NUL.
    """
    has_standard_quoting = ~line.contains('"') | line.rlike(
        rf"\A{_REGULAR_FIELD}(?:,{_REGULAR_FIELD})*+\z"
    )
    return (
        has_standard_quoting
        & ~line.contains("\0")
        & (line.contains(",") | line.rlike(r"[^\x00-\x20]"))
    )


def first_record(text: Column) -> Column:
    return F.regexp_extract(text, rf"\A[\r\n]*+({_RECORD})", 1)


def split_records(text: Column) -> Column:
    """Split text into raw records. All quoted fields must be closed."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    prefixed_record = F.concat(F.lit(","), record)
    pattern = F.lit(_FIELD_PARTS)
    unquoted = F.zip_with(
        F.regexp_extract_all(prefixed_record, pattern, 1),
        F.regexp_extract_all(prefixed_record, pattern, 2),
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def null_if_token(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def parse_columns(columns: Columns, loose_numbers: bool = False) -> list[Column]:
    """Parse each string column to its declared type. Unparsable values become null."""
    parsers = _LENIENT_PARSERS if loose_numbers else _PARSERS
    return [parsers[data_type](name).alias(name) for name, data_type in columns.items()]
