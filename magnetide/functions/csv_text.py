"""Parse CSV text stored in a column, where each row has its own header.

Spark's CSV reader applies one column order to all files in a read and cannot reject an entire
file. These patterns never backtrack, so they run in linear time with constant stack depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substr,
    transform,
    when,
)

from magnetide.functions.columns import ColumnOrName, as_column

_BYTE_ORDER_MARK = "\ufeff"
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
# A field may begin with a quoted part. The rest extends to the next comma, LF or CRLF.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]+|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the leading byte-order mark, if present."""
    text = as_column(text)
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_no_records(text: ColumnOrName) -> Column:
    """Return whether the text contains only empty lines, and therefore no header."""
    return as_column(text).rlike(r"\A(?:\r?\n)*+\z")


def is_well_formed(text: ColumnOrName, max_fields: Column) -> Column:
    """Return whether every quote is closed and no record has more than ``max_fields`` fields."""
    record_start = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"
    record_end = r"}+(?:\r?\n|\z))*+\z"
    return rlike(
        text,
        concat(lit(record_start), (max_fields - 1).cast("string"), lit(record_end)),
    )


def header_names(text: ColumnOrName) -> Column:
    """Parse the column names from the first record."""
    return transform(
        split_raw_fields(regexp_extract(text, _NEXT_RECORD, 1)), field_value
    )


def data_records(text: ColumnOrName) -> Column:
    """Return the records after the header, skipping empty lines. Quoted fields may contain line breaks."""
    return F.slice(
        regexp_extract_all(text, lit(_NEXT_RECORD), 1), 2, octet_length(text)
    )


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1
    )
    return when(as_column(record).contains('"'), regex_fields).otherwise(
        split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Unquote a raw field, keeping any text after the closing quote. Empty fields become null."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
