"""Parse records and fields from CSV files stored as one string value per file.

Spark's CSV source applies one file's header to all files, does not number records, and rewrites
the line breaks inside quoted fields of CRLF files. Headers and line endings vary between export
files, so they are parsed with column expressions instead, in the JVM and without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from musterbook.functions import ColumnOrName

# Strings treated as null in an export, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

_FIELD = r'(?:"(?:[^"]++|"")*+")?[^,\r\n]*+'
_RECORD = rf"(?:\A\ufeff)?+[\r\n]*+((?=[^\r\n]){_FIELD}(?:,{_FIELD})*+)"


def records(text: ColumnOrName) -> Column:
    """Split CSV text into records, header first, skipping empty lines and any byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def parse_header(text: ColumnOrName) -> Column:
    """Parse the column names from the first CSV record."""
    return fields(regexp_extract(text, _RECORD, 1))


def fields(record: ColumnOrName) -> Column:
    """Split a record into a variable-length array of unquoted fields, preserving whitespace."""
    return transform(split_raw_fields(record), unquoted)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, so callers can apply :func:`unquoted` to only those they need."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def null_if_missing(field: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~field.isin(*NULL_MARKERS), field)


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Other fields are unchanged."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
