"""Numeric parsing for export fields, and drift detection between counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    substring_index,
    try_divide,
    when,
)

from musterbook.functions import ColumnOrName, as_column

# Up to 18 integer digits, with an optional sign, fractional part and surrounding spaces.
NUMERIC_PATTERN = r"\A *[+-]?[0-9]{1,18}(?:\.[0-9]+)? *\z"

# Maximum change in roster size between consecutive loads, as a fraction of the previous size.
DRIFT_TOLERANCE = 0.10


def is_numeric(text: ColumnOrName) -> Column:
    """Return whether ``text`` is a plain decimal number; null for null input.

    The most common values, "0" and "1", skip the regex.
    """
    return as_column(text).isin("0", "1") | as_column(text).rlike(NUMERIC_PATTERN)


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer, truncating any fraction. Return null if non-numeric or out of range for ``data_type``."""
    return when(is_numeric(text), substring_index(text, ".", 1).try_cast(data_type))


def to_double(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Return null for other input, including ``NaN`` and ``1e3``."""
    return when(is_numeric(text), as_column(text).try_cast("double"))


def to_integer_strict(text: ColumnOrName, column_name: str) -> Column:
    """Like :func:`to_integer`, but fail the job on null or invalid input, with ``column_name`` in the error."""
    error_message = concat(
        lit(f"{column_name} is not a number: "), coalesce(text, lit("null"))
    )
    return coalesce(to_integer(text), raise_error(error_message))


def nan_as_null(number: ColumnOrName) -> Column:
    """Replace NaN, which represents a blank spreadsheet cell, with null."""
    return when(~isnan(number), as_column(number))


def relative_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the absolute change as a fraction of ``previous``, or null if ``previous`` is null or zero."""
    return F.abs(
        try_divide(as_column(previous).cast("double") - as_column(current), previous)
    )


def has_drifted(
    previous: ColumnOrName, current: ColumnOrName, tolerance: float = DRIFT_TOLERANCE
) -> Column:
    """Return whether the relative change in a count exceeds ``tolerance``.

    Any change from zero counts as drift. The result is false if the previous count is null.
    """
    return coalesce(
        relative_change(previous, current) > tolerance,
        as_column(previous) != as_column(current),
        lit(False),
    )
