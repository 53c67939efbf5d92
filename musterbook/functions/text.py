"""Join key normalization and string helpers for names, IDs and codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    transform,
    trim,
    upper,
    when,
)

from musterbook.functions import ColumnOrName, as_column

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def user_key(user_id: ColumnOrName = "user_id") -> Column:
    """Uppercase a user ID for case-insensitive matching, preserving whitespace."""
    return upper(user_id)


def normalize_name(name: ColumnOrName = "full_name") -> Column:
    """Lowercase a name for case-insensitive matching, preserving whitespace and accents."""
    return lower(name)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters, so that ``o'NEIL mary-jo`` becomes ``O'Neil Mary-Jo``.

    ``initcap`` alone takes an apostrophe or a digit to be part of the word.
    """
    tokens = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def append_number_if(
    condition: ColumnOrName, text: ColumnOrName, number: ColumnOrName
) -> Column:
    """Append ``number`` to ``text`` with no separator where ``condition`` is true. Null text stays null."""
    suffixed = concat(text, as_column(number).cast("string"))
    return when(as_column(condition), suffixed).otherwise(as_column(text))


def extract_first_number(label: ColumnOrName) -> Column:
    """Extract the first integer in a label, such as 2 from ``level2_supv``, or null if there is none."""
    return regexp_substr(label, lit("[0-9]+")).try_cast("int")


def recode(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    value = as_column(value)
    return coalesce(*[when(value == old, new) for old, new in mapping.items()], value)


def has_text(text: ColumnOrName) -> Column:
    """Return whether ``text`` contains any character other than a space; false for null."""
    return coalesce(trim(text) != "", lit(False))
