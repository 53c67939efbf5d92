"""Strict parsing of JSON responses, which may be truncated or contain an error page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    when,
)

from musterbook.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object; false for null.

    Spark stops parsing after the first value. To detect trailing content, the text is parsed both as
    a field value and as an array element, since no trailing content is valid in both positions.
    """
    field_error, element_error = (
        from_json(
            concat(lit(prefix), text, lit(suffix)),
            "malformed string",
            _STRICT_JSON_OPTIONS,
        )["malformed"]
        for prefix, suffix in (('{"body":', "}"), ('{"body":[', "]}"))
    )
    starts_with_brace = coalesce(as_column(text).rlike(r"\A\s*\{"), lit(False))
    return starts_with_brace & field_error.isNull() & element_error.isNull()


def get_string_field(text: ColumnOrName, field_name: str) -> Column:
    """Extract a top-level field from a JSON object, returning null if it is missing or not a string."""
    value = from_json(text, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[field_name]
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
