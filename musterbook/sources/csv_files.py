"""Read CSV files with a header row that were written by external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from musterbook.functions.csv_text import null_if_missing, split_raw_fields
from musterbook.operators.columns import named


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, treating missing-value markers as null.

    Columns in ``schema`` are matched by name and cast; the others remain strings. A value that
    cannot be cast is an error, but integers may be written as ``12.0``. A record with more
    fields than the header is also an error; a shorter one is padded with nulls.
    """
    raw_df = _read_as_strings(spark, path)
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    columns = []
    for name in raw_df.columns:
        value = text = null_if_missing(named(name))
        if name in types:
            normalized = (
                regexp_replace(text, r"\.0+\z", "")
                if isinstance(types[name], IntegralType)
                else text
            )
            error_message = concat(
                lit(f"{name} is not of type {types[name].simpleString()}: "), text
            )
            value = when(
                text.isNotNull(),
                coalesce(normalized.try_cast(types[name]), raise_error(error_message)),
            )
        columns.append(value.alias(name))
    return raw_df.select(*columns)


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, using a corrupt record column to catch extra fields that Spark would drop."""
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        columnPruning=False,
    )
    schema = reader.csv(path).schema
    names = schema.fieldNames()
    corrupt_col = max(schema.names, key=len) + "_misfit"
    df = reader.csv(
        path, schema.add(corrupt_col, "string"), columnNameOfCorruptRecord=corrupt_col
    )
    error_message = concat_ws(
        " ",
        lit(f"{path} has more than {len(names)} fields in the record of"),
        named(names[0]),
    )
    is_valid = when(
        size(split_raw_fields(named(corrupt_col))) > len(names),
        raise_error(error_message),
    ).otherwise(True)
    return df.filter(is_valid).drop(corrupt_col)
