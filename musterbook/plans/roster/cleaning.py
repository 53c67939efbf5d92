"""Clean the exported roster for reporting and quarantine invalid rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from musterbook import layouts
from musterbook.functions.numbers import is_numeric, to_integer_strict, to_integer
from musterbook.functions.text import recode
from musterbook.functions.weeks import period_label
from musterbook.operators.columns import drop_columns, insert_column, require_columns
from musterbook.sinks.tables import replace_table
from musterbook.sources.tables import read_table
from musterbook.workspace import new_scratch_path

# Source columns that must be numeric, mapped to their names in the report.
NUMBER_COLUMNS = {
    "actual_weeks_compliant": "completed",
    "expected_weeks_compliant": "expected",
    "leader_compliance": "leader_compliance",
}


def is_valid_number(col_name: str) -> Column:
    """Check whether a source column holds a number or, for ``leader_compliance``, a known status code."""
    return coalesce(is_numeric(_number_text(col_name)), lit(False))


def clean_roster(roster: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rows without an id, cast the three numeric columns to integers and add the period label.

    A row with an invalid number is dropped or, if ``strict``, fails the job.
    """
    df = require_columns(
        roster, ["week_start", *layouts.LEADER_SCHEMA, *NUMBER_COLUMNS], "the roster"
    )
    df = df.filter(isnotnull("employee_id"))
    for name in NUMBER_COLUMNS:
        if strict:
            df = df.withColumn(name, to_integer_strict(_number_text(name), name))
        else:
            df = df.filter(is_valid_number(name)).withColumn(
                name, to_integer(_number_text(name))
            )
    df = df.withColumnsRenamed(NUMBER_COLUMNS)
    return insert_column(
        df, "period_label", period_label("week_start"), after="seventh"
    )


def get_rejected_rows(roster: DataFrame) -> DataFrame:
    """Return the rejected rows, once per failed check, with ``column_name``, ``raw_value`` and ``reason``."""
    has_id = isnotnull("employee_id")
    checks = {"employee_id": ~has_id} | {
        name: has_id & ~is_valid_number(name) for name in NUMBER_COLUMNS
    }
    errors = [
        when(
            is_invalid,
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("raw_value"),
            ),
        )
        for name, is_invalid in checks.items()
    ]
    return (
        roster.filter(reduce(or_, checks.values()))
        .withColumn("fault", explode(array(*errors)))
        .filter(isnotnull("fault"))
        .select(*roster.columns, "fault.*")
        .withColumn(
            "reason", when(isnull("raw_value"), "missing").otherwise("not_a_number")
        )
    )


def quarantine_rejected_rows(roster: DataFrame, output_dir: str) -> DataFrame:
    """Write the full rows from :func:`get_rejected_rows` to quarantine so their owners can correct them."""
    return replace_table(get_rejected_rows(roster), f"{output_dir}/roster_quarantine")


def roster_clean(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned roster to its staging table and quarantine the rows that fail validation."""
    output_dir = output_dir or new_scratch_path(spark, "roster_clean")
    roster = read_table(spark, data_dir, "leader_roster")
    quarantine_rejected_rows(roster, output_dir)
    cleaned_df = clean_roster(
        drop_columns(roster, "expected_observations_per_week"), strict
    )
    return replace_table(cleaned_df, f"{output_dir}/staged_roster")


def roster_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine roster rows with a missing id or an invalid number, and count each distinct error."""
    output_dir = output_dir or new_scratch_path(spark, "roster_rejects")
    return (
        quarantine_rejected_rows(
            read_table(spark, data_dir, "leader_roster"), output_dir
        )
        .groupBy(
            "unit_id", "week_start", "employee_id", "column_name", "raw_value", "reason"
        )
        .agg(count("*").alias("row_count"))
    )


def _number_text(col_name: str) -> Column:
    return (
        recode(col_name, layouts.VERDICT_CODES)
        if col_name == "leader_compliance"
        else col(col_name)
    )
