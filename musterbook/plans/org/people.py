"""Extract people from an org sheet, keeping the first row per id as a spreadsheet lookup does."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from musterbook.functions.text import user_key
from musterbook.operators.joins import first_per_key, skew_join


def deduplicate_by_user_key(sheet: DataFrame) -> DataFrame:
    """Keep the first row for each ``user_key``, even if later rows are more complete."""
    keyed = (
        sheet.filter(isnotnull("user_id"))
        .select(user_key().alias("user_key"), "*")
        .drop("user_id")
    )
    return first_per_key(keyed, ["user_key"], "row_ord")


def extract_people(sheet: DataFrame) -> DataFrame:
    """Normalize ``supervisor_id`` to ``supervisor_key`` and apply :func:`deduplicate_by_user_key`."""
    return deduplicate_by_user_key(
        sheet.withColumn("supervisor_key", user_key("supervisor_id")).drop(
            "supervisor_id"
        )
    )


def build_reporting_edges(people: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert :func:`extract_people` output to the ``node``/``parent`` edges that the hierarchy operators expect."""
    return people.select(
        col("user_key").alias("node"),
        col("supervisor_key").alias("parent"),
        *extra_columns
    )


def map_employees_to_accounts(links: DataFrame, people: DataFrame) -> DataFrame:
    """Map each ``employee_id`` to its smallest linked ``user_key`` that exists in ``people``."""
    accounts = links.filter(isnotnull("employee_id")).select(
        "employee_id", user_key().alias("user_key")
    )
    matched_accounts = skew_join(
        accounts, people.select("user_key"), ["user_key"], "semi"
    )
    return matched_accounts.groupBy("employee_id").agg(
        F.min("user_key").alias("user_key")
    )
