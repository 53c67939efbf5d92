"""Deduplicate the roster to one row per leader and week, resolving conflicting values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from musterbook.layouts import MET, MISSED


def filter_employee_rows(roster: DataFrame) -> DataFrame:
    """Keep rows with an employee id and add the boolean compliance flag ``met``, which is null if undecided."""
    compliance = col("leader_compliance")
    is_compliant = when(compliance.isin(MET, MISSED), compliance == MET)
    return roster.filter(isnotnull("employee_id")).withColumn("met", is_compliant)


def aggregate_leader_weeks(roster: DataFrame) -> DataFrame:
    """Return the maximum ``quota`` and ``met`` for each ``week_start`` and ``employee_id``.

    The result has nearly as many rows as the roster, but its columns compress so well that Spark,
    estimating from file size, would broadcast millions of rows. The hint forces a sort-merge join instead.
    """
    return (
        filter_employee_rows(roster)
        .groupBy("week_start", "employee_id")
        .agg(
            F.max("expected_observations_per_week").alias("quota"),
            F.max("met").alias("met"),
        )
        .hint("merge")
    )
