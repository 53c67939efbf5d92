"""Week-over-week roster changes.

Rows are first reduced to a weekly grain, so window partition sizes are bounded by the calendar.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    unix_date,
    when,
)

from musterbook.plans.roster.listings import filter_employee_rows
from musterbook.sources.tables import read_table

POSITION_COLUMNS = ["job_title", "direct_supervisor", "director"]


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaders who stayed, returned, joined and departed per unit between consecutive exports."""
    employee_window = Window.partitionBy("unit_id", "employee_id").orderBy("week_start")
    cohorts_df = (
        filter_employee_rows(read_table(spark, data_dir, "leader_roster"))
        .select("unit_id", "employee_id", "week_start")
        .distinct()
        .withColumn("last_listed", lag("week_start").over(employee_window))
        .groupBy("unit_id", "week_start", "last_listed")
        .count()
    )
    unit_window = Window.partitionBy("unit_id").orderBy(unix_date("week_start"))
    previous_week = F.max("week_start").over(
        unit_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    conditions = {
        "stayed": col("last_listed") == col("previous_week"),
        "returned": col("last_listed") < col("previous_week"),
        "joined": isnull("last_listed"),
    }
    return (
        cohorts_df.withColumn("previous_week", previous_week)
        .groupBy("unit_id", "week_start", "previous_week")
        .agg(
            F.sum("count").alias("leaders"),
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(status)
                for status, cond in conditions.items()
            ],
        )
        .withColumn(
            "departed", lag("leaders", default=0).over(unit_window) - col("stayed")
        )
    )


def roster_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each leader's title, supervisor and director from weekly snapshots.

    Conflicts within a week resolve to the smallest row, with nulls last. Missing weeks do not end a version.
    """
    sort_key = struct(
        *[field for name in POSITION_COLUMNS for field in (isnull(name), col(name))]
    )
    snapshots_df = (
        filter_employee_rows(read_table(spark, data_dir, "leader_roster"))
        .groupBy("employee_id", "week_start")
        .agg(F.min(sort_key).alias("state"))
    )
    employee_window = Window.partitionBy("employee_id")
    history_window = employee_window.orderBy("week_start")
    return (
        snapshots_df.withColumn(
            "changed", ~col("state").eqNullSafe(lag("state").over(history_window))
        )
        .withColumn("version_no", count_if("changed").over(history_window))
        .groupBy(
            "employee_id",
            "version_no",
            *[col("state")[name].alias(name) for name in POSITION_COLUMNS],
        )
        .agg(F.min("week_start").alias("valid_from"), count("*").alias("weeks_listed"))
        .withColumn(
            "valid_to", lead("valid_from").over(employee_window.orderBy("version_no"))
        )
        .select(
            "employee_id",
            "version_no",
            *POSITION_COLUMNS,
            "valid_from",
            "valid_to",
            "weeks_listed",
        )
    )
