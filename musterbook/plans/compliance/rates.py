"""Compliance rates based on the roster's ``met`` flag. Null flags are excluded from the rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    unix_date,
)

from musterbook.operators.ordering import rank_descending
from musterbook.plans.roster.listings import filter_employee_rows
from musterbook.sources.tables import read_table

TIERS = ["company", "unit", "director", "supervisor"]
TIER_COLUMNS = ["unit_id", "director", "direct_supervisor"]


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly compliance rates at the supervisor, director, unit and company tiers.

    A leader listed in two groups counts in both, but only once in a rollup that contains both.
    """
    leader_week_key = ["week_start", "employee_id"]
    grouping_sets = [
        [*leader_week_key, *TIER_COLUMNS[:depth]] for depth in range(len(TIERS))
    ]
    tier = get(lit(TIERS), len(TIER_COLUMNS) - bit_count(grouping_id()))
    return (
        filter_employee_rows(read_table(spark, data_dir, "leader_roster"))
        .groupingSets(grouping_sets, *leader_week_key, *TIER_COLUMNS)
        .agg(tier.alias("tier"), F.max("met").alias("met"))
        .groupBy("week_start", "tier", *TIER_COLUMNS)
        .agg(
            count("*").alias("leaders"),
            count("met").alias("decided"),
            count_if("met").alias("compliant"),
        )
        .withColumn("compliance_rate", try_divide("compliant", "decided"))
    )


def compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's weekly, previous-week and four-week rolling rates, and its rank among units."""
    weekly_counts = (
        filter_employee_rows(read_table(spark, data_dir, "leader_roster"))
        .filter(isnotnull("met"))
        .groupBy("unit_id", "week_start", "employee_id")
        .agg(F.max("met").alias("met"))
        .groupBy("unit_id", "week_start")
        .agg(count("*").alias("decided"), count_if("met").alias("compliant"))
    )
    unit_window = Window.partitionBy("unit_id").orderBy(unix_date("week_start"))
    rate_windows = {
        "previous_rate": unit_window.rangeBetween(-7, -7),
        "rolling_rate": unit_window.rangeBetween(-21, 0),
    }
    rates = weekly_counts.withColumn(
        "compliance_rate", col("compliant") / col("decided")
    ).withColumns(
        {
            name: F.sum("compliant").over(window) / F.sum("decided").over(window)
            for name, window in rate_windows.items()
        }
    )
    return rank_descending(rates, ["week_start"], "compliance_rate", "unit_rank")
