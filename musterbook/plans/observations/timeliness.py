"""Response timeliness: local event times, late arrivals and responses missing from the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from musterbook.functions import clock
from musterbook.functions.weeks import OPEN_WEEKS, is_closed, week_of, weeks_after
from musterbook.operators.joins import skew_join
from musterbook.plans.observations.responses import (
    filter_dated_feed_rows,
    filter_feed_rows,
    get_first_versions,
)
from musterbook.sources.tables import read_table, read_tables


def local_timestamps(
    spark: SparkSession, data_dir: str, zone: str = clock.REPORTING_ZONE
) -> DataFrame:
    """Convert observation times to the reporting time zone and flag those that shift to a different week."""
    observations = read_table(spark, data_dir, "observations")
    event_times = (
        observations.filter(isnotnull("observed_at"))
        .select("response_id", "observed_at")
        .distinct()
    )
    return event_times.withColumn(
        "local", clock.to_local_time("observed_at", zone)
    ).select(
        *event_times.columns,
        clock.format_timestamp("local").alias("local_text"),
        clock.format_iso_timestamp("observed_at", "local").alias("local_iso"),
        week_of("local").alias("local_week_start"),
        (week_of("local") != week_of("observed_at")).alias("week_differs"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each week's responses first land in each open week, and how many after it closes.

    ``weeks_needed`` is how long the week would have had to stay open to capture all of them.
    """
    responses = filter_dated_feed_rows(
        get_first_versions(read_table(spark, data_dir, "observations"))
    )
    delay = col("weeks_late")
    return (
        responses.withColumn(
            "weeks_late", greatest(weeks_after("week_start", "landed_at"), lit(0))
        )
        .groupBy("week_start", "feed")
        .agg(
            count("*").alias("responses"),
            count_if(delay == 0).alias("same_week"),
            count_if(delay == 1).alias("next_week"),
            count_if(delay == 2).alias("third_week"),
            count_if(delay >= OPEN_WEEKS).alias("too_late"),
            (1 - count_if(delay >= OPEN_WEEKS) / count("*")).alias("captured_share"),
            (F.max(delay) + 1).alias("weeks_needed"),
        )
    )


def unreported_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the responses not credited to anyone in the weekly report, each with the first applicable reason."""
    observations, roster = read_tables(spark, data_dir, "observations", "leader_roster")
    latest_exprs = [
        max_by(name, "landed_at").alias(name)
        for name in ("questionnaire_id", "observer_id", "observed_at")
    ]
    responses = observations.groupBy("response_id").agg(
        *latest_exprs, F.min("landed_at").alias("first_landed_at")
    )
    # Both lookup tables grow with the roster, so neither should be broadcast, even if its files are small.
    roster_keys = roster.select(
        col("employee_id").alias("observer_id"), "week_start"
    ).hint("merge")
    listed_by_week = roster_keys.distinct().withColumn("listed", lit(True))
    ever_listed = (
        roster_keys.select("observer_id")
        .distinct()
        .withColumn("ever_listed", lit(True))
    )
    uncredited = skew_join(
        filter_feed_rows(responses), listed_by_week, ["observer_id", "week_start"]
    ).filter(isnull("listed") | is_closed("week_start", "first_landed_at"))
    reason = (
        when(isnull("observed_at"), "no_time")
        .when(isnull("observer_id"), "no_observer")
        .when(isnull("ever_listed"), "never_listed")
        .when(isnull("listed"), "not_listed_that_week")
        .otherwise("landed_after_close")
    )
    return skew_join(uncredited, ever_listed, ["observer_id"]).select(
        "response_id",
        "feed",
        "observer_id",
        "week_start",
        "first_landed_at",
        reason.alias("reason"),
    )
