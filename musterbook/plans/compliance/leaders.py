"""Per-leader compliance: missed-week streaks, compliance flag audits and target attainment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, nullif, posexplode, when

from musterbook.functions.text import user_key
from musterbook.layouts import MET, MISSED
from musterbook.operators.columns import nans_as_nulls
from musterbook.operators.joins import skew_join
from musterbook.operators.runs import assign_interval_runs
from musterbook.plans.observations.responses import (
    FEEDS,
    LEADER_WEEK_KEY,
    filter_dated_feed_rows,
    get_latest_versions,
    count_weekly_responses,
)
from musterbook.plans.report.weekly import ReportInputs
from musterbook.plans.roster.listings import aggregate_leader_weeks
from musterbook.sources.tables import read_table, read_tables

# Maps each weekly requirement to the feed used to measure it.
REQUIREMENT_FEEDS = {"jul": "paired", "dec": "paired", "covid": "pandemic"}


def get_leader_weeks_with_responses(
    roster: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join per-feed response counts to :func:`aggregate_leader_weeks`, using each response's latest version."""
    response_counts = count_weekly_responses(get_latest_versions(observations))
    return (
        aggregate_leader_weeks(roster)
        .join(response_counts, LEADER_WEEK_KEY, "left")
        .fillna(0, FEEDS)
    )


def noncompliance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leader's streaks of consecutive missed weeks and flag the ongoing ones."""
    roster = read_table(spark, data_dir, "leader_roster")
    missed_weeks = aggregate_leader_weeks(roster).filter(~col("met"))
    return (
        assign_interval_runs(
            missed_weeks, ["employee_id"], "week_start", "week_start", max_gap=7
        )
        .groupBy("employee_id", col("run_start").alias("first_week"))
        .agg(F.max("week_start").alias("last_week"), count("*").alias("weeks_missed"))
        .withColumn(
            "is_ongoing", col("last_week") == roster.agg(F.max("week_start")).scalar()
        )
    )


def compliance_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a leader's compliance flag contradicts the recorded responses."""
    leader_weeks = get_leader_weeks_with_responses(
        *read_tables(spark, data_dir, "leader_roster", "observations")
    )
    met = col("met")
    response_count = col("paired") + col("pandemic")
    return leader_weeks.filter(met != (response_count >= col("quota"))).select(
        *LEADER_WEEK_KEY,
        when(met, MET).otherwise(MISSED).alias("verdict"),
        "quota",
        response_count.alias("done"),
        when(met, "unsupported").otherwise("uncredited").alias("finding"),
    )


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each leader's roster weeks against the previous, current and pandemic requirements.

    If a leader's accounts map to multiple targets, the maximum for each requirement applies.
    """
    inputs = ReportInputs.read(spark, data_dir)
    max_target_exprs = [
        F.max(f"req_{requirement}").alias(f"req_{requirement}")
        for requirement in REQUIREMENT_FEEDS
    ]
    account_targets = (
        nans_as_nulls(inputs.targets)
        .groupBy(user_key().alias("user_key"))
        .agg(*max_target_exprs)
    )
    accounts = inputs.links.withColumn("user_key", user_key())
    leader_targets = (
        skew_join(accounts, account_targets, ["user_key"], "inner")
        .groupBy("employee_id")
        .agg(*max_target_exprs)
    )
    weeks_met_exprs = [
        F.sum((col(feed) >= col(f"req_{requirement}")).cast("int")).alias(
            f"weeks_met_{requirement}"
        )
        for requirement, feed in REQUIREMENT_FEEDS.items()
    ]
    total_required = when(col("req_dec") > 0, col("req_dec") * col("weeks_listed"))
    return (
        skew_join(
            get_leader_weeks_with_responses(inputs.roster, inputs.observations),
            leader_targets,
            ["employee_id"],
        )
        .groupBy("employee_id")
        .agg(
            count("*").alias("weeks_listed"),
            *max_target_exprs,
            *[F.sum(feed).alias(feed) for feed in FEEDS],
            *weeks_met_exprs,
        )
        .withColumn("attainment", col("paired") / total_required)
    )


def co_observer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a leader missed their quota but had uncredited visits as a co-observer.

    The report credits only the observer who submits a response. ``would_meet`` indicates whether
    the leader would have met their quota if co-observed visits also counted.
    """
    roster, observations = read_tables(spark, data_dir, "leader_roster", "observations")
    observers = posexplode(
        array("observer_id", nullif("co_observer_id", "observer_id"))
    )
    visit_counts = (
        filter_dated_feed_rows(get_latest_versions(observations))
        .select("week_start", observers.alias("place", "employee_id"))
        .groupBy(*LEADER_WEEK_KEY)
        .agg(
            count_if(col("place") == 0).alias("filed"),
            count_if(col("place") == 1).alias("joined"),
        )
    )
    submitted_count = col("filed")
    co_observed_count = col("joined")
    quota = col("quota")
    return (
        aggregate_leader_weeks(roster)
        .drop("met")
        .join(visit_counts.filter(co_observed_count > 0), LEADER_WEEK_KEY)
        .filter(submitted_count < quota)
        .withColumn("would_meet", submitted_count + co_observed_count >= quota)
    )
