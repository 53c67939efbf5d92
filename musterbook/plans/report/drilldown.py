"""Drill-down views for a leader's row in the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from musterbook.functions.clock import instant
from musterbook.functions.text import user_key
from musterbook.functions.weeks import open_weeks
from musterbook.layouts import TARGET_SCHEMA
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import rank_descending
from musterbook.plans.observations.responses import (
    FEEDS,
    LEADER_WEEK_KEY,
    filter_attributed_rows,
    get_latest_versions,
    observed_between,
    count_weekly_responses,
)
from musterbook.plans.report.targets import get_account_targets
from musterbook.plans.report.weekly import ReportInputs
from musterbook.plans.roster.listings import (
    aggregate_leader_weeks,
    filter_employee_rows,
)
from musterbook.sources.tables import read_tables


def leader_target_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each leader's targets through their accounts, flagging missing links and missing targets."""
    roster, links, targets = read_tables(
        spark, data_dir, "leader_roster", "org_link", "leader_targets"
    )
    leaders = filter_employee_rows(roster).select("employee_id").distinct()
    status = when(col("has_target"), "matched").otherwise("no_target").alias("status")
    linked = get_account_targets(
        skew_join(links, leaders, ["employee_id"], "semi"), targets
    )
    unlinked = leaders.join(
        links.select("employee_id").distinct(), "employee_id", "anti"
    )
    return linked.select(
        "employee_id", "user_key", status, *TARGET_SCHEMA, "paths"
    ).unionByName(
        unlinked.withColumns({"status": lit("no_link"), "paths": lit(1)}),
        allowMissingColumns=True,
    )


def leader_observation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations for each leader-week, with one null-padded row for a week that has none.

    A left join cannot split a skewed observer key on its right side, so this unions a semi join and an anti join.
    """
    roster, observations = read_tables(spark, data_dir, "leader_roster", "observations")
    leader_weeks = aggregate_leader_weeks(roster).select(*LEADER_WEEK_KEY)
    details = filter_attributed_rows(observations).select(
        *LEADER_WEEK_KEY,
        "feed",
        "response_id",
        "observed_at",
        "landed_at",
        "site",
        "at_risk_count"
    )
    unmatched = leader_weeks.join(
        details.select(*LEADER_WEEK_KEY).distinct(), LEADER_WEEK_KEY, "anti"
    )
    return skew_join(details, leader_weeks, LEADER_WEEK_KEY, "semi").unionByName(
        unmatched, allowMissingColumns=True
    )


def weekly_report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each leader's deduplicated responses, and the report's overcount from duplicates and join fan-out."""
    inputs = ReportInputs.read(spark, data_dir)
    target_counts = inputs.targets.groupBy(user_key().alias("user_key")).count()
    account_fanout = (
        skew_join(
            inputs.links.withColumn("user_key", user_key()), target_counts, ["user_key"]
        )
        .groupBy("employee_id")
        .agg(F.sum(coalesce("count", lit(1))).alias("account_paths"))
    )
    raw_counts = count_weekly_responses(inputs.observations).select(
        *LEADER_WEEK_KEY, col("paired").alias("paired_rows")
    )
    weekly_counts = (
        filter_employee_rows(inputs.roster)
        .groupBy(*LEADER_WEEK_KEY)
        .agg(count("*").alias("roster_rows"))
        .join(
            count_weekly_responses(get_latest_versions(inputs.observations)),
            LEADER_WEEK_KEY,
            "left",
        )
        .join(raw_counts, LEADER_WEEK_KEY, "left")
        .fillna(0, [*FEEDS, "paired_rows"])
    )
    fanout = col("roster_rows") * coalesce("account_paths", lit(1))
    overcount = fanout * col("paired_rows") - col("paired")
    return skew_join(weekly_counts, account_fanout, ["employee_id"]).select(
        *LEADER_WEEK_KEY,
        *FEEDS,
        "paired_rows",
        fanout.alias("paths"),
        overcount.alias("overcount")
    )


def open_weeks_by_leader(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Count each current leader's responses in the three open weeks, and rank leaders within their unit.

    The count is null rather than zero for a week in which the leader is not on the unit's roster.
    """
    roster, observations = read_tables(spark, data_dir, "leader_roster", "observations")
    weeks = dict(
        zip(("this_week", "last_week", "week_before_last"), open_weeks(run_date))
    )
    is_open = col("week_start").isin(*weeks.values())
    count_exprs = [
        count_if(col("week_start") == week).alias(name) for name, week in weeks.items()
    ]
    roster_counts = struct(*count_exprs).alias("listed")
    listings = (
        filter_employee_rows(roster)
        .filter(is_open)
        .groupBy("unit_id", "employee_id")
        .agg(roster_counts)
    )
    # An edit may move a response out of these weeks, so include later versions regardless of observation date.
    recent = observations.filter(
        observed_between(min(weeks.values()), max(weeks.values()))
    )
    min_landed_at = recent.agg(F.min("landed_at")).first()[0] or run_date
    candidates = observations.filter(col("landed_at") >= instant(min_landed_at))
    versions = skew_join(
        candidates, recent.select("response_id").distinct(), ["response_id"], "semi"
    )
    response_counts = (
        filter_attributed_rows(get_latest_versions(versions))
        .filter(is_open)
        .groupBy("employee_id")
        .agg(*count_exprs)
    )
    leaders = (
        skew_join(listings, response_counts, ["employee_id"])
        .withColumns(
            {name: when(col("listed")[name] > 0, zeroifnull(name)) for name in weeks}
        )
        .withColumn("total", sum(zeroifnull(name) for name in weeks))
    )
    return rank_descending(leaders.drop("listed"), ["unit_id"], "total", "unit_rank")
