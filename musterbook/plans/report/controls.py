"""Report-level checks: control totals from source to report, and the restatement impact of a run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from musterbook.functions.clock import instant
from musterbook.functions.weeks import open_weeks
from musterbook.plans.observations.responses import (
    FEEDS,
    LEADER_WEEK_KEY,
    filter_attributed_rows,
    filter_dated_feed_rows,
)
from musterbook.plans.report.weekly import ReportInputs
from musterbook.plans.roster.cleaning import clean_roster
from musterbook.plans.roster.listings import aggregate_leader_weeks


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly control totals from the raw roster and feeds through to the report, for load sign-off.

    A reported total below its feed's row count indicates uncredited observations; a higher one, duplicated rows.
    """
    inputs = ReportInputs.read(spark, data_dir)
    stages = [
        (clean_roster(inputs.roster), [count("*").alias("clean_rows")]),
        (
            inputs.report(),
            [
                count("*").alias("report_rows"),
                *[F.sum(feed).alias(f"{feed}_total") for feed in FEEDS],
            ],
        ),
        (
            filter_dated_feed_rows(inputs.observations),
            [count_if(col("feed") == feed).alias(f"{feed}_rows") for feed in FEEDS],
        ),
    ]
    totals = inputs.roster.groupBy("week_start").agg(
        count("*").alias("raw_rows"), count("employee_id").alias("rows_with_id")
    )
    for df, agg_exprs in stages:
        totals = totals.join(
            df.groupBy("week_start").agg(*agg_exprs), "week_start", "full"
        )
    return totals.fillna(0)


def restatement_impact(
    spark: SparkSession, data_dir: str, previous_run: date, run_date: date
) -> DataFrame:
    """List the published leader-weeks whose counts a run changes, flagging those that newly reach their quota.

    The report counts rows, but quotas count distinct responses, so an edit or redelivery never completes a quota.
    """
    weeks = open_weeks(run_date)
    inputs = ReportInputs.read(spark, data_dir).in_weeks(weeks).landed_before(run_date)
    previously_landed = col("landed_at") < instant(previous_run)
    responses = (
        filter_attributed_rows(inputs.observations)
        .filter(col("week_start") <= previous_run)
        .groupBy(*LEADER_WEEK_KEY, "response_id")
        .agg(
            count_if(previously_landed).alias("rows_before"),
            count("*").alias("rows_after"),
        )
    )
    row_counts = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    reaches_quota = (col("made_before") < col("quota")) & (
        col("made_after") >= col("quota")
    )
    return (
        responses.groupBy(*LEADER_WEEK_KEY)
        .agg(
            *row_counts,
            count_if(col("rows_before") > 0).alias("made_before"),
            count("*").alias("made_after"),
        )
        .filter(col("rows_after") > col("rows_before"))
        .join(aggregate_leader_weeks(inputs.roster).drop("met"), LEADER_WEEK_KEY)
        .withColumn("reaches_quota", coalesce(reaches_quota, lit(False)))
        .drop("made_before", "made_after")
    )
