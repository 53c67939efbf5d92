"""Example invocations of the jobs that require a run date, using fixed dates in March 2024.

The reference SQL next to each job defines its expected result for the same dates.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.loads import guard, history
from musterbook.plans.observations import store
from musterbook.plans.report import commits, controls, drilldown, restatement

# Three weekly run dates, and an as-of time on the Sunday that ends the last run's week.
EXAMPLE_RUN_DATES = (date(2024, 3, 6), date(2024, 3, 13), date(2024, 3, 20))
EXAMPLE_AS_OF_TIME = datetime(2024, 3, 24, 23, 0)


def trailing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill followed by two weekly restatements."""
    return restatement.trailing_restatement(spark, data_dir, EXAMPLE_RUN_DATES)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made by the last example run."""
    return controls.restatement_impact(spark, data_dir, *EXAMPLE_RUN_DATES[-2:])


def feed_week_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed extracts for the last example run."""
    return store.feed_week_extract(spark, data_dir, EXAMPLE_RUN_DATES[-1])


def open_weeks_by_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each leader's open-week status as of the last example run."""
    return drilldown.open_weeks_by_leader(spark, data_dir, EXAMPLE_RUN_DATES[-1])


def concurrent_run_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a morning run and an overlapping afternoon rerun on the last example run date."""
    return commits.concurrent_run_publish(
        spark, data_dir, datetime(2024, 3, 20, 6, 0), datetime(2024, 3, 20, 14, 30)
    )


def volume_drift_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for volume drift before the Sunday load."""
    return guard.volume_drift_guard(spark, data_dir, EXAMPLE_AS_OF_TIME.date())


def workbook_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report from revised workbooks as of Sunday."""
    return restatement.workbook_report_refresh(
        spark, data_dir, EXAMPLE_AS_OF_TIME.date()
    )


def load_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load history after the Sunday load."""
    return history.load_history_append(spark, data_dir, EXAMPLE_AS_OF_TIME)
