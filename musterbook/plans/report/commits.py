"""Publish each report week atomically, so interrupted, restarted or concurrent runs never expose a partial week.

Each week of each run is one commit to a :class:`VersionedTable`. The commit is also the week's
history entry, so the table and its history are always consistent.
"""

import logging
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, try_element_at

from musterbook import layouts
from musterbook.errors import CommitConflictError
from musterbook.functions.clock import instant
from musterbook.functions.weeks import open_weeks
from musterbook.plans.report.weekly import ReportInputs
from musterbook.sinks.tables import list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

COMMITTED_REPORT_SCHEMA = {
    "week_start": "date",
    "run_at": "timestamp_ntz",
    **layouts.REPORT_SCHEMA,
}


def report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the published report table. Each week uses its latest run, regardless of completion order."""
    schema = layouts.schema(COMMITTED_REPORT_SCHEMA)
    return VersionedTable(
        spark, f"{output_dir}/report", schema, "week_start", any_order=True
    )


def build_open_weeks_report(inputs: ReportInputs, run_at: datetime) -> DataFrame:
    """Materialize the report for a run's open weeks, using data that landed before ``run_at``."""
    return materialize(
        inputs.landed_before(run_at).in_weeks(open_weeks(run_at)).report()
    )


def commit_weeks(table: VersionedTable, report: DataFrame, run_at: datetime) -> None:
    """Commit each open week separately, newest first, skipping weeks this run has already committed."""
    weeks_with_data = list_partition_values(report, "week_start")
    for week in open_weeks(run_at):
        version = f"{run_at:%Y%m%dT%H%M%S%f}-{week:%Y%m%d}"
        if week not in weeks_with_data:
            log.warning(
                "the run of %s has no rows for the open week of %s and left it unwritten",
                run_at,
                week,
            )
        elif not table.has(version):
            week_rows = report.filter(col("week_start") == week).withColumn(
                "run_at", instant(run_at)
            )
            # A conflict means that another attempt of this same run has just committed the week.
            with suppress(CommitConflictError):
                table.commit(version, week_rows, regroup=False)


def publish_run(
    spark: SparkSession, data_dir: str, run_at: datetime, output_dir: str
) -> DataFrame:
    """Publish each open week atomically, or resume an interrupted run, and return a per-week table summary."""
    table = report_table(spark, output_dir)
    commit_weeks(
        table,
        build_open_weeks_report(ReportInputs.read(spark, data_dir), run_at),
        run_at,
    )
    table.verify()
    return summarize_published_weeks(table)


def summarize_published_weeks(table: VersionedTable) -> DataFrame:
    """Return the current run, totals and commit count for each published week."""
    commit_counts = {
        week: len(partition.versions) for week, partition in table.parts().items()
    }
    count_map = map_from_arrays(
        lit(list(commit_counts)).cast("array<date>"), lit(list(commit_counts.values()))
    )
    history_rows = try_element_at(count_map, "week_start")
    return (
        table.read()
        .groupBy("week_start", "run_at")
        .agg(
            count("*").alias("row_count"),
            F.sum("paired").alias("paired_total"),
            F.sum("pandemic").alias("pandemic_total"),
        )
        .withColumn("history_rows", history_rows.cast("bigint"))
    )


def concurrent_run_publish(
    spark: SparkSession,
    data_dir: str,
    scheduled_at: datetime,
    rerun_at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a scheduled run and a manual rerun concurrently, while verifying read consistency.

    Neither run blocks the other. The table is polled until both finish, and the job fails if
    any week's rows do not match what its commit recorded.
    """
    output_dir = output_dir or new_scratch_path(spark, "concurrent_run_publish")
    table = report_table(spark, output_dir)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(publish_run),
                spark,
                data_dir,
                run_at,
                output_dir,
            )
            for run_at in (scheduled_at, rerun_at)
        ]
        while wait(futures, timeout=0.5).not_done:
            table.verify()
    for future in futures:
        future.result()
    return summarize_published_weeks(table)
