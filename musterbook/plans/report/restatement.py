"""Late-arriving observations: each run recomputes its open weeks and leaves closed weeks unchanged."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from musterbook import layouts
from musterbook.functions.weeks import open_weeks
from musterbook.operators.joins import skew_join
from musterbook.plans.exports.revisions import revised_sheets
from musterbook.plans.report.weekly import ReportInputs
from musterbook.sinks.tables import replace_partitions
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.landing import open_landing_zone
from musterbook.sources.tables import read_parquet_or_empty
from musterbook.workspace import new_scratch_path

log = logging.getLogger(__name__)

RESTATED_REPORT_SCHEMA = {
    "week_start": "date",
    "run_date": "date",
    **layouts.REPORT_SCHEMA,
}
REFRESHED_REPORT_SCHEMA = {
    "week_start": "date",
    **layouts.REPORT_SCHEMA,
    "is_revised": "boolean",
}


def restate(
    inputs: ReportInputs, run_date: date, path: str, backfill: bool = False
) -> dict[str, int]:
    """Overwrite the open weeks, or with ``backfill`` all weeks to date, as of the start of ``run_date``.

    Returns the verified row count of each written week. An open week with no rows is logged and
    skipped, because a missing export must not erase published data.
    """
    weeks = open_weeks(run_date)
    inputs = inputs.landed_before(run_date)
    report_df = (
        inputs.report().filter(col("week_start") <= max(weeks))
        if backfill
        else inputs.in_weeks(weeks).report()
    )
    row_counts = replace_partitions(
        report_df.withColumn("run_date", lit(run_date)), path, ["week_start"]
    )
    for week in weeks:
        if str(week) not in row_counts:
            log.warning(
                "the run of %s has no rows for the open week of %s and left it unwritten",
                run_date,
                week,
            )
    return row_counts


def trailing_restatement(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date],
    output_dir: str | None = None,
) -> DataFrame:
    """Restate the report for each run date in chronological order and return the published table.

    If the table is empty, the first run backfills it. Other runs overwrite only their three open weeks.
    """
    output_dir = output_dir or new_scratch_path(spark, "trailing_restatement")
    path = f"{output_dir}/report"
    schema = layouts.schema(RESTATED_REPORT_SCHEMA)
    inputs = ReportInputs.read(spark, data_dir).for_several_runs()
    backfill = read_parquet_or_empty(spark, path, schema).isEmpty()
    for run_date in sorted(run_dates):
        restate(inputs, run_date, path, backfill)
        backfill = False
    return read_parquet_or_empty(spark, path, schema)


def workbook_report_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply revised target and link workbooks to the open weeks of the published report and return the table.

    A new table is first backfilled with the unrevised report for all weeks. Closed weeks are not updated.
    ``is_revised`` flags the rows that do not appear in the unrevised report.
    """
    output_dir = output_dir or new_scratch_path(spark, "workbook_report_refresh")
    table = VersionedTable(
        spark,
        f"{output_dir}/report",
        layouts.schema(REFRESHED_REPORT_SCHEMA),
        "week_start",
    )
    inputs = ReportInputs.read(spark, data_dir)
    weeks = open_weeks(run_date)
    baseline_df = inputs.in_weeks(weeks).report()
    if table.is_new():
        table.commit(
            table.next_version(), inputs.report().withColumn("is_revised", lit(False))
        )
        baseline_df = table.read(weeks).drop("is_revised")
    version = table.next_version()
    links, targets = revised_sheets(
        spark, data_dir, open_landing_zone(spark, data_dir, landing_dir), output_dir
    )
    report_df = replace(inputs.in_weeks(weeks), links=links, targets=targets).report()
    flagged_df = skew_join(
        report_df,
        baseline_df.withColumn("is_revised", lit(False)),
        report_df.columns,
        nulls_match=True,
    )
    table.commit(version, flagged_df.fillna(True, ["is_revised"]))
    return table.read()
