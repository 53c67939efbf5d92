"""Restate the published report incrementally as observations land, instead of on a schedule."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.weeks import in_weeks, is_closed
from musterbook.plans.observations.responses import (
    FEEDS,
    LEADER_WEEK_KEY,
    feed_count_exprs,
    filter_dated_feed_rows,
)
from musterbook.plans.report.targets import get_employee_targets
from musterbook.plans.report.weekly import build_report
from musterbook.sinks.tables import list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.tables import read_tables
from musterbook.streaming import running
from musterbook.workspace import materialize, new_scratch_path, stage

ACCEPTED_COUNT_SCHEMA = {
    "week_start": "date",
    "employee_id": "bigint",
    "paired": "bigint",
    "pandemic": "bigint",
}
WEEKLY_REPORT_SCHEMA = {"week_start": "date", **layouts.REPORT_SCHEMA}


def live_report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the report table, which covers every week with an accepted observation."""
    return VersionedTable(
        spark,
        f"{output_dir}/report",
        layouts.schema(WEEKLY_REPORT_SCHEMA),
        "week_start",
    )


def keep_report_current(
    observations: DataFrame, roster: DataFrame, targets: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Add each batch to the stored counts, then rebuild the report for the affected weeks.

    A row is accepted if it landed before its week closed. ``targets`` comes from ``get_employee_targets``.
    """
    spark = observations.sparkSession
    counts_table = VersionedTable(
        spark,
        f"{output_dir}/accepted_counts",
        layouts.schema(ACCEPTED_COUNT_SCHEMA),
        "week_start",
    )
    report_table = live_report_table(spark, output_dir)
    accepted = (
        filter_dated_feed_rows(observations)
        .filter(~is_closed("week_start", "landed_at"))
        .select("week_start", col("observer_id").alias("employee_id"), "feed")
    )

    def process_batch(batch: DataFrame, version: str) -> None:
        batch_counts = materialize(
            batch.groupBy(*LEADER_WEEK_KEY).agg(*feed_count_exprs())
        )
        weeks = list_partition_values(batch_counts, "week_start")
        if weeks and not counts_table.has(version):
            combined_counts = counts_table.read(weeks).unionByName(batch_counts)
            totals = combined_counts.groupBy(*LEADER_WEEK_KEY).agg(
                *[F.sum(feed).alias(feed) for feed in FEEDS]
            )
            counts_table.commit(version, totals)
        if weeks and not report_table.has(version):
            report = build_report(
                roster.filter(in_weeks(weeks)), counts_table.read(weeks), targets
            )
            report_table.commit(version, report, weeks)

    return running.for_each_batch(accepted, output_dir, process_batch)


def stream_incremental_restatement(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep the published report current, restating only the open weeks affected by new observations."""
    output_dir = output_dir or new_scratch_path(spark, "stream_incremental_restatement")
    roster, org_links, targets = read_tables(
        spark, data_dir, "leader_roster", "org_link", "leader_targets"
    )
    targets = stage(get_employee_targets(org_links, targets))
    job = partial(
        keep_report_current, roster=roster, targets=targets, output_dir=output_dir
    )
    running.OBSERVATIONS.feed(spark, data_dir, job, landing_dir, output_dir)
    return live_report_table(spark, output_dir).read()
