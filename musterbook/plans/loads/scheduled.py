"""Scheduled load pipeline, from export service responses to the published report."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull

from musterbook import layouts
from musterbook.errors import RunAbortedError
from musterbook.functions.clock import instant
from musterbook.functions.numbers import DRIFT_TOLERANCE, to_integer
from musterbook.operators.joins import skew_join
from musterbook.plans.exports.revisions import revised_sheets
from musterbook.plans.loads.history import append_history
from musterbook.plans.loads.outcomes import (
    RUN_KEY,
    RUN_LOG_SCHEMA,
    validate_runs,
    read_run_exports,
)
from musterbook.plans.observations.responses import feed_count_exprs
from musterbook.plans.report.targets import get_employee_targets
from musterbook.plans.report.weekly import build_report
from musterbook.sinks.database import replace_periods, require_committed
from musterbook.sinks.tables import append_new
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.database import Database
from musterbook.sources.exports import Downloads
from musterbook.sources.landing import open_landing_zone
from musterbook.sources.tables import read_parquet_or_empty, read_tables
from musterbook.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

UNIT_WEEK_KEY = ["unit_id", "week_start"]
SNAPSHOT_KEY = [*UNIT_WEEK_KEY, "run_at"]
UNIT_REPORT_SCHEMA = {
    "unit_id": "bigint",
    "week_start": "date",
    "run_at": "timestamp_ntz",
    **layouts.REPORT_SCHEMA,
}


def unit_report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the report table, partitioned by week and bucketed by unit so that a run rewrites few other units."""
    return VersionedTable(
        spark,
        f"{output_dir}/report",
        layouts.schema(UNIT_REPORT_SCHEMA),
        "week_start",
        "unit_id",
    )


@dataclass(frozen=True)
class ScheduledLoad:
    """Pending runs that have been read and validated but not yet published.

    ``accepted`` holds the requests of the runs that passed validation, according to ``outcomes``.
    """

    output_dir: str
    table: VersionedTable
    version: str
    downloads: Downloads
    outcomes: DataFrame
    accepted: DataFrame
    targets: DataFrame

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_at: datetime | None,
        tolerance: float,
        landing_dir: str | None,
        output_dir: str,
        use_workbooks: bool,
    ) -> Self:
        """Validate the requested runs that are not logged yet, up to ``run_at``."""
        table = unit_report_table(spark, output_dir)
        landing = open_landing_zone(spark, data_dir, landing_dir)
        version = table.next_version()
        requests, seed_history = read_tables(
            spark, data_dir, "export_requests", "load_history"
        )
        logged_runs = run_log(spark, output_dir).select(*RUN_KEY)
        due_requests = (
            requests.filter(col("run_at") <= instant(run_at)) if run_at else requests
        )
        downloads = read_run_exports(
            skew_join(due_requests, logged_runs, RUN_KEY, "anti"),
            landing,
            ["observer_id"],
        )

        # Exclude counts from jobs that failed before writing the run log, so a retried run is not its own baseline.
        stored_history = read_parquet_or_empty(
            spark, f"{output_dir}/load_history", seed_history.schema
        )
        logged_history = stored_history.join(
            logged_runs.withColumnRenamed("run_at", "loaded_at"),
            ["unit_id", "loaded_at"],
            "semi",
        )
        outcomes = validate_runs(
            downloads, seed_history.unionByName(logged_history), tolerance
        )
        valid_runs = outcomes.filter(col("outcome") == "published")
        accepted = materialize(
            downloads.requests.filter("needed").join(valid_runs, RUN_KEY, "semi")
        )
        if use_workbooks:
            sheets = revised_sheets(spark, data_dir, landing, output_dir)
        else:
            sheets = read_tables(spark, data_dir, "org_link", "leader_targets")
        return cls(
            output_dir,
            table,
            version,
            downloads,
            outcomes,
            accepted,
            get_employee_targets(*sheets),
        )

    def report(self, requests: DataFrame) -> DataFrame:
        """Build the report for the given accepted ``requests``. All feed records are counted, regardless of date."""
        records = skew_join(
            self.downloads.records,
            requests.select("request_id"),
            ["request_id"],
            "semi",
        )
        is_roster = col("feed") == layouts.ROSTER_FEED
        observer = col("observer_id").alias("employee_id")
        counts = (
            records.filter(~is_roster)
            .groupBy(*SNAPSHOT_KEY, observer)
            .agg(*feed_count_exprs())
        )
        roster = records.filter(is_roster).withColumn(
            "employee_id", to_integer("sap_id")
        )
        return build_report(roster, counts, self.targets, SNAPSHOT_KEY)

    def publish(self, warehouse_url: str | None, warehouse_table: str) -> None:
        """Upsert the latest accepted run per unit and week, and record the roster counts of all accepted runs."""
        weeks, first_run_at = self.accepted.agg(
            collect_set("week_start"), F.min("run_at")
        ).first()
        if not weeks:
            return
        latest_requests = _get_latest_downloads(self.accepted, self.table.read(weeks))
        self.table.upsert(
            self.version,
            self.report(latest_requests),
            UNIT_WEEK_KEY,
            keys=latest_requests,
        )
        if warehouse_url:
            database = Database(self.table.spark, warehouse_url)
            rows = self.table.read(weeks).select(*layouts.REPORT_SCHEMA)
            require_committed(
                replace_periods(database, rows, warehouse_table, "period_label")
            )
        append_history(
            _get_roster_counts(self.accepted),
            f"{self.output_dir}/load_history",
            instant(first_run_at),
        )

    def finish(self, fail_on_stop: bool) -> None:
        """Append all outcomes to the run log, then warn about failed runs, or raise if ``fail_on_stop`` is set."""
        path = f"{self.output_dir}/run_log"
        append_new(self.outcomes, path, RUN_KEY)
        failure_counts = (
            self.outcomes.filter(isnotnull("cause"))
            .groupBy("outcome")
            .count()
            .collect()
        )
        if not failure_counts:
            return
        summary = ", ".join(
            f"{run_count} with {outcome}"
            for outcome, run_count in sorted(failure_counts)
        )
        message = f"runs stopped: {summary}; see {path}"
        if fail_on_stop:
            raise RunAbortedError(message)
        log.warning(message)


def run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log of completed runs and their outcomes."""
    return read_parquet_or_empty(
        spark, f"{output_dir}/run_log", layouts.schema(RUN_LOG_SCHEMA)
    )


def weekly_compliance_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime | None = None,
    tolerance: float = DRIFT_TOLERANCE,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    warehouse_url: str | None = None,
    warehouse_table: str = "compliance_report",
    use_workbooks: bool = False,
    fail_on_stop: bool = False,
) -> DataFrame:
    """Process the requested runs that are not logged yet, up to ``run_at``; return the published table.

    Each run that passes validation replaces its unit's three open weeks and appends their roster
    counts to the history. All units and runs share one plan and one atomic commit; with a
    ``warehouse_url``, the changed weeks are then replaced in that database too. The run log is
    written last, so retrying an interrupted job reprocesses the same runs idempotently.
    After a real headcount change, raise ``tolerance`` for one run to accept the new baseline.

    With ``use_workbooks``, links and targets are first updated from the landed workbooks. With
    ``fail_on_stop``, the job fails if any run failed validation, after publishing the other units.
    """
    output_dir = output_dir or new_scratch_path(spark, "weekly_compliance_load")
    load = ScheduledLoad.prepare(
        spark, data_dir, run_at, tolerance, landing_dir, output_dir, use_workbooks
    )
    load.publish(warehouse_url, warehouse_table)
    load.finish(fail_on_stop)
    return load.table.read()


def _get_latest_downloads(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """Return the requests of the latest run per unit and week, unless a newer run is already published."""
    runs = accepted.select(*SNAPSHOT_KEY).unionByName(published.select(*SNAPSHOT_KEY))
    latest_runs = runs.groupBy(*UNIT_WEEK_KEY).agg(F.max("run_at").alias("run_at"))
    return materialize(
        accepted.join(latest_runs, SNAPSHOT_KEY, "semi").select(
            "request_id", *UNIT_WEEK_KEY
        )
    )


def _get_roster_counts(accepted: DataFrame) -> DataFrame:
    roster_requests = accepted.filter(col("feed") == layouts.ROSTER_FEED)
    return roster_requests.select(*SNAPSHOT_KEY, "records_with_id").toDF(
        *UNIT_WEEK_KEY, "loaded_at", "record_count"
    )
