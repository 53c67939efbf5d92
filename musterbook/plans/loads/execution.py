"""The scheduled load with operational reporting: an execution log, an error log and notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    format_string,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from musterbook import layouts
from musterbook.functions.numbers import DRIFT_TOLERANCE, has_drifted
from musterbook.functions.weeks import in_weeks, open_weeks_of
from musterbook.operators.joins import first_per_key, skew_join
from musterbook.operators.ordering import with_lag
from musterbook.plans.loads.outcomes import RUN_KEY, RUN_FEEDS
from musterbook.plans.loads.scheduled import (
    SNAPSHOT_KEY,
    UNIT_WEEK_KEY,
    ScheduledLoad,
    run_log,
)
from musterbook.sinks.tables import append_new, list_partition_values
from musterbook.sources.tables import read_parquet_or_empty
from musterbook.workspace import materialize, new_scratch_path

COMMITTED_WEEK_SCHEMA = {
    "unit_id": "bigint",
    "week_start": "date",
    "run_at": "timestamp_ntz",
    "rows_committed": "bigint",
    "rows_deleted": "bigint",
}


def load_execution_log(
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
    """Run the scheduled load and log what each run replaced or where it stopped.

    Takes the same options as ``weekly_compliance_load``. Each committed week is written to
    ``execution_log``, and each stopped run, with its latest invalid export, to ``error_log``. Runs
    with the same ``run_at`` form a batch, which gets a row in ``notices`` for a mailer to send and an
    ``exit_status`` of 1 unless all of its runs were published. Returns the union of both logs.
    """
    output_dir = output_dir or new_scratch_path(spark, "load_execution_log")
    load = ScheduledLoad.prepare(
        spark, data_dir, run_at, tolerance, landing_dir, output_dir, use_workbooks
    )
    week_summaries = _summarize_committed_weeks(
        load,
        read_parquet_or_empty(
            spark, f"{output_dir}/execution_log", layouts.schema(COMMITTED_WEEK_SCHEMA)
        ),
    )
    load.publish(warehouse_url, warehouse_table)
    execution_log = append_new(
        week_summaries, f"{output_dir}/execution_log", SNAPSHOT_KEY
    )
    error_log = append_new(
        _summarize_stopped_runs(load, tolerance), f"{output_dir}/error_log", RUN_KEY
    )
    append_new(
        _build_notifications(load.outcomes),
        f"{output_dir}/notices",
        ["run_at", "exit_status"],
    )
    load.finish(fail_on_stop)

    combined_log = execution_log.withColumn("outcome", lit("published")).unionByName(
        error_log, allowMissingColumns=True
    )
    count_cols = ["rows_deleted", "rows_committed"]
    drift_cols = ["current_count", "previous_count", "difference_pct"]
    exit_statuses = _build_notifications(run_log(spark, output_dir)).select(
        "run_at", "exit_status"
    )
    log_with_status = skew_join(
        combined_log.fillna(0, count_cols), exit_statuses, ["run_at"]
    )
    return log_with_status.select(
        *RUN_KEY,
        "week_start",
        "outcome",
        "feed",
        *count_cols,
        *drift_cols,
        "exit_status",
    )


def _summarize_committed_weeks(
    load: ScheduledLoad, execution_log: DataFrame
) -> DataFrame:
    """Count the rows committed and replaced for each week of each accepted run.

    Previous counts come from the execution log as well as the table, because a job that failed
    before logging has already overwritten rows.
    """
    weeks = list_partition_values(load.accepted, "week_start")
    accepted_keys = load.accepted.select(*SNAPSHOT_KEY)
    report_counts, stored_counts = (
        df.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("rows_committed"))
        for df in (load.report(load.accepted), load.table.read(weeks))
    )
    previous_counts = stored_counts.unionByName(
        execution_log.filter(in_weeks(weeks)).drop("rows_deleted")
    ).dropDuplicates(SNAPSHOT_KEY)
    snapshot_counts = materialize(
        report_counts.unionByName(
            previous_counts.join(accepted_keys, SNAPSHOT_KEY, "anti")
        )
    )
    lagged_counts = with_lag(
        snapshot_counts, UNIT_WEEK_KEY, ["run_at"], "rows_committed", "rows_deleted"
    )
    return lagged_counts.join(accepted_keys, SNAPSHOT_KEY, "semi").fillna(
        0, ["rows_deleted"]
    )


def _summarize_stopped_runs(load: ScheduledLoad, tolerance: float) -> DataFrame:
    """Return each stopped run with the export that caused its outcome, choosing the latest week, then the first feed."""
    exports = (
        load.outcomes.filter(isnotnull("cause"))
        .withColumn("week_start", explode(open_weeks_of("run_at")))
        .select("*", posexplode(lit(RUN_FEEDS)).alias("turn", "feed"))
        .join(load.downloads.requests, [*RUN_KEY, "week_start", "feed"], "left")
    )
    outcome = col("outcome")
    is_roster = col("feed") == layouts.ROSTER_FEED
    caused_failure = (
        when(outcome == "bad_export", ~col("status").eqNullSafe("readable"))
        .when(
            outcome == "drift",
            is_roster & has_drifted("baseline", "record_count", tolerance),
        )
        .when(outcome == "bad_value", is_roster & isnotnull("complaint"))
        .otherwise(is_roster & (col("records_with_id") == 0))
    )
    current_count, previous_count = (
        when(outcome == "drift", col(name)) for name in ("record_count", "baseline")
    )
    return first_per_key(
        exports.filter(caused_failure),
        RUN_KEY,
        struct(-unix_date("week_start"), "turn"),
    ).select(
        *RUN_KEY,
        "week_start",
        "outcome",
        "feed",
        current_count.alias("current_count"),
        previous_count.alias("previous_count"),
        F.abs(
            try_divide(
                100 * (previous_count.cast("double") - current_count), previous_count
            )
        ).alias("difference_pct"),
        "cause",
    )


def _build_notifications(outcomes: DataFrame) -> DataFrame:
    """Build one notification per ``run_at``."""
    stopped_count = count("cause")
    run_count = count("*")
    status = when(stopped_count == 0, "succeeded").otherwise("failed")
    return outcomes.groupBy("run_at").agg(
        (stopped_count > 0).cast("int").alias("exit_status"),
        concat_ws(" ", lit("The compliance load of"), "run_at", status).alias(
            "subject"
        ),
        format_string(
            "%d of %d units published, %d stopped",
            run_count - stopped_count,
            run_count,
            stopped_count,
        ).alias("body"),
    )
