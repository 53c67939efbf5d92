"""Row count drift checks that prevent truncated or duplicated rosters from being published."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    isnull,
    lit,
    when,
)

from musterbook.errors import RunAbortedError
from musterbook.functions import ColumnOrName
from musterbook.functions.numbers import DRIFT_TOLERANCE, has_drifted, relative_change
from musterbook.functions.weeks import OPEN_WEEKS
from musterbook.plans.loads.history import (
    get_latest_baselines,
    explode_open_week_counts,
    count_open_week_rows,
)
from musterbook.sinks.tables import replace_table
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize, new_scratch_path


def format_breach_message(
    previous_count: ColumnOrName, current_count: ColumnOrName
) -> Column:
    """Format a breach message with both counts and, unless the previous count is zero, the percent change."""
    percent_change = F.round(relative_change(previous_count, current_count) * 100, 2)
    counts_text = format_string(
        "%d roster records against %d before", current_count, previous_count
    )
    return concat_ws(
        ", ", counts_text, concat(lit("a change of "), percent_change, lit("%"))
    )


def check_row_count_drift(
    roster: DataFrame,
    history: DataFrame,
    run_date: date,
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Compare the raw row counts of each unit's open weeks against the unit's baseline."""
    status = (
        when(isnull("baseline"), "no_baseline")
        .when(has_drifted("baseline", "current_count", tolerance), "breach")
        .otherwise("pass")
    )
    return (
        count_open_week_rows(roster, run_date, lit(True))
        .join(get_latest_baselines(history), "unit_id", "full")
        .withColumn("counts", coalesce("counts", lit([0] * OPEN_WEEKS)))
        .select("*", explode_open_week_counts(run_date, "current_count"))
        .select(
            "unit_id",
            "week_start",
            "current_count",
            col("baseline").alias("previous_count"),
            relative_change("baseline", "current_count").alias("change_ratio"),
            status.alias("status"),
            exists(
                "counts", lambda count: has_drifted("baseline", count, tolerance)
            ).alias("unit_blocked"),
        )
    )


def volume_drift_guard(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    tolerance: float = DRIFT_TOLERANCE,
    output_dir: str | None = None,
    fail_on_stop: bool = False,
) -> DataFrame:
    """Flag the units that a run must block because an open week's roster row count has drifted.

    Each breach is also written to the ``drift_breaches`` table with a descriptive message. If
    ``fail_on_stop`` is set, any breach then fails the job.
    """
    output_dir = output_dir or new_scratch_path(spark, "volume_drift_guard")
    roster, history = read_tables(spark, data_dir, "leader_roster", "load_history")
    drift_results = materialize(
        check_row_count_drift(roster, history, run_date, tolerance)
    )
    breaches = drift_results.filter(col("status") == "breach").drop(
        "status", "unit_blocked"
    )
    message = format_breach_message("previous_count", "current_count")
    saved_breaches = replace_table(
        breaches.withColumn("message", message), f"{output_dir}/drift_breaches"
    )
    if fail_on_stop and not saved_breaches.isEmpty():
        raise RunAbortedError(
            f"rosters that have drifted: {saved_breaches.count()}; see {output_dir}/drift_breaches"
        )
    return drift_results
