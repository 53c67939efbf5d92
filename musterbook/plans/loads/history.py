"""Load history: one roster row count per unit, load and open week."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_date,
)

from musterbook import layouts
from musterbook.functions import weeks
from musterbook.functions.clock import instant
from musterbook.sinks.tables import append_new
from musterbook.sources.tables import read_table, read_tables
from musterbook.workspace import new_scratch_path

HISTORY_KEY = ["unit_id", "loaded_at", "week_start"]


def history_sort_key() -> Column:
    """Return a key that sorts a unit's counts in recording order: by load time, then newest week first."""
    return struct("loaded_at", -unix_date("week_start"))


def get_latest_baselines(history: DataFrame) -> DataFrame:
    """Return each unit's most recently recorded count as its ``baseline``."""
    return history.groupBy("unit_id").agg(
        max_by("record_count", history_sort_key()).alias("baseline")
    )


def count_open_week_rows(
    roster: DataFrame, run_date: date, condition: Column
) -> DataFrame:
    """Count each unit's rows matching ``condition`` per open week, as a ``counts`` array with the newest week first."""
    counts = [
        count_if(condition & (col("week_start") == week))
        for week in weeks.open_weeks(run_date)
    ]
    return roster.groupBy("unit_id").agg(array(*counts).alias("counts"))


def explode_open_week_counts(run_date: date, count_col: str) -> Column:
    """Explode the ``counts`` from :func:`count_open_week_rows` into ``week_start`` and ``count_col`` columns."""
    return explode(map_from_arrays(lit(weeks.open_weeks(run_date)), "counts")).alias(
        "week_start", count_col
    )


def append_history(counts: DataFrame, path: str, since: Column) -> DataFrame:
    """Idempotently append the ``record_count`` values of loads at or after ``since``; return the full history."""
    entries = counts.withColumn("period_label", weeks.period_label("week_start"))
    is_recent = col("loaded_at") >= since
    return append_new(
        entries.select(*layouts.TABLE_SCHEMAS["load_history"]),
        path,
        HISTORY_KEY,
        among=is_recent,
    )


def load_history_append(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a load's cleaned roster counts to the stored history and return the full history.

    The history is seeded from ``load_history``. Retries are idempotent.
    """
    output_dir = output_dir or new_scratch_path(spark, "load_history_append")
    roster, seed_history = read_tables(spark, data_dir, "leader_roster", "load_history")
    counts = count_open_week_rows(roster, loaded_at, isnotnull("employee_id")).select(
        "unit_id",
        instant(loaded_at).alias("loaded_at"),
        explode_open_week_counts(loaded_at, "record_count"),
    )
    append_new(seed_history, f"{output_dir}/load_history", HISTORY_KEY)
    return append_history(counts, f"{output_dir}/load_history", instant(loaded_at))


def period_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per unit and week, comparing roster row counts with the latest recorded load.

    Weeks in which a unit has no export are filled with zeros.
    """
    roster, history = read_tables(spark, data_dir, "leader_roster", "load_history")
    key_cols = ["unit_id", "week_start"]
    roster_counts = roster.groupBy(*key_cols).agg(
        count("*").alias("raw_rows"),
        count("employee_id").alias("rows_with_id"),
        count_distinct("employee_id").alias("leaders"),
    )
    load_stats = history.groupBy(*key_cols).agg(
        count("*").alias("loads"),
        F.max("loaded_at").alias("last_loaded_at"),
        max_by("record_count", "loaded_at").alias("last_count"),
    )
    unit_weeks = roster.select(*key_cols).unionByName(history.select(*key_cols))
    # The distinct weeks fit in one small array, which is exploded for each unit.
    all_weeks = unit_weeks.agg(collect_set("week_start")).scalar()
    return (
        unit_weeks.select("unit_id")
        .distinct()
        .withColumn("calendar", all_weeks)
        .select("unit_id", explode("calendar").alias("week_start"))
        .join(roster_counts, key_cols, "left")
        .join(load_stats, key_cols, "left")
        .fillna(0, ["raw_rows", "rows_with_id", "leaders", "loads"])
        .withColumn("count_gap", col("rows_with_id") - col("last_count"))
    )


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open weeks, with their labels and request dates, for every day on which a load ran."""
    return (
        read_table(spark, data_dir, "load_history")
        .select(col("loaded_at").cast("date").alias("run_date"))
        .distinct()
        .select(
            "run_date",
            posexplode(weeks.open_weeks_of("run_date")).alias(
                "week_offset", "week_start"
            ),
        )
        .select(
            "run_date",
            "week_offset",
            get(lit(list(weeks.OPEN_WEEK_NAMES)), "week_offset").alias("week_name"),
            "week_start",
            weeks.week_end("week_start").alias("week_end"),
            weeks.period_label("week_start").alias("period_label"),
            col("week_start").cast("string").alias("start_text"),
            weeks.week_end("week_start").cast("string").alias("end_text"),
        )
    )


def load_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each unit's daily loads, and the weeks that closed during a gap and need a backfill."""
    next_load_date = lead("last_load_date").over(
        Window.partitionBy("unit_id").orderBy("last_load_date")
    )
    oldest_missed = array_min(weeks.open_weeks_of(date_add("last_load_date", 1)))
    oldest_covered = array_min(weeks.open_weeks_of("next_load_date"))
    stale_weeks = array_remove(
        sequence(oldest_missed, oldest_covered, expr("INTERVAL 7 DAYS")), oldest_covered
    )
    return (
        read_table(spark, data_dir, "load_history")
        .select("unit_id", col("loaded_at").cast("date").alias("last_load_date"))
        .distinct()
        .withColumn("next_load_date", next_load_date)
        .withColumn("days_missed", datediff("next_load_date", "last_load_date") - 1)
        .filter(col("days_missed") > 0)
        .withColumn("stale_weeks", stale_weeks)
    )
