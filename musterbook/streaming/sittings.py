"""Sessionize each observer's responses, allowing at most ten minutes between consecutive responses."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    exists,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.clock import to_epoch_seconds, instant
from musterbook.functions.weeks import in_weeks, week_of
from musterbook.operators.joins import skew_join
from musterbook.operators.runs import assign_interval_runs
from musterbook.sinks.tables import append_new, list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.streaming import running
from musterbook.workspace import new_scratch_path

SESSION_GAP = timedelta(minutes=10)
MIN_BURST_RESPONSES = 3

EVENT_COLUMNS = ["observer_id", "observed_at", "response_id"]
SESSION_SCHEMA = {
    "observer_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "responses": "bigint",
    "week_start": "date",
}


def sessionize(events: DataFrame) -> DataFrame:
    """Return one row per session, with its count of distinct ``responses`` and the week it started.

    Events in the same ten-minute bucket always share a session, so only buckets are sorted and
    merged. This limits skew: even a shared login has at most 144 buckets per day.
    """
    bucket_key = ["observer_id", "slot"]
    bucketed = events.withColumn(
        "slot", floor(to_epoch_seconds("observed_at") / SESSION_GAP.total_seconds())
    )
    buckets = bucketed.groupBy(*bucket_key).agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last")
    )
    return (
        skew_join(
            bucketed,
            assign_interval_runs(
                buckets, ["observer_id"], "first", "last", lit(SESSION_GAP)
            ),
            bucket_key,
        )
        .groupBy(
            "observer_id",
            col("run_start").alias("started_at"),
            col("run_end").alias("ended_at"),
        )
        .agg(count_distinct("response_id").alias("responses"))
        .withColumn("week_start", week_of("started_at"))
    )


def sessions_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of all sessions, including short ones, which a late event could turn into a burst."""
    return VersionedTable(
        spark, f"{output_dir}/sittings", layouts.schema(SESSION_SCHEMA), "week_start"
    )


def keep_sittings(observations: DataFrame, output_dir: str) -> DataStreamWriter:
    """Store each batch's events and recompute the sessions within ``SESSION_GAP`` of the batch's weeks."""
    table = sessions_table(observations.sparkSession, output_dir)

    def process_batch(batch: DataFrame, version: str) -> None:
        batch_weeks = list_partition_values(batch, "week_start")
        if not batch_weeks or table.has(version):
            return
        events = append_new(
            batch.distinct(),
            f"{output_dir}/moments",
            EVENT_COLUMNS,
            ["week_start"],
            in_weeks(batch_weeks),
        )
        is_affected = _is_session_near_weeks(batch_weeks)
        # Read every week the affected sessions span. Any session this truncates is unaffected and filtered out.
        spanned_weeks = sequence(
            "week_start", week_of("ended_at"), expr("INTERVAL 7 DAYS")
        )
        weeks = {
            *batch_weeks,
            *list_partition_values(
                table.read()
                .filter(is_affected)
                .select(explode(spanned_weeks).alias("week")),
                "week",
            ),
        }
        recomputed = sessionize(events.filter(in_weeks(weeks))).filter(is_affected)
        table.commit(
            version,
            table.read(weeks).filter(~is_affected).unionByName(recomputed),
            weeks,
        )

    valid_observations = observations.filter(
        isnotnull("observer_id") & isnotnull("observed_at")
    )
    event_stream = valid_observations.select(
        *EVENT_COLUMNS, week_of("observed_at").alias("week_start")
    )
    return running.for_each_batch(event_stream, output_dir, process_batch)


def stream_observation_bursts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect sessions of three or more responses, which suggest bulk form-filling or a shared login."""
    output_dir = output_dir or new_scratch_path(spark, "stream_observation_bursts")
    job = partial(keep_sittings, output_dir=output_dir)
    running.OBSERVATIONS.feed(spark, data_dir, job, landing_dir, output_dir)
    return (
        sessions_table(spark, output_dir)
        .read()
        .filter(col("responses") >= MIN_BURST_RESPONSES)
        .drop("week_start")
    )


def _is_session_near_weeks(weeks: list[date]) -> Column:
    """Return whether an event in ``weeks`` could extend a session. The first predicate enables file skipping."""
    first_week = week_of(col("started_at") - SESSION_GAP)
    last_week = week_of(col("ended_at") + SESSION_GAP)
    week_starts = array(*[instant(week).cast("date") for week in weeks])
    is_recent = col("ended_at") >= instant(min(weeks)) - SESSION_GAP
    return is_recent & (
        in_weeks(weeks)
        | exists(
            week_starts, lambda week_start: week_start.between(first_week, last_week)
        )
    )
