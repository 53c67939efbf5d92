"""Emit one notification per leader and week when their response count reaches the quota."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.weeks import in_weeks, weeks_after
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import GROUP_SIZE, POSITION, add_row_numbers
from musterbook.plans.observations.responses import (
    LEADER_WEEK_KEY,
    filter_attributed_rows,
)
from musterbook.plans.roster.listings import aggregate_leader_weeks
from musterbook.sinks.tables import append_new, list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.tables import read_parquet_or_empty, read_table
from musterbook.streaming import running
from musterbook.workspace import materialize, new_scratch_path

QUOTA_SCHEMA = {"week_start": "date", "employee_id": "bigint", "quota": "int"}
CREDIT_SCHEMA = {**QUOTA_SCHEMA, "response_id": "bigint", "landed_at": "timestamp_ntz"}
NOTIFICATION_SCHEMA = {
    **QUOTA_SCHEMA,
    "reached_at": "timestamp_ntz",
    "in_time": "boolean",
}


def announce_quotas(
    observations: DataFrame, roster: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Count distinct responses toward each week's quota. Batches must arrive in ``landed_at`` order.

    State only holds responses of leaders still below quota, so it is bounded by the quota per leader
    and week. Once a leader has been notified, their later rows for that week are dropped on arrival.
    """
    spark = observations.sparkSession
    notifications_path = f"{output_dir}/notices"
    state_table = VersionedTable(
        spark, f"{output_dir}/progress", layouts.schema(CREDIT_SCHEMA), "week_start"
    )

    def process_batch(batch: DataFrame, version: str) -> None:
        weeks = list_partition_values(batch, "week_start")
        if not weeks or state_table.has(version):
            return
        week_filter = in_weeks(weeks)
        notified = read_parquet_or_empty(
            spark, notifications_path, layouts.schema(NOTIFICATION_SCHEMA)
        ).filter(week_filter)
        quotas = (
            aggregate_leader_weeks(roster.filter(week_filter))
            .filter(col("quota") >= 1)
            .select(*QUOTA_SCHEMA)
        )
        responses = (
            state_table.read(weeks)
            .drop("quota")
            .unionByName(batch)
            .groupBy(*LEADER_WEEK_KEY, "response_id")
            .agg(F.min("landed_at").alias("landed_at"))
        )
        unmet_quotas = quotas.join(notified, LEADER_WEEK_KEY, "anti").hint("merge")
        credited_responses = materialize(
            skew_join(responses, unmet_quotas, LEADER_WEEK_KEY, "inner")
        )
        ranked = add_row_numbers(
            credited_responses, LEADER_WEEK_KEY, ["landed_at", "response_id"]
        )
        notifications = ranked.filter(col(POSITION) == col("quota")).withColumns(
            {
                "reached_at": col("landed_at"),
                "in_time": weeks_after("week_start", "landed_at") < 1,
            }
        )
        append_new(
            notifications.select(*NOTIFICATION_SCHEMA),
            notifications_path,
            LEADER_WEEK_KEY,
            ["week_start"],
            week_filter,
        )
        state_table.commit(
            version, ranked.filter(col(GROUP_SIZE) < col("quota")), weeks
        )

    attributed = filter_attributed_rows(observations).select(
        *LEADER_WEEK_KEY, "response_id", "landed_at"
    )
    return running.for_each_batch(attributed, output_dir, process_batch)


def stream_quota_reached(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit a notification with the time each leader's landed responses reached the weekly quota."""
    output_dir = output_dir or new_scratch_path(spark, "stream_quota_reached")
    job = partial(
        announce_quotas,
        roster=read_table(spark, data_dir, "leader_roster"),
        output_dir=output_dir,
    )
    running.OBSERVATIONS.feed(spark, data_dir, job, landing_dir, output_dir)
    return read_parquet_or_empty(
        spark, f"{output_dir}/notices", layouts.schema(NOTIFICATION_SCHEMA)
    )
