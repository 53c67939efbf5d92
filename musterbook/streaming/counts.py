"""Streaming observation counts per observer and week."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.plans.observations.responses import (
    FEEDS,
    feed_count_exprs,
    filter_dated_feed_rows,
)
from musterbook.sinks.tables import list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.streaming import running
from musterbook.workspace import materialize, new_scratch_path

OBSERVER_WEEK_SCHEMA = {"week_start": "date", "observer_id": "bigint"}
WEEKLY_COUNT_SCHEMA = {
    **OBSERVER_WEEK_SCHEMA,
    "paired": "bigint",
    "pandemic": "bigint",
    "last_landed_at": "timestamp_ntz",
}


def counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of weekly counts as of the last committed batch."""
    return VersionedTable(
        spark,
        f"{output_dir}/weekly_counts",
        layouts.schema(WEEKLY_COUNT_SCHEMA),
        "week_start",
    )


def keep_weekly_counts(observations: DataFrame, output_dir: str) -> DataStreamWriter:
    """Add each batch's counts to the stored totals for the affected weeks. The table is the only state."""
    table = counts_table(observations.sparkSession, output_dir)

    def process_batch(batch: DataFrame, version: str) -> None:
        if table.has(version):
            return
        last_landed_at = F.max("landed_at").alias("last_landed_at")
        batch_counts = materialize(
            batch.groupBy(*OBSERVER_WEEK_SCHEMA).agg(
                *feed_count_exprs(), last_landed_at
            )
        )
        if weeks := list_partition_values(batch_counts, "week_start"):
            agg_exprs = [
                *[F.sum(feed).alias(feed) for feed in FEEDS],
                F.max("last_landed_at").alias("last_landed_at"),
            ]
            table.commit(
                version,
                table.read(weeks)
                .unionByName(batch_counts)
                .groupBy(*OBSERVER_WEEK_SCHEMA)
                .agg(*agg_exprs),
            )

    return running.for_each_batch(
        filter_dated_feed_rows(observations.filter(isnotnull("observer_id"))),
        output_dir,
        process_batch,
    )


def stream_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain paired and pandemic counts per observer and week, including all late-arriving rows."""
    output_dir = output_dir or new_scratch_path(spark, "stream_weekly_counts")
    job = partial(keep_weekly_counts, output_dir=output_dir)
    running.OBSERVATIONS.feed(spark, data_dir, job, landing_dir, output_dir)
    return counts_table(spark, output_dir).read()
