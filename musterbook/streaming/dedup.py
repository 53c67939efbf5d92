"""Deduplicate the observation stream so that each response version is emitted exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.weeks import in_weeks, is_closed, week_of
from musterbook.sinks.tables import append_new, list_partition_values
from musterbook.sources.tables import read_parquet_or_empty
from musterbook.streaming import running
from musterbook.workspace import new_scratch_path

VERSION_KEY_SCHEMA = {"response_id": "bigint", "landed_at": "timestamp_ntz"}
VERSION_SCHEMA = {
    **VERSION_KEY_SCHEMA,
    "questionnaire_id": "int",
    "observer_id": "bigint",
    "observed_at": "timestamp_ntz",
    "week_start": "date",
    "status": "string",
}


def pass_versions_once(observations: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append the response versions that are not already in the output.

    A redelivered row has the same ``landed_at`` as the original, so however late it arrives, only
    that week's partition has to be checked for duplicates.
    """
    status = (
        when(isnull("observed_at"), "undated")
        .when(is_closed("week_start", "landed_at"), "closed")
        .otherwise("open")
    )
    versions = observations.withColumn("week_start", week_of("observed_at")).withColumn(
        "status", status
    )

    def process_batch(batch: DataFrame, _version: str) -> None:
        df = batch.withColumn("landed_week", week_of("landed_at"))
        week_filter = in_weeks(list_partition_values(df, "landed_week"), "landed_week")
        append_new(
            df.distinct(),
            f"{output_dir}/versions",
            list(VERSION_KEY_SCHEMA),
            ["landed_week"],
            week_filter,
        )

    return running.for_each_batch(
        versions.select(*VERSION_SCHEMA), output_dir, process_batch
    )


def stream_landing_dedup(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the observation stream and flag rows that landed after their week closed."""
    output_dir = output_dir or new_scratch_path(spark, "stream_landing_dedup")
    job = partial(pass_versions_once, output_dir=output_dir)
    running.OBSERVATIONS.feed(spark, data_dir, job, landing_dir, output_dir)
    return read_parquet_or_empty(
        spark, f"{output_dir}/versions", layouts.schema(VERSION_SCHEMA)
    )
