"""Tables derived from the landed responses: open-week extracts and current versions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    least,
    lit,
    make_ym_interval,
    max_by,
    struct,
)

from musterbook import layouts
from musterbook.functions.clock import instant
from musterbook.functions.weeks import month_of, open_weeks
from musterbook.operators.columns import nans_as_nulls
from musterbook.plans.observations.responses import filter_feed_rows, observed_between
from musterbook.sinks.tables import list_partition_values, replace_table
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize, new_scratch_path

CURRENT_RESPONSE_SCHEMA = {
    **layouts.TABLE_SCHEMAS["observations"],
    "first_landed_at": "timestamp_ntz",
    "first_month": "date",
}

# Maximum number of edited response ids to broadcast in a merge. Above this, a sort-merge join is used.
BROADCAST_IDS = 500_000

# Maximum rows per response that a merge sends to one task. Above this, rows are pre-aggregated before the shuffle.
CROWDED_ROWS = 100_000


def feed_week_extract(
    spark: SparkSession, data_dir: str, run_date: date, output_dir: str | None = None
) -> DataFrame:
    """Stage both feeds' rows for the open weeks, partitioned by feed and week.

    Duplicates and edits are kept, as in a download. A rerun overwrites the staged data.
    """
    output_dir = output_dir or new_scratch_path(spark, "feed_week_extract")
    weeks = open_weeks(run_date)
    observations = read_table(spark, data_dir, "observations").filter(
        observed_between(min(weeks), max(weeks))
    )
    extract = nans_as_nulls(
        filter_feed_rows(observations).select(
            "feed", "week_start", *layouts.RESPONSE_SCHEMA
        )
    )
    return replace_table(extract, f"{output_dir}/staged_feeds", ["feed", "week_start"])


def current_responses_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of latest response versions, partitioned by the month each response first landed.

    Edits arrive soon after the original response, so a merge rewrites only recent partitions.
    """
    return VersionedTable(
        spark, path, layouts.schema(CURRENT_RESPONSE_SCHEMA), "first_month"
    )


def merge_responses(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert landed rows into ``table``. The merge is idempotent and independent of batch order.

    A scan of ids and timestamps finds the responses that the batch changes; a replay changes none.
    Ids increase over time, so filtering on the batch's id range skips the files of older months.
    The batch's rows are shuffled once, together with the stored versions that they update. Other
    rows in the affected partitions are copied unchanged.
    """
    version = table.next_version()
    batch_stats = batch.groupBy("response_id").agg(
        F.min("landed_at").alias("earliest"),
        F.max("landed_at").alias("latest"),
        count("*").alias("rows"),
    )
    is_known = (col("latest") <= col("landed_at")) & (
        col("earliest") >= col("first_landed_at")
    )
    min_id, max_id = batch.agg(F.min("response_id"), F.max("response_id")).first()
    existing_in_range = table.read().filter(
        col("response_id").between(lit(min_id), lit(max_id))
    )
    new_month = least("first_month", month_of("earliest")).alias("new_month")
    comparison = materialize(
        batch_stats.join(existing_in_range.hint("merge"), "response_id", "left").select(
            "response_id",
            "rows",
            "first_month",
            new_month,
            coalesce(is_known, lit(False)).alias("is_known"),
        )
    )
    changes = comparison.filter(~col("is_known"))
    old_months, new_months, edit_count = changes.agg(
        collect_set("first_month"), collect_set("new_month"), count("first_month")
    ).first()
    affected_months = {*old_months, *new_months}
    if not affected_months:
        return
    existing = table.read(affected_months)
    edited_ids = changes.filter(isnotnull("first_month")).select("response_id")
    edited_ids = edited_ids.hint(
        "broadcast" if edit_count <= BROADCAST_IDS else "merge"
    )
    versions = batch.withColumn("first_landed_at", col("landed_at")).unionByName(
        existing.join(edited_ids, "response_id", "semi").drop("first_month")
    )
    if comparison.filter(col("rows") > CROWDED_ROWS).count() == 0:
        # Map-side aggregation would sort each entire input split, which spills, and barely reduce the row count.
        versions = versions.repartition("response_id")
    # Aggregation leaves the rows partitioned and sorted by id, so this join shuffles only the changed ids.
    upserts = _deduplicate_versions(versions).join(
        changes.select("response_id").hint("merge"), "response_id"
    )
    merged = existing.join(edited_ids, "response_id", "anti").unionByName(upserts)
    table.commit(version, merged, affected_months, regroup=False)


def split_into_monthly_batches(observations: DataFrame) -> list[DataFrame]:
    """Split rows into batches by the calendar month in which they landed, oldest first."""
    landed_at = col("landed_at")
    one_month = make_ym_interval(months=lit(1))
    month_starts = map(
        instant,
        list_partition_values(
            observations.select(month_of(landed_at).alias("month")), "month"
        ),
    )
    return [
        observations.filter((landed_at >= start) & (landed_at < start + one_month))
        for start in month_starts
    ]


def merge_batches(
    spark: SparkSession, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Merge ``batches`` sequentially into the current responses table and return it with a ``was_edited`` flag."""
    table = current_responses_table(spark, f"{output_dir}/current_responses")
    for batch in batches:
        merge_responses(table, batch)
    return (
        table.read()
        .drop("first_month")
        .withColumn("was_edited", col("first_landed_at") != col("landed_at"))
    )


def observation_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the current responses table by upserting the landed rows one month at a time."""
    batches = split_into_monthly_batches(read_table(spark, data_dir, "observations"))
    return merge_batches(
        spark, batches, output_dir or new_scratch_path(spark, "observation_upsert")
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    row = struct(
        *[
            name
            for name in layouts.TABLE_SCHEMAS["observations"]
            if name != "response_id"
        ]
    )
    return (
        versions.groupBy("response_id")
        .agg(
            max_by(row, "landed_at").alias("row"),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .select(
            "response_id",
            "row.*",
            "first_landed_at",
            month_of("first_landed_at").alias("first_month"),
        )
    )
