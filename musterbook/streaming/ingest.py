"""Stage exports as they land, keeping the latest readable download per unit, week and feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from musterbook import layouts
from musterbook.functions.weeks import in_weeks
from musterbook.operators.joins import skew_join
from musterbook.plans.exports.downloads import EXPORT_KEY
from musterbook.plans.loads.outcomes import RUN_FEEDS
from musterbook.plans.observations.responses import FEEDS
from musterbook.session import run_concurrently
from musterbook.sinks.tables import append_new, list_partition_values
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources import exports
from musterbook.sources.landing import LandingZone, FolderLandingZone, TableLandingZone
from musterbook.sources.tables import read_parquet_or_empty, read_table
from musterbook.streaming import running
from musterbook.workspace import materialize, new_scratch_path, stage

REQUEST_SCHEMA = {
    name: layouts.TABLE_SCHEMAS["export_requests"][name]
    for name in exports.REQUEST_COLUMNS
}
DOWNLOAD_SCHEMA = {
    **REQUEST_SCHEMA,
    "file_path": "string",
    "status": "string",
    "record_count": "bigint",
}
STAGING_SCHEMAS = {
    "staged_rosters": {
        **REQUEST_SCHEMA,
        "record_no": "bigint",
        **dict.fromkeys(exports.ROSTER_HEADERS, "string"),
    },
    "staged_responses": {
        **REQUEST_SCHEMA,
        "record_no": "bigint",
        **layouts.RESPONSE_SCHEMA,
    },
}
STAGED_FEEDS = {"staged_rosters": [layouts.ROSTER_FEED], "staged_responses": FEEDS}


def read_download_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log of requests whose file has landed, each with status ``readable`` or ``unreadable``."""
    return read_parquet_or_empty(
        spark, f"{output_dir}/downloads", layouts.schema(DOWNLOAD_SCHEMA)
    )


def get_unreadable_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the landed files that do not contain the requested export, such as error pages."""
    return (
        read_download_log(spark, output_dir)
        .filter(col("status") == "unreadable")
        .select("file_path", *REQUEST_SCHEMA)
    )


def staged_table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    """Return a staging table of current snapshot records: ``staged_rosters`` or ``staged_responses``."""
    return VersionedTable(
        spark,
        f"{output_dir}/{name}",
        layouts.schema(STAGING_SCHEMAS[name]),
        "week_start",
        "unit_id",
    )


def get_current_snapshots(downloads: DataFrame) -> DataFrame:
    """Return the latest readable download and the count of readable ``downloads`` per unit, week and feed."""
    sort_key = struct("run_at", "request_id")
    latest_exprs = [
        max_by(name, sort_key).alias(name)
        for name in ("request_id", "run_at", "file_path", "record_count")
    ]
    return (
        downloads.filter(col("status") == "readable")
        .groupBy(*EXPORT_KEY)
        .agg(count("*").alias("downloads"), *latest_exprs)
    )


def ingest_downloads(
    resolved: DataFrame, landing_zone: LandingZone, output_dir: str
) -> None:
    """Read the files of ``resolved`` requests not yet logged, and upsert the latest snapshots into staging.

    The log is written last, so an interrupted run only causes the same records to be staged again.
    """
    spark = resolved.sparkSession
    download_log = read_download_log(spark, output_dir)
    pending = materialize(
        resolved.filter(col("feed").isin(RUN_FEEDS)).join(
            download_log, "request_id", "anti"
        )
    )
    downloads = exports.read_downloads(
        pending, landing_zone, rosters=True, responses=layouts.RESPONSE_SCHEMA
    )
    new_downloads = materialize(
        downloads.requests.filter(isnotnull("size_bytes")).select(*DOWNLOAD_SCHEMA)
    )
    weeks = list_partition_values(new_downloads, "week_start")
    if not weeks:
        return
    current_snapshots = get_current_snapshots(
        download_log.filter(in_weeks(weeks)).unionByName(new_downloads)
    )
    new_snapshots = materialize(
        new_downloads.join(current_snapshots, "request_id", "semi")
    )

    def upsert_staging_table(name: str) -> None:
        table = staged_table(spark, output_dir, name)
        keys = new_snapshots.filter(col("feed").isin(STAGED_FEEDS[name]))
        records = skew_join(
            downloads.records, keys.select("request_id"), ["request_id"], "semi"
        )
        table.upsert(
            table.next_version(), records.select(*table.schema.names), EXPORT_KEY, keys
        )

    run_concurrently(spark, upsert_staging_table, STAGING_SCHEMAS)
    append_new(
        new_downloads,
        f"{output_dir}/downloads",
        ["request_id"],
        ["week_start"],
        in_weeks(weeks),
    )


def ingest_exports(
    files: DataFrame,
    resolved: DataFrame,
    output_dir: str,
    folder: FolderLandingZone | None = None,
) -> DataStreamWriter:
    """Ingest the requested ``files`` in each batch, reading from ``folder`` if given, otherwise from ``csv_text``."""

    def process_batch(batch: DataFrame, _version: str) -> None:
        matched_requests = skew_join(
            resolved, batch.select("file_path"), ["file_path"], "semi"
        )
        ingest_downloads(
            matched_requests, folder or TableLandingZone(batch), output_dir
        )

    return running.for_each_batch(files, output_dir, process_batch)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Watch the landing folder and maintain one staged snapshot per unit, week and feed."""
    output_dir = output_dir or new_scratch_path(spark, "stream_export_ingest")
    resolved = stage(
        exports.resolve_envelopes(read_table(spark, data_dir, "export_requests"))
    )
    job = partial(ingest_exports, resolved=resolved, output_dir=output_dir)
    if landing_dir:
        folder = FolderLandingZone(spark, landing_dir)
        running.catch_up(job(folder.arrivals(), folder=folder))
        # Pick up what the stream misses: empty files, hidden files and files that landed before their request.
        ingest_downloads(resolved, folder, output_dir)
    else:
        running.LANDED_FILES.replay(spark, data_dir, job, output_dir)
    return get_current_snapshots(read_download_log(spark, output_dir))
