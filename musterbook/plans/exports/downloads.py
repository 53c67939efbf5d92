"""Ingestion of downloaded CSV exports and change detection between successive downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    posexplode,
    sha2,
    when,
)

from musterbook import layouts
from musterbook.functions import csv_text
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import with_lag
from musterbook.plans.observations.responses import FEEDS
from musterbook.sinks.tables import replace_table
from musterbook.sources import exports
from musterbook.sources.landing import LandingZone, open_landing_zone
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize, new_scratch_path

EXPORT_KEY = ["unit_id", "week_start", "feed"]


def export_manifest_resolve(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract each request's file path from its JSON envelope and check that it exists in the landing zone."""
    resolved_requests = exports.resolve_envelopes(
        read_table(spark, data_dir, "export_requests")
    )
    manifest = open_landing_zone(spark, data_dir, landing_dir).with_sizes(
        resolved_requests
    )
    status = exports.missing_file_status().otherwise("found")
    return manifest.select(
        "request_id", *EXPORT_KEY, "file_path", status.alias("status"), "size_bytes"
    )


def scan_rosters(
    requests: DataFrame, landing: LandingZone, output_dir: str
) -> DataFrame:
    """Read all roster downloads, writing requests without a readable file to ``failed_requests``."""
    resolved_requests = exports.resolve_envelopes(
        requests.filter(col("feed") == layouts.ROSTER_FEED)
    )
    records = _quarantine_failed_requests(
        exports.read_downloads(resolved_requests, landing, rosters=True), output_dir
    )
    return records.select(
        "request_id", "record_no", "unit_id", "week_start", *exports.ROSTER_HEADERS
    )


def scan_observations(
    requests: DataFrame, landing: LandingZone, output_dir: str
) -> DataFrame:
    """Read all observation downloads, writing requests without a readable file to ``failed_requests``."""
    downloads = exports.read_downloads(
        resolve_feed_requests(requests), landing, responses=layouts.RESPONSE_SCHEMA
    )
    return _quarantine_failed_requests(downloads, output_dir).select(
        "request_id", "record_no", *EXPORT_KEY, *layouts.RESPONSE_SCHEMA
    )


def resolve_feed_requests(requests: DataFrame) -> DataFrame:
    """Filter requests to the two observation feeds and resolve their envelopes."""
    return exports.resolve_envelopes(requests.filter(col("feed").isin(FEEDS)))


def roster_export_scan(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read every roster file referenced by an envelope, regardless of column order."""
    requests = read_table(spark, data_dir, "export_requests")
    landing = open_landing_zone(spark, data_dir, landing_dir)
    return scan_rosters(
        requests, landing, output_dir or new_scratch_path(spark, "roster_export_scan")
    )


def observation_export_scan(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse every observation feed file referenced by an envelope into typed records."""
    requests = read_table(spark, data_dir, "export_requests")
    landing = open_landing_zone(spark, data_dir, landing_dir)
    return scan_observations(
        requests,
        landing,
        output_dir or new_scratch_path(spark, "observation_export_scan"),
    )


def export_restatement_delta(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Diff each download against the previous readable one to find added, withdrawn and changed responses."""
    requests = read_table(spark, data_dir, "export_requests")
    landing = open_landing_zone(spark, data_dir, landing_dir)
    downloads = exports.read_downloads(
        resolve_feed_requests(requests), landing, responses=layouts.RESPONSE_SCHEMA
    )
    readable_requests = materialize(downloads.headers.select(*exports.REQUEST_COLUMNS))
    request_id_cols = ["previous_request_id", "request_id"]
    diff_sides = (
        with_lag(
            readable_requests,
            EXPORT_KEY,
            ["run_at", "request_id"],
            "request_id",
            "previous_request_id",
        )
        .filter(isnotnull("previous_request_id"))
        .select(
            *request_id_cols,
            posexplode(array(*request_id_cols)).alias("is_newer", "download"),
        )
    )
    response_key = ["request_id", "response_id", "previous_request_id", *EXPORT_KEY]
    value_cols = [name for name in layouts.RESPONSE_SCHEMA if name != "response_id"]
    # Notes can be long, so hash them to reduce shuffle size.
    records = downloads.records.withColumn(
        "notes", sha2("notes", 256)
    ).withColumnRenamed("request_id", "download")
    change_kind = (
        when(~bool_or("in_older"), "added")
        .when(~bool_or("in_newer"), "withdrawn")
        .when(bool_or(col("in_older") != col("in_newer")), "changed")
    )
    return (
        skew_join(records, diff_sides, ["download"], "inner")
        .filter(isnotnull("response_id"))
        .groupBy(*response_key, *value_cols)
        .agg(
            (F.min("is_newer") == 0).alias("in_older"),
            (F.max("is_newer") == 1).alias("in_newer"),
        )
        .groupBy(*response_key)
        .agg(change_kind.alias("change_kind"))
        .filter(isnotnull("change_kind"))
    )


def export_layout_changes(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List each feed's distinct headers with download counts and first and last run times.

    Some columns are read by position, so a new layout needs review even if its files are readable.
    """
    resolved_requests = exports.resolve_envelopes(
        read_table(spark, data_dir, "export_requests")
    )

    def extract_headers(files: DataFrame) -> DataFrame:
        return files.withColumn("header", csv_text.parse_header("csv_text")).drop(
            "csv_text"
        )

    return (
        open_landing_zone(spark, data_dir, landing_dir)
        .read_csv(resolved_requests, extract_headers)
        .groupBy("feed", "header")
        .agg(
            count("*").alias("downloads"),
            count_distinct("unit_id").alias("units"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    )


def _quarantine_failed_requests(
    downloads: exports.Downloads, output_dir: str
) -> DataFrame:
    """Write requests without a readable file to ``failed_requests`` and return the readable files' records."""
    failed_requests = downloads.requests.filter(col("status") != "readable").select(
        *exports.REQUEST_COLUMNS, "file_path", "status"
    )
    replace_table(failed_requests, f"{output_dir}/failed_requests")
    return downloads.records
