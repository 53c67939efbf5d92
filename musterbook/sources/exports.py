"""Parse the export service's responses and read the CSV files that they reference.

Each file is read once. That pass yields both its records and the metadata that determines its request's
status. The result is staged in a columnar format, so downstream steps read only the columns they need.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    size,
    transform,
    when,
)

from musterbook import layouts
from musterbook.functions import csv_text
from musterbook.functions.clock import parse_timestamp
from musterbook.functions.json_text import is_json_object, get_string_field
from musterbook.functions.numbers import to_double, to_integer
from musterbook.sources.landing import LandingZone
from musterbook.workspace import stage

# Roster columns mapped to their CSV headers. The seventh has no fixed header, so it is located by
# position, excluding the quota column.
ROSTER_HEADERS = {
    "full_name": "Name",
    "sap_id": "Sap ID",
    "email": "Email",
    "job_title": "Title",
    "direct_supervisor": "Direct Supervisor",
    "director": "Director",
    "seventh": None,
    "actual_weeks_compliant": "Actual Weeks Compliant",
    "expected_weeks_compliant": "Expected Weeks Compliant",
    "leader_compliance": "Leader Compliance",
}
QUOTA_HEADER = "Expected Observations Per Week"
# Header of the third column in both observation feeds.
OBSERVER_HEADER = "Observer Employee ID"

REQUEST_COLUMNS = ["request_id", "unit_id", "run_at", "week_start", "feed"]


@dataclass(frozen=True)
class Downloads:
    """The parsed downloads for a set of export requests.

    ``requests`` has each request's ``status``, ``size_bytes`` and ``record_count``. The status is
    ``bad_json``, ``no_url``, ``no_file``, ``unreadable`` (the file's header does not match the
    request's feed) or ``readable``. ``records`` has the records of the readable files, each with its
    request columns and a 1-based ``record_no``, and ``headers`` has their header rows.
    """

    requests: DataFrame
    records: DataFrame
    headers: DataFrame


def resolve_envelopes(requests: DataFrame) -> DataFrame:
    """Extract ``file_path`` from each request's JSON envelope and flag whether the envelope is ``well_formed``."""
    parsed_df = requests.withColumn("well_formed", is_json_object("envelope"))
    file_path = when(col("well_formed"), get_string_field("envelope", "url"))
    return parsed_df.select(
        *REQUEST_COLUMNS, "well_formed", file_path.alias("file_path")
    )


def read_downloads(
    resolved: DataFrame,
    landing_zone: LandingZone,
    rosters: bool = False,
    responses: Iterable[str] = (),
    answers: bool = False,
) -> Downloads:
    """Read the files referenced by the ``resolved`` requests.

    ``rosters`` adds the roster columns to the records as strings, ``responses`` lists the typed feed
    columns to add, and ``answers`` adds an array of the fields after those that both feeds share.
    """
    responses = list(responses)

    def parse_files(files_df: DataFrame) -> DataFrame:
        records_df = _parse_records(files_df, rosters, bool(responses))
        positions = (
            {name: get("places", index) for index, name in enumerate(ROSTER_HEADERS)}
            if rosters
            else {}
        )
        positions |= {
            name: when(col("is_feed"), list(layouts.RESPONSE_SCHEMA).index(name))
            for name in responses
        }
        typed_cols = {
            name: _cast_text(col(name), layouts.RESPONSE_SCHEMA.get(name, "string"))
            for name in positions
        }
        if answers:
            extra_fields = F.slice(
                "written", len(layouts.RESPONSE_SCHEMA) + 1, size("written")
            )
            typed_cols["answers"] = transform(extra_fields, csv_text.unquoted)
        raw_df = records_df.withColumns(
            {
                name: csv_text.unquoted(get("written", pos))
                for name, pos in positions.items()
            }
        )
        return raw_df.withColumns(typed_cols).drop("written", "places")

    is_readable = (_is_roster_request() & col("is_roster")) | (
        _is_observation_request() & col("is_feed")
    )
    staged_df = stage(
        landing_zone.read_csv(
            resolved.select(*REQUEST_COLUMNS, "file_path"), parse_files
        ).withColumn("readable", is_readable)
    )
    metadata_cols = ["readable", "size_bytes", "record_count"]
    requests = resolved.join(
        staged_df.filter(col("record_no") == 0).select("request_id", *metadata_cols),
        "request_id",
        "left",
    )
    status = (
        missing_file_status()
        .when(col("readable"), "readable")
        .otherwise("unreadable")
        .alias("status")
    )
    record_count = when(col("readable"), col("record_count")).alias("record_count")
    readable_df = staged_df.filter("readable").drop(
        *metadata_cols, "is_roster", "is_feed"
    )
    return Downloads(
        requests.select(*resolved.columns, status, "size_bytes", record_count),
        readable_df.filter(col("record_no") > 0),
        readable_df.filter(col("record_no") == 0),
    )


def missing_file_status() -> Column:
    """Return the status of a resolved request that has no file, as a ``when`` chain for the caller to extend."""
    return (
        when(~col("well_formed"), "bad_json")
        .when(isnull("file_path"), "no_url")
        .when(isnull("size_bytes"), "no_file")
    )


def _parse_records(files_df: DataFrame, rosters: bool, feeds: bool) -> DataFrame:
    """Split records of the requested file types into raw fields (``written``). Every file yields a record 0."""
    header = col("header")
    seventh_pos = when(array_position(header, QUOTA_HEADER) <= 7, 8).otherwise(7)
    header_names = lit(list(ROSTER_HEADERS.values()))
    positions = transform(
        header_names,
        lambda name: (coalesce(array_position(header, name), seventh_pos) - 1).cast(
            "int"
        ),
    )
    should_parse = (lit(rosters) & _is_roster_header(header)) | (
        lit(feeds) & _is_observation_header(header)
    )
    file_cols = {
        "size_bytes": octet_length("csv_text").cast("bigint"),
        "is_roster": _is_roster_header(header),
        "is_feed": _is_observation_header(header),
        "places": when(_is_roster_header(header), positions),
        "records": when(should_parse, csv_text.records("csv_text")).otherwise(
            array(lit(""))
        ),
    }
    record_cols = {
        "record_no": col("record_no").cast("bigint"),
        "record_count": (size("records") - 1).cast("bigint"),
        "written": csv_text.split_raw_fields("record"),
    }
    return (
        files_df.withColumn("header", csv_text.parse_header("csv_text"))
        .withColumns(file_cols)
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .withColumns(record_cols)
        .drop("csv_text", "header", "records", "record")
    )


def _cast_text(text: Column, data_type: str) -> Column:
    match data_type:
        case "int" | "bigint":
            return to_integer(text, data_type)
        case "double":
            return to_double(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
        case _:
            return csv_text.null_if_missing(text)


def _is_roster_request() -> Column:
    return col("feed") == layouts.ROSTER_FEED


def _is_observation_request() -> Column:
    return col("feed").isin(*layouts.OBSERVATION_FEEDS.values())


def _is_roster_header(header: Column) -> Column:
    required_headers = [QUOTA_HEADER, *filter(None, ROSTER_HEADERS.values())]
    return size(array_except(lit(required_headers), header)) == 0


def _is_observation_header(header: Column) -> Column:
    return get(header, 2) == OBSERVER_HEADER
