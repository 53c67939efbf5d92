"""Test reading CSV files and workbooks from the landing zone."""

import json
from datetime import datetime
from itertools import pairwise

import pytest

from musterbook.plans.exports import checklists, downloads
from musterbook.streaming import ingest
from tests import by_hand
from tests.awkward import FEED_HEADER, ROSTER_HEADER
from tests.support import (
    assert_same_rows,
    bag,
    build_csv,
    unpack_files,
    read_rows,
    build_workbook,
)

APRIL = datetime(2024, 4, 1)
MAY = datetime(2024, 5, 1)


def get_export_key(download: dict) -> tuple:
    return download["unit_id"], download["week_start"], download["feed"]


def group_downloads_by_export(data_dir: str) -> dict[tuple, list[dict]]:
    downloads_by_export = {}
    for download in by_hand.downloads(data_dir):
        downloads_by_export.setdefault(get_export_key(download), []).append(download)
    return downloads_by_export


def expected_rosters(data_dir: str) -> list[tuple]:
    return [
        (download["request_id"], row_number, *get_export_key(download)[:2], *record)
        for download in by_hand.downloads(data_dir)
        for row_number, record in enumerate(download["records"], start=1)
        if download["feed"] == "compliance"
    ]


def write_request_tables(tables, feed: str, csv_by_path: dict[str, str | None]) -> str:
    """Write source tables with one export request per file, assigning request IDs in file order."""
    requests = [
        (i, 1, APRIL, APRIL.date(), feed, json.dumps({"url": path}))
        for i, path in enumerate(csv_by_path)
    ]
    return tables(
        export_requests=requests,
        landed_files=[(path, APRIL, text) for path, text in csv_by_path.items()],
    )


def test_roster_scan_matches_reference_and_reports_failed_requests(
    spark, data_dir, tmp_path
):
    roster_df = downloads.roster_export_scan(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(roster_df, expected_rosters(data_dir))
    requested = {
        row["request_id"]
        for row in read_rows(data_dir, "export_requests")
        if row["feed"] == "compliance"
    }
    succeeded = {download["request_id"] for download in by_hand.downloads(data_dir)}
    assert {
        row.request_id
        for row in spark.read.parquet(f"{tmp_path}/failed_requests").collect()
    } == requested - succeeded


def test_roster_columns_are_resolved_by_header_in_wide_files(spark, tables):
    header = [*(f"Extra {i}" for i in range(40)), *reversed(ROSTER_HEADER)]
    file = (
        "wide.csv",
        APRIL,
        build_csv([header, [f'"{column}",' for column in header], ["NA"] * 45]),
    )
    request = (1, 1, APRIL, APRIL.date(), "compliance", '{"url": "wide.csv"}')
    data_dir = tables(export_requests=[request], landed_files=[file])
    expected = expected_rosters(data_dir)
    assert expected[0][4:6] == ('"Name",', '"Sap ID",')
    assert_same_rows(downloads.roster_export_scan(spark, data_dir), expected)


def test_observation_scan_matches_reference(spark, data_dir):
    expected = [
        (download["request_id"], row_number, *get_export_key(download), *record)
        for download in by_hand.downloads(data_dir)
        for row_number, record in enumerate(download["records"], start=1)
        if download["feed"] != "compliance"
    ]
    assert_same_rows(downloads.observation_export_scan(spark, data_dir), expected)


def test_landing_dir_matches_packed_table_for_empty_hidden_and_long_named_files(
    spark, tables, tmp_path
):
    roster = build_csv([ROSTER_HEADER, ["Al", "1"]])
    present = {
        "empty.csv": "",
        "_r.csv": roster,
        ".day/_1/r": roster,
        f"{'d/' * 12}{'n' * 200}.csv": roster,
    }
    absent = [
        "../outside.csv",
        f"{tmp_path}/outside.csv",
        "./_r.csv",
        "d",
        "_r.csv/x",
        "n" * 300,
        "a\0b",
        "book.xlsx",
    ]
    data_dir = write_request_tables(
        tables, "compliance", present | dict.fromkeys(absent)
    )
    landing_dir = unpack_files(
        [
            *read_rows(data_dir, "landed_files"),
            {"file_path": "book.xlsx", "workbook": b"x"},
        ],
        tmp_path / "in",
    )
    (tmp_path / "outside.csv").write_text(roster)
    expected = [("found", len(text)) for text in present.values()] + [
        ("no_file", None)
    ] * len(absent)
    for source_dir in (None, landing_dir):
        assert_same_rows(
            downloads.export_manifest_resolve(spark, data_dir, source_dir).select(
                "status", "size_bytes"
            ),
            expected,
        )
    assert_same_rows(
        downloads.roster_export_scan(spark, data_dir, landing_dir),
        expected_rosters(data_dir),
    )
    assert (
        ingest.stream_export_ingest(spark, data_dir, landing_dir, f"{tmp_path}/out")
        .first()
        .downloads
        == 3
    )
    assert_same_rows(
        ingest.get_unreadable_files(spark, f"{tmp_path}/out").select("file_path"),
        [("empty.csv",)],
    )


@pytest.mark.parametrize("extra", [0, 40])
def test_nul_bytes_and_malformed_quotes_parse_consistently_across_column_counts(
    spark, tables, extra
):
    text = (
        build_csv([["x"] * extra + ROSTER_HEADER])
        + "," * extra
        + '"b" ,'
        + "," * 9
        + '"x,\0y"'
    )
    roster_df = downloads.roster_export_scan(
        spark, write_request_tables(tables, "compliance", {"r.csv": text})
    )
    assert_same_rows(
        roster_df.select("full_name", "leader_compliance"), [('"b" ', "x,\0y")]
    )


def test_checklist_rates_use_last_record_per_response_in_latest_readable_file(
    spark, tables
):
    def build_feed_csv(questions: list[str], *records: list[str]) -> str:
        return build_csv(
            [
                FEED_HEADER[:19] + questions,
                *[[record[0], *[""] * 18, *record[1:]] for record in records],
            ]
        )

    answers = [
        ["1", "Yes"],
        ["1.0", "No", "x", "Yes", "NA", "surplus"],
        ["2", "Yes", "", "", "no"],
        ["3", "No"],
        ["", "No"],
    ]
    csv_by_path = {
        "old.csv": build_feed_csv(["Old?"], ["1", "No"]),
        "new.csv": build_feed_csv(["A, ok?", "", "A, ok?", "NA"], *answers),
        "bad.csv": "<p>",
    }
    rates_df = checklists.checklist_answer_rates(
        spark, write_request_tables(tables, "paired", csv_by_path)
    ).drop(*downloads.EXPORT_KEY)
    assert_same_rows(
        rates_df, [("A, ok?", 3, 1, 2, 0, 0, 2 / 3), ("NA", 3, 0, 0, 2, 1, None)]
    )
    rates_df = checklists.checklist_answer_rates(
        spark,
        write_request_tables(
            tables, "pandemic", {"bare.csv": build_feed_csv(["Mask?"])}
        ),
    )
    assert_same_rows(
        rates_df, [(1, APRIL.date(), "pandemic", "Mask?", 0, 0, 0, 0, 0, None)]
    )


def test_delta_compares_consecutive_readable_downloads(spark, data_dir):
    expected = []
    observation_exports = {
        key: versions
        for key, versions in group_downloads_by_export(data_dir).items()
        if key[2] != "compliance"
    }
    for key, versions in observation_exports.items():
        for older, newer in pairwise(versions):
            for response_id in {
                record[0] for record in older["records"] + newer["records"]
            } - {None}:
                old_rows, new_rows = (
                    {row for row in side["records"] if row[0] == response_id}
                    for side in (older, newer)
                )
                change_type = (
                    "added"
                    if not old_rows
                    else "withdrawn" if not new_rows else "changed"
                )
                if old_rows != new_rows:
                    expected.append(
                        (
                            newer["request_id"],
                            response_id,
                            older["request_id"],
                            *key,
                            change_type,
                        )
                    )
    assert {row[-1] for row in expected} == {"added", "withdrawn", "changed"}
    assert_same_rows(downloads.export_restatement_delta(spark, data_dir), expected)


def test_schema_change_detection_compares_headers_and_ignores_csv_formatting(
    spark, tables
):
    texts = ["A,B\n1,2", '\ufeff"A",B\r\n', "B,A\n", None]
    files = [
        (f"{request_id}.csv", APRIL, text) for request_id, text in enumerate(texts)
    ]
    requests = [
        (
            request_id,
            1,
            run_at,
            APRIL.date(),
            "paired",
            f'{{"url": "{request_id}.csv"}}',
        )
        for request_id, run_at in enumerate([APRIL, MAY, MAY, MAY])
    ]
    schemas_df = downloads.export_layout_changes(
        spark, tables(export_requests=requests, landed_files=files)
    )
    assert_same_rows(
        schemas_df,
        [
            ("paired", ["A", "B"], 2, 1, APRIL, MAY),
            ("paired", ["B", "A"], 1, 1, MAY, MAY),
        ],
    )


def assert_latest_are_staged(
    spark, snapshots_df, data_dir: str, output_dir: str
) -> None:
    summary = []
    staged = {"staged_rosters": [], "staged_responses": []}
    for key, versions in group_downloads_by_export(data_dir).items():
        latest, table = versions[-1], (
            "staged_rosters" if key[2] == "compliance" else "staged_responses"
        )
        details = (
            latest["request_id"],
            latest["run_at"],
            latest["file_path"],
            len(latest["records"]),
        )
        summary.append((*key, len(versions), *details))
        request = [latest[name] for name in ingest.REQUEST_SCHEMA]
        staged[table] += [
            (*request, row_number, *record)
            for row_number, record in enumerate(latest["records"], start=1)
        ]
    assert_same_rows(snapshots_df, summary)
    for table, records in staged.items():
        assert_same_rows(ingest.staged_table(spark, output_dir, table).read(), records)


def test_ingest_stages_latest_readable_download(spark, data_dir, tmp_path):
    snapshots_df = ingest.stream_export_ingest(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_latest_are_staged(spark, snapshots_df, data_dir, str(tmp_path))


def test_unreadable_download_is_reported_and_does_not_overwrite_snapshot(
    spark, tables, tmp_path
):
    files = [
        ("april.csv", APRIL, build_csv([FEED_HEADER, ["1"]])),
        ("may.csv", MAY, "<html>expired</html>"),
    ]
    requests = [
        (request_id, 1, run_at, APRIL.date(), "paired", f'{{"url": "{path}"}}')
        for request_id, (path, run_at, _) in enumerate(files)
    ]
    data_dir = tables(export_requests=requests, landed_files=files)
    snapshots_df = ingest.stream_export_ingest(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        snapshots_df.select("downloads", "file_path", "record_count"),
        [(1, "april.csv", 1)],
    )
    assert_same_rows(
        ingest.get_unreadable_files(spark, str(tmp_path)).select("file_path"),
        [("may.csv",)],
    )


def test_ingest_processes_landing_dir_incrementally(spark, awkward_dir, tmp_path):
    files = read_rows(awkward_dir, "landed_files")
    output_dir = str(tmp_path / "out")
    for batch in (files[1::2], files[::2], []):
        snapshots_df = ingest.stream_export_ingest(
            spark, awkward_dir, unpack_files(batch, tmp_path / "landing"), output_dir
        )
    assert_latest_are_staged(spark, snapshots_df, awkward_dir, output_dir)
