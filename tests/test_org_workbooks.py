"""Tests for org jobs with workbook input and hierarchies of arbitrary depth."""

from datetime import datetime

from musterbook.plans.org.hierarchy import (
    org_hierarchy_build,
    org_level_headcount,
    org_workbook_build,
)
from musterbook.plans.org.snapshots import org_sheet_check
from tests.awkward import org_workbooks
from tests.support import assert_same_rows, unpack_files, build_workbook

COLUMNS = ("org_level", "user_id", "full_name", "supervisor_id")
CHAIN = [(level, f"p{level}", f"P{level}", f"P{level - 1}") for level in range(12)]
EDGE_CASE_PEOPLE = [
    (3, "a", "Al", "b"),
    (2, "b", "al", "A"),
    (2, "c", "Cy", "p0"),
    (None, "d", None, "p0"),
    (-1, None, "Di", None),
]
PEOPLE = [
    dict(zip(COLUMNS, person), row_ord=row_ord)
    for row_ord, person in enumerate(CHAIN + EDGE_CASE_PEOPLE, start=1)
]
NAMES = [
    {"row_ord": 1, "user_id": "P1", "org_name": "Grid"},
    {"row_ord": 2, "user_id": "p1", "org_name": "Fleet"},
]


def test_workbooks_combine_into_one_hierarchy_of_arbitrary_depth(
    spark, tables, tmp_path
):
    # The sheet XML is intentionally truncated well past its first rows.
    corrupt_workbook = build_workbook(
        {
            "Sheet 1": "<row/>"
            + '<row><c r="C2" t="str"><v>p3</v></c></row>' * 5000
            + "<row"
        }
    )
    non_integer_level_rows = [
        dict(zip(COLUMNS, (level, name, name, "p0")))
        for level, name in ((" 1.9 ", "e"), (1.5, "f"), ("one", "g"))
    ]
    files = [
        *org_workbooks(PEOPLE + non_integer_level_rows, NAMES),
        ("A.xlsx", datetime(2024, 4, 1), corrupt_workbook),
    ]
    hierarchy_df = org_workbook_build(
        spark, tables(org_workbooks=files), output_dir=str(tmp_path)
    )
    chain_rows = [
        (
            f"P{level}",
            "Grid" * (level == 1),
            [f"P{ancestor}" for ancestor in range(level)],
        )
        for level in range(12)
    ]
    cycle_rows = [("Al1", "", ["al2", "Al1", "al2"]), ("al2", "", ["al2", "Al1"])]
    edge_case_rows = [
        ("Cy", "", [None, "P0"]),
        (None, "", []),
        ("Di", "", []),
        ("e", "", ["P0"]),
        ("f", "", ["P0"]),
        ("g", "", []),
    ]
    assert_same_rows(
        hierarchy_df.select("unique_name", "org_name", "level_supervisors"),
        chain_rows + cycle_rows + edge_case_rows,
    )
    deepest_df = spark.read.parquet(f"{tmp_path}/org_hierarchy").filter(
        "level11_supv != ''"
    )
    assert_same_rows(
        deepest_df.select("file_path", "sheet_row", "level11_supv"),
        [("units/north (1).xlsx", 4, "P10")],
    )
    problems_df = (
        spark.read.parquet(f"{tmp_path}/workbook_problems")
        .select("file_path", "problem")
        .distinct()
    )
    assert_same_rows(
        problems_df,
        [("A.xlsx", "unreadable_workbook"), ("_head office.xlsx", "missing_sheet")],
    )


def test_hierarchy_build_and_sheet_check_read_workbook_directory(
    spark, tables, tmp_path
):
    current_dir, previous_dir = (
        unpack_files(org_workbooks(PEOPLE[:size], NAMES), tmp_path / str(size))
        for size in (None, 13)
    )
    expected_df = org_hierarchy_build(spark, tables(org_flat=PEOPLE, org_names=NAMES))
    assert_same_rows(
        org_hierarchy_build(spark, tables(), workbook_dir=current_dir), expected_df
    )
    check_df = org_sheet_check(
        spark, tables(), workbook_dir=current_dir, previous_workbook_dir=previous_dir
    )
    assert_same_rows(
        check_df.select("new_rows", "old_rows", "renumbered"), [(17, 13, 1)]
    )


def test_headcounts_include_reports_at_any_depth(spark, tables, tmp_path):
    data_dir = tables(org_flat=PEOPLE[:12])
    expected = [(level, f"P{level - 1}", 12 - level, 1) for level in range(1, 12)]
    assert_same_rows(org_level_headcount(spark, data_dir), expected)
    org_hierarchy_build(spark, data_dir, levels=11, output_dir=str(tmp_path))
    assert_same_rows(
        org_level_headcount(spark, data_dir, f"{tmp_path}/org_hierarchy"), expected
    )
