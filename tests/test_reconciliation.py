"""Tests for table comparison semantics and CSV report reconciliation."""

import pytest
from pyspark.errors import PySparkException

from musterbook.errors import MissingColumnError
from musterbook.operators.compare import TableComparison
from musterbook.plans.reconciliation.reports import reconciliation_report
from tests.support import assert_same_rows, build_csv, collect_dicts, create_df


def build_letter_comparison(spark, left: str, right: str) -> TableComparison:
    return TableComparison(
        *(create_df(spark, zip(letters), letter="string") for letters in (left, right))
    )


def test_unmatched_rows_keep_duplicates_and_singleton_rows_drop_them(spark):
    comparison = build_letter_comparison(spark, "xxy", "yz")
    assert_same_rows(
        comparison.unmatched_rows(), [("left", "x"), ("left", "x"), ("right", "z")]
    )
    assert_same_rows(comparison.singleton_rows(), [("right", "z")])


def test_only_equality_detects_different_duplicate_counts(spark):
    (totals,) = collect_dicts(build_letter_comparison(spark, "xx", "x").row_totals())
    assert (totals["left_only"], totals["singleton_rows"], totals["is_equal"]) == (
        0,
        0,
        False,
    )


def test_numbers_compare_by_value_but_equality_requires_matching_types(spark):
    left_df = create_df(
        spark,
        [(1, float("nan"), 7), (2, 0.0, 7)],
        count="bigint",
        rate="double",
        code="int",
    )
    right_df = create_df(
        spark,
        [(1, None, "7"), (2, -0.0, "7")],
        count="int",
        rate="double",
        code="string",
    )
    comparison = TableComparison(left_df, right_df)
    assert comparison.unmatched_rows().isEmpty()
    assert comparison.differing_cells(comparison.pairs(["count"], ["code"])).isEmpty()
    assert not comparison.row_totals().first().is_equal


def test_report_equals_itself(spark, awkward_dir):
    (totals,) = collect_dicts(
        reconciliation_report(spark, awkward_dir, right="report_script")
    )
    assert list(totals.values())[2:] == [0, 0, "", 0, 0, True]


def test_compares_csv_reports_with_different_columns_and_row_counts(spark, tmp_path):
    new_rows = [
        ["NAME", "No. paired", "side"],
        ["Al", "2.0", "NA"],
        ['Bo "B",\nJr', "3", "x"],
        ["Cy", "1", ""],
    ]
    old_rows = [
        ["side", "No. paired", "NAME", "remark"],
        ["", "2", "Al", ""],
        ["x", "4", 'Bo "B",\nJr', "checked"],
    ]
    (tmp_path / "new.csv").write_text(build_csv(new_rows))
    (tmp_path / "old.csv").write_text(build_csv(old_rows))
    args = spark, str(tmp_path), "new.csv", "old.csv"
    totals_df = reconciliation_report(
        *args, "NAME", "`No. paired` int", f"{tmp_path}/out"
    )
    assert_same_rows(totals_df, [(3, 2, 3, 3, "remark", 1, 1, False)])
    cell_diffs_df = spark.read.parquet(f"{tmp_path}/out/differing_cells").drop(
        "left_row", "right_row"
    )
    assert_same_rows(cell_diffs_df, [("No. paired", 'Bo "B",\nJr', "3", "4")])
    with pytest.raises(MissingColumnError, match="remark"):
        reconciliation_report(*args, "remark")
    with pytest.raises(PySparkException, match="side is not of type int: x"):
        reconciliation_report(*args, "NAME", "side int")


def test_csv_allows_missing_fields_but_rejects_extra_fields(spark, tmp_path):
    for name, record in {
        "plain": "Al,1\nBo,",
        "short": "Al,1\nBo",
        "surplus": "Al,1,000\nBo,",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"NAME,x\n{record}\n")
    assert (
        reconciliation_report(spark, str(tmp_path), "plain.csv", "short.csv", "NAME")
        .first()
        .is_equal
    )
    with pytest.raises(
        PySparkException, match="more than 2 fields in the record of Al"
    ):
        reconciliation_report(
            spark, str(tmp_path), "plain.csv", "surplus.csv", "NAME"
        ).collect()
