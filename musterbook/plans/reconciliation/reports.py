"""Reconcile two reports and summarize the result in a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from musterbook import layouts
from musterbook.errors import MissingColumnError
from musterbook.operators.columns import named
from musterbook.operators.compare import TableComparison
from musterbook.operators.joins import cross_join_totals
from musterbook.sinks.tables import replace_table
from musterbook.sources.csv_files import read_csv
from musterbook.sources.tables import read_raw_table
from musterbook.workspace import new_scratch_path, stage

LINE_COLUMN = "row_ord"
LABEL_COLUMN = "full_name"
PERIOD_COLUMN = "period_label"


def read_reports(
    spark: SparkSession,
    data_dir: str,
    left: str = "report_script",
    right: str = "report_legacy",
    csv_schema: str | None = None,
) -> TableComparison:
    """Load two reports from ``data_dir`` for comparison. Their schemas may differ.

    A name ending in ``.csv`` is a CSV file, or a folder of them, with a header. It is parsed and
    validated once, before any comparison, using ``csv_schema`` (the report schema by default).
    Any other name is a Parquet table.
    """

    def read_report(name: str) -> DataFrame:
        if name.endswith(".csv"):
            schema = csv_schema or layouts.to_ddl(
                layouts.TABLE_SCHEMAS["report_script"]
            )
            return stage(read_csv(spark, f"{data_dir}/{name}", schema))
        return read_raw_table(spark, data_dir, name)

    return TableComparison(read_report(left), read_report(right), ignore=[LINE_COLUMN])


def diff_aligned_cells(comparison: TableComparison, keys: Sequence[str]) -> DataFrame:
    """Align rows on ``keys`` and return the differing cells with both rows' line numbers.

    Rows with duplicate keys are paired in order of employee id, then line number. If there are no
    line numbers, the shared column values break ties.
    """
    has_line_numbers = LINE_COLUMN in comparison.stacked.columns
    order_columns = ["employee_id"] if "employee_id" in comparison.shared else []
    order_columns += [LINE_COLUMN] if has_line_numbers else comparison.shared
    pairs = comparison.pairs(
        keys, [named(name).asc_nulls_last() for name in order_columns]
    )

    def line_expr(side: str) -> Column:
        return (
            col(side)[LINE_COLUMN] if has_line_numbers else lit(None).cast("bigint")
        ).alias(f"{side}_row")

    key_exprs = [col("left")[name].alias(name) for name in keys]
    diffs = comparison.differing_cells(pairs)
    return diffs.select(
        line_expr("left"),
        "column_name",
        line_expr("right"),
        *key_exprs,
        "left_value",
        "right_value",
    )


def reconcile(comparison: TableComparison, label: str, output_dir: str) -> DataFrame:
    """Compare two reports by rows, columns and cells, and write the cells that differ.

    Rows are aligned on ``label``, within their period if the reports have one. The label is only
    a display name, so it is excluded from the unmatched row checks.
    """
    if label not in comparison.shared:
        raise MissingColumnError(f"both reports need the label column {label}")
    keys = [
        name
        for name in dict.fromkeys([PERIOD_COLUMN, label])
        if name in comparison.shared
    ]
    diffs = replace_table(
        diff_aligned_cells(comparison, keys), f"{output_dir}/differing_cells"
    )
    totals = cross_join_totals(
        comparison.row_totals([label]),
        comparison.unpaired_total(keys),
        diffs.agg(count("*").alias("differing_cells")),
    )
    return totals.select(
        "left_rows",
        "right_rows",
        (col("left_only") + col("right_only")).alias("outer_diff_rows"),
        "singleton_rows",
        lit(",".join(comparison.one_sided)).alias("one_sided_columns"),
        "differing_cells",
        "unpaired_rows",
        "is_equal",
    )


def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    left: str = "report_script",
    right: str = "report_legacy",
    label: str = LABEL_COLUMN,
    csv_schema: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile the new report against the legacy report, even if their schemas or row counts differ."""
    comparison = read_reports(spark, data_dir, left, right, csv_schema)
    return reconcile(
        comparison,
        label,
        output_dir or new_scratch_path(spark, "reconciliation_report"),
    )
