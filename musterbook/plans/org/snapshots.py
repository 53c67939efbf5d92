"""Ingest a new org sheet snapshot: compare it with the previous snapshot and merge it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
    zeroifnull,
)

from musterbook import layouts
from musterbook.operators.compare import TableComparison
from musterbook.operators.joins import cross_join_totals
from musterbook.plans.org.names import NAME_ROW_COLUMNS, with_unique_names
from musterbook.plans.org.people import extract_people
from musterbook.plans.org.workbooks import read_org_folder
from musterbook.session import run_concurrently
from musterbook.sinks.tables import replace_table
from musterbook.sinks.versioned import VersionedTable
from musterbook.sources.tables import read_raw_table, read_table
from musterbook.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

ATTRIBUTES = {
    "org_level": "int",
    "cost_center": "string",
    "full_name": "string",
    "job_title": "string",
    "supervisor_key": "string",
}
PERSON_SCHEMA = {"user_key": "string", **ATTRIBUTES, "change_kind": "string"}


def org_sheet_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    previous_workbook_dir: str | None = None,
) -> DataFrame:
    """Add unique names to the new and previous org snapshots, and summarize their differences.

    ``renumbered`` counts people whose unique name changed only because someone with the same name
    was added or removed. Cell differences are written to the ``differing_cells`` table. Either
    snapshot can be read from a folder of workbooks instead of its table.
    """
    output_dir = output_dir or new_scratch_path(spark, "org_sheet_check")
    snapshots = [
        (
            read_org_folder(spark, folder, f"{output_dir}/{name}")[0]
            if folder
            else read_raw_table(spark, data_dir, name, NAME_ROW_COLUMNS)
        )
        for name, folder in (
            ("org_flat", workbook_dir),
            ("org_previous", previous_workbook_dir),
        )
    ]
    new, old = run_concurrently(
        spark, lambda sheet: materialize(with_unique_names(sheet)), snapshots
    )
    comparison = TableComparison(new, old, ignore=["row_ord"])
    if comparison.one_sided:
        log.warning(
            "columns in only one of the org downloads: %s",
            ", ".join(comparison.one_sided),
        )
    cell_diffs = comparison.differing_cells(
        comparison.pairs(["user_id"], ["row_ord"])
    ).select(
        "left.user_id",
        col("left.row_ord").alias("new_row"),
        col("right.row_ord").alias("old_row"),
        "column_name",
        col("left_value").alias("new_value"),
        col("right_value").alias("old_value"),
    )
    differs = {
        name: bool_or(col("column_name") == name)
        for name in ("unique_name", "full_name")
    }
    cell_totals = (
        replace_table(cell_diffs, f"{output_dir}/differing_cells")
        .groupBy("new_row")
        .agg(
            count("*").alias("cells"),
            (differs["unique_name"] & ~differs["full_name"]).alias("renumbered"),
        )
        .agg(
            zeroifnull(F.sum("cells")).alias("differing_cells"),
            count_if("renumbered").alias("renumbered"),
        )
    )
    column_renames = {
        "left_rows": "new_rows",
        "right_rows": "old_rows",
        "left_only": "new_only",
        "right_only": "old_only",
        "singleton_rows": "singletons",
    }
    summary = cross_join_totals(
        comparison.row_totals().withColumnsRenamed(column_renames), cell_totals
    )
    return summary.select(
        *column_renames.values(), "differing_cells", "renumbered", "is_equal"
    )


def merge_people(table: VersionedTable, snapshot: DataFrame) -> None:
    """Upsert a full snapshot into the people ``table``, recording each person's change in ``change_kind``.

    Departed people keep their last values. Merging the same snapshot again leaves all attributes unchanged.
    """
    version = table.next_version()
    old, new = (
        df.select("user_key", struct(*ATTRIBUTES).alias(side))
        for side, df in (("old", table.read()), ("new", extract_people(snapshot)))
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "departed")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    merged = old.join(new, "user_key", "full").withColumn(
        "person", coalesce("new", "old")
    )
    table.commit(
        version, merged.select("user_key", "person.*", change_kind.alias("change_kind"))
    )


def org_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the new org snapshot into the people table, seeding a new table from the previous snapshot."""
    output_dir = output_dir or new_scratch_path(spark, "org_snapshot_merge")
    table = VersionedTable(spark, f"{output_dir}/people", layouts.schema(PERSON_SCHEMA))
    if table.is_new():
        merge_people(table, read_table(spark, data_dir, "org_previous"))
    merge_people(table, read_table(spark, data_dir, "org_flat"))
    return table.read()
