"""Read the raw org snapshot: a folder of workbooks with a people sheet and an organisation names sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from musterbook.operators.ordering import sort_with_line_numbers
from musterbook.plans.exports.revisions import stage_sheets
from musterbook.sources.landing import LandingZone, FolderLandingZone
from musterbook.sources.workbooks import Sheet

# Sheet names, and each sheet's mapping from column letter to output column name and type.
PEOPLE_SHEET, NAMES_SHEET = "Sheet 1", "Org (2)"
PEOPLE_COLUMNS = {
    "A": ("org_level", "int"),
    "C": ("user_id", "string"),
    "D": ("full_name", "string"),
    "J": ("supervisor_id", "string"),
}
NAMES_COLUMNS = {"C": ("user_id", "string"), "K": ("org_name", "string")}


def stage_org_sheets(
    landing: LandingZone,
    output_dir: str,
    people_sheet: str = PEOPLE_SHEET,
    names_sheet: str = NAMES_SHEET,
) -> list[DataFrame]:
    """Stage both sheets from all workbooks. ``row_ord`` is a struct of ``file_path`` and ``sheet_row``."""
    sheets = {
        "people": Sheet(people_sheet, PEOPLE_COLUMNS, by_letter=True),
        "org_names": Sheet(names_sheet, NAMES_COLUMNS, by_letter=True),
    }
    order_columns = ["file_path", "sheet_row"]
    return [
        df.select(struct(*order_columns).alias("row_ord"), "*").drop(
            *order_columns, "modified_at"
        )
        for df in stage_sheets(landing, output_dir, sheets).values()
    ]


def read_org_folder(
    spark: SparkSession, folder: str, output_dir: str
) -> list[DataFrame]:
    """Read both sheets from the workbooks under ``folder``, numbering ``row_ord`` sequentially across files."""
    return [
        sort_with_line_numbers(df, ["row_ord"])
        .drop("row_ord")
        .withColumnRenamed("line_no", "row_ord")
        for df in stage_org_sheets(FolderLandingZone(spark, folder), output_dir)
    ]
