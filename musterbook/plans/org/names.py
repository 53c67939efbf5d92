"""Disambiguate duplicate names so that each supervisor name in the hierarchy identifies one person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, when

from musterbook.functions.text import normalize_name, append_number_if, title_case
from musterbook.operators.columns import insert_column
from musterbook.operators.edit_distance import pairs_one_edit_apart
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import GROUP_SIZE, POSITION, add_row_numbers
from musterbook.operators.runs import assign_consecutive_runs
from musterbook.sources.tables import read_table
from musterbook.workspace import materialize

NAME_ROW_COLUMNS = ["row_ord", "user_id", "full_name"]


def number_duplicate_names(sheet: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, ``duplicate_ordinal`` and ``unique_name``, numbering duplicate names by user id."""
    keyed = sheet.withColumn("_name", normalize_name())
    numbered = add_row_numbers(keyed, ["_name"], [asc_nulls_last("user_id"), "row_ord"])
    is_duplicate = isnotnull("full_name") & (col(GROUP_SIZE) > 1)
    flagged = numbered.select(
        *sheet.columns,
        is_duplicate.alias("is_duplicate"),
        when(is_duplicate, col(POSITION) - 1).otherwise(0).alias("duplicate_ordinal"),
    )
    unique_name = append_number_if(
        "is_duplicate", "full_name", col("duplicate_ordinal") + 1
    )
    return insert_column(flagged, "unique_name", unique_name, after="full_name")


def with_unique_names(sheet: DataFrame) -> DataFrame:
    """Add only the ``unique_name`` column, placed after ``full_name``."""
    return number_duplicate_names(sheet).drop("is_duplicate", "duplicate_ordinal")


def number_adjacent_duplicates(sheet: DataFrame) -> DataFrame:
    """Number consecutive duplicate names, matching a spreadsheet formula that only compares adjacent rows."""
    runs = assign_consecutive_runs(
        sheet.select("row_ord", "full_name", normalize_name().alias("name")),
        "name",
        "row_ord",
    )
    position = col("row_ord") - col("run_start") + 1
    is_duplicate = col("run_end") > col("run_start")
    return runs.select(
        "row_ord",
        "full_name",
        position.alias("run_position"),
        when(is_duplicate, "Y").otherwise("N").alias("duplicate_flag"),
        append_number_if(is_duplicate, "full_name", position).alias("unique_name"),
    )


def unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case the org sheet's names, and flag and number duplicates whether or not they are adjacent."""
    numbered = number_duplicate_names(
        read_table(spark, data_dir, "org_flat").select(*NAME_ROW_COLUMNS)
    )
    titled_name = title_case("full_name").alias("titled_name")
    return numbered.select(
        *NAME_ROW_COLUMNS,
        titled_name,
        "is_duplicate",
        "duplicate_ordinal",
        "unique_name",
    )


def adjacent_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number duplicate names in consecutive rows of the org sheet."""
    return number_adjacent_duplicates(read_table(spark, data_dir, "org_flat"))


def unique_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the two numbering methods disagree, or where a numbered name still collides."""
    sheet = (
        read_table(spark, data_dir, "org_flat")
        .select(*NAME_ROW_COLUMNS)
        .filter(isnotnull("full_name"))
    )
    by_id = with_unique_names(sheet).select(
        "row_ord", "full_name", col("unique_name").alias("script_name")
    )
    by_row = number_adjacent_duplicates(sheet).select(
        "row_ord", col("unique_name").alias("sheet_name")
    )
    joined = materialize(by_id.join(by_row, "row_ord"))
    flagged = joined.withColumn("disagree", col("script_name") != col("sheet_name"))
    for method in ("script", "sheet"):
        key = normalize_name(f"{method}_name").alias("key")
        count_column = f"{method}_clashes"
        collisions = (
            joined.groupBy(key)
            .agg((count("*") - 1).alias(count_column))
            .filter(col(count_column) > 0)
        )
        flagged = (
            skew_join(flagged.withColumn("key", key), collisions, ["key"])
            .drop("key")
            .fillna(0, [count_column])
        )
    return flagged.filter(
        col("disagree") | (col("script_clashes") + col("sheet_clashes") > 0)
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of org sheet names at edit distance 1, which exact matching misses."""
    sheet = read_table(spark, data_dir, "org_flat")
    name_counts = materialize(
        sheet.filter(col("full_name") != "")
        .groupBy(normalize_name().alias("name"))
        .count()
    )
    return pairs_one_edit_apart(name_counts, "name").select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("a.count").alias("rows_a"),
        col("b.count").alias("rows_b"),
    )
