"""The flattened hierarchy: every sheet row with its organisation and one supervisor column per level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from musterbook.functions.text import extract_first_number, user_key
from musterbook.operators import forest
from musterbook.operators.columns import require_columns
from musterbook.operators.joins import skew_join
from musterbook.plans.org.names import with_unique_names
from musterbook.plans.org.people import (
    deduplicate_by_user_key,
    extract_people,
    build_reporting_edges,
)
from musterbook.plans.org.workbooks import (
    NAMES_SHEET,
    PEOPLE_SHEET,
    read_org_folder,
    stage_org_sheets,
)
from musterbook.sinks.tables import replace_table
from musterbook.sources.landing import open_landing_zone
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize, new_scratch_path

# Number of level columns in the standard hierarchy table.
DEFAULT_LEVELS = 9
# Maximum number of level columns per table. The supervisor array still holds every level.
MAX_LEVEL_COLUMNS = 250


def with_org_name(df: DataFrame, org_names: DataFrame) -> DataFrame:
    """Add ``org_name`` from the first lookup row for each ``user_id``, defaulting to an empty string."""
    lookup = deduplicate_by_user_key(
        require_columns(
            org_names, ["row_ord", "user_id", "org_name"], "the names sheet"
        )
    )
    joined = skew_join(
        df.withColumn("user_key", user_key()),
        lookup.select("user_key", "org_name"),
        ["user_key"],
    )
    return joined.drop("user_key").fillna("", ["org_name"])


def with_level_supervisors(
    sheet: DataFrame, org_names: DataFrame, levels: int
) -> DataFrame:
    """Return each sheet row with ``unique_name``, ``org_name`` and a ``level_supervisors`` array.

    The array runs from level 1 to the row's own ``org_level``, which holds its direct supervisor. Null
    marks a broken chain. The array is empty unless ``org_level`` is between 1 and ``levels``.
    """
    columns = ["row_ord", "org_level", "user_id", "full_name", "supervisor_id"]
    named = materialize(
        with_unique_names(
            require_columns(sheet, columns, "the org sheet").select(*columns)
        )
    )
    chains = forest.collect_ancestor_labels(
        build_reporting_edges(extract_people(named), "unique_name"),
        "unique_name",
        levels,
    )
    joined = skew_join(
        with_org_name(named, org_names).withColumn("node", user_key("supervisor_id")),
        chains,
        ["node"],
    )
    org_level = col("org_level")
    offsets = when(
        org_level.between(1, levels), sequence(org_level - 1, lit(0))
    ).otherwise(array())
    supervisors = transform(offsets, lambda offset: get("labels", offset))
    return joined.withColumn("level_supervisors", supervisors).drop("node", "labels")


def level_columns(levels: int) -> dict[str, Column]:
    """Expand ``level_supervisors`` into ``level<k>_supv`` columns, with empty strings for inapplicable levels."""
    supervisors = col("level_supervisors")
    return {
        f"level{level}_supv": when(
            size(supervisors) >= level, supervisors[level - 1]
        ).otherwise("")
        for level in range(1, levels + 1)
    }


def get_max_level(sheet: DataFrame) -> int:
    """Return the sheet's maximum ``org_level``, with a lower bound of 1."""
    return max(1, sheet.agg(F.max("org_level")).first()[0] or 0)


def flatten_hierarchy(
    sheet: DataFrame, org_names: DataFrame, levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Apply :func:`with_level_supervisors` and replace the array with :func:`level_columns`."""
    return (
        with_level_supervisors(sheet, org_names, levels)
        .withColumns(level_columns(levels))
        .drop("level_supervisors")
    )


def org_hierarchy_build(
    spark: SparkSession,
    data_dir: str,
    levels: int = DEFAULT_LEVELS,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Flatten the org sheet for reporting and overwrite the stored hierarchy table.

    If ``workbook_dir`` is set, both sheets are read from the workbooks in that folder.
    """
    output_dir = output_dir or new_scratch_path(spark, "org_hierarchy_build")
    if workbook_dir:
        sheets = read_org_folder(spark, workbook_dir, output_dir)
    else:
        sheets = read_tables(spark, data_dir, "org_flat", "org_names")
    return replace_table(
        flatten_hierarchy(*sheets, levels), f"{output_dir}/org_hierarchy"
    )


def org_workbook_build(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    people_sheet: str = PEOPLE_SHEET,
    names_sheet: str = NAMES_SHEET,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the hierarchy, to any depth, from a folder of org workbooks that together hold one organisation.

    The stored table also has one supervisor column per level. Unreadable workbooks and missing
    sheets produce no rows and are recorded in the ``workbook_problems`` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "org_workbook_build")
    landing = open_landing_zone(spark, data_dir, workbook_dir, "org_workbooks")
    sheet, org_names = stage_org_sheets(landing, output_dir, people_sheet, names_sheet)
    levels = get_max_level(sheet)
    hierarchy = (
        with_level_supervisors(sheet, org_names, levels)
        .select("row_ord.*", "*")
        .drop("row_ord")
    )
    wide = hierarchy.withColumns(level_columns(min(levels, MAX_LEVEL_COLUMNS)))
    return replace_table(wide, f"{output_dir}/org_hierarchy").select(*hierarchy.columns)


def org_level_headcount(
    spark: SparkSession, data_dir: str, hierarchy_path: str | None = None
) -> DataFrame:
    """Count the rows under each supervisor at each level of the flattened hierarchy, to any depth.

    The counts match what a report shows when filtered on a level column. Rows whose chain
    breaks before a level are counted under a null supervisor. If ``hierarchy_path`` is set, the
    counts come from that table's level columns instead of the org sheet.
    """
    if hierarchy_path:
        wide = spark.read.parquet(hierarchy_path)
        supervisor_columns = [name for name in wide.columns if name.endswith("_supv")]
        level_rows = wide.unpivot(
            "org_level", supervisor_columns, "header", "supervisor"
        )
        level = extract_first_number("header")
        level_rows = level_rows.filter(
            col("org_level").between(level, len(supervisor_columns))
        )
    else:
        sheet, org_names = read_tables(spark, data_dir, "org_flat", "org_names")
        hierarchy = with_level_supervisors(sheet, org_names, get_max_level(sheet))
        level_rows = hierarchy.select(
            "org_level", posexplode("level_supervisors").alias("place", "supervisor")
        )
        level = col("place") + 1
    return level_rows.groupBy(level.alias("supervisor_level"), "supervisor").agg(
        count("*").alias("headcount"),
        count_if(col("org_level") == level).alias("direct_reports"),
    )


def inherited_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing organisation name from the person's nearest manager who has one."""
    sheet, org_names = read_tables(spark, data_dir, "org_flat", "org_names")
    lookup = (
        deduplicate_by_user_key(org_names)
        .filter(col("org_name") != "")
        .select("user_key", "org_name")
    )
    people = extract_people(sheet).join(lookup, "user_key", "left")
    # Make everyone with an org name a root, so each chain ends at the person it inherits from.
    pruned = people.withColumn(
        "supervisor_key", when(isnull("org_name"), col("supervisor_key"))
    )
    has_org_name = isnotnull("org_name")
    return skew_join(
        forest.find_roots(build_reporting_edges(pruned)),
        lookup.toDF("top", "org_name"),
        ["top"],
    ).select(
        col("node").alias("user_key"),
        coalesce("org_name", lit("")).alias("org_name"),
        when(has_org_name, col("top")).alias("source_key"),
        when(has_org_name, col("depth")).alias("steps"),
    )
