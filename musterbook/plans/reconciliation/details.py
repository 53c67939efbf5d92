"""Compare the new report (left) with the legacy report (right) by row, column, cell and period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    lower,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trim,
    when,
    xxhash64,
)

from musterbook.operators.columns import named
from musterbook.operators.compare import SIDE, SIDES
from musterbook.plans.reconciliation.reports import (
    LABEL_COLUMN,
    PERIOD_COLUMN,
    diff_aligned_cells,
    read_reports,
)

# Theta sketches keep up to 2**16 hashes: exact below that many rows, within about 0.4% above it.
OVERLAP_PRECISION = 16


def outer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows present in only one report, ignoring the label column."""
    unmatched = read_reports(spark, data_dir).unmatched_rows([LABEL_COLUMN])
    return unmatched.withColumn(SIDE, concat(SIDE, lit("_only"))).withColumnRenamed(
        SIDE, "side"
    )


def singleton_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both reports by column name and keep the rows that occur exactly once, ignoring the label column."""
    return (
        read_reports(spark, data_dir)
        .singleton_rows([LABEL_COLUMN])
        .withColumnRenamed(SIDE, "side")
    )


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reports' columns by name and type, and profile their missing and distinct values."""
    return read_reports(spark, data_dir).column_profile()


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both reports by period and name, and list each differing cell with both values."""
    return diff_aligned_cells(
        read_reports(spark, data_dir), [PERIOD_COLUMN, LABEL_COLUMN]
    )


def period_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each period whether both reports contain the same rows, including duplicate counts."""
    return read_reports(spark, data_dir).surplus(by=[PERIOD_COLUMN])


def column_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates by period and column for employees that each report lists once in that period.

    A difference is cosmetic if it is limited to case, surrounding spaces, or null versus empty string.
    """
    comparison = read_reports(spark, data_dir)
    keys = [PERIOD_COLUMN, "employee_id"]

    def build_match_stats(name: str) -> Column:
        left, right = (col(side)[name] for side in SIDES)
        differs = ~left.eqNullSafe(right)
        normalized_match = (
            _normalize_text(left) == _normalize_text(right)
            if comparison.left_types[name] == "string"
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("pairs"),
            count_if(differs).alias("differing"),
            count_if(differs & normalized_match).alias("cosmetic"),
        )

    return (
        comparison.unique_pairs(keys)
        .groupBy(col("left")[PERIOD_COLUMN].alias(PERIOD_COLUMN))
        .agg(
            array(
                *[
                    build_match_stats(name)
                    for name in comparison.shared
                    if name not in keys
                ]
            ).alias("tallies")
        )
        .select(PERIOD_COLUMN, inline("tallies"))
        .withColumn("match_rate", 1 - col("differing") / col("pairs"))
    )


def approx_report_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Jaccard similarity by period with theta sketches, as a cheap check before a full comparison."""
    comparison = read_reports(spark, data_dir)
    # Hash functions skip nulls, so include a null flag to distinguish (null, 1) from (1, null).
    row_hash = xxhash64(
        *[
            expr
            for name in comparison.shared
            for expr in (named(name).isNull(), named(name))
        ]
    )
    sketches = (
        comparison.stacked.select(
            PERIOD_COLUMN,
            *[when(col(SIDE) == side, row_hash).alias(side) for side in SIDES],
        )
        .groupBy(PERIOD_COLUMN)
        .agg(
            *[count(side).alias(f"{side}_rows") for side in SIDES],
            *[theta_sketch_agg(side, OVERLAP_PRECISION).alias(side) for side in SIDES],
        )
    )
    intersection_size = theta_sketch_estimate(theta_intersection(*SIDES))
    union_size = theta_sketch_estimate(theta_union(*SIDES, OVERLAP_PRECISION))
    return (
        sketches.withColumns(
            {f"{side}_distinct": theta_sketch_estimate(side) for side in SIDES}
        )
        .withColumn("similarity", least(intersection_size / union_size, lit(1.0)))
        .drop(*SIDES)
    )


def _normalize_text(text: Column) -> Column:
    return lower(trim(coalesce(text, lit(""))))
