"""Gaps-and-islands operators that group consecutive rows or nearby intervals into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, pmod, when

from musterbook.operators.joins import skew_join

BLOCK_ROWS = 4096


def assign_interval_runs(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
) -> DataFrame:
    """Add the ``run_start`` and ``run_end`` of the run that each interval belongs to.

    Intervals within a group must not overlap. An interval continues a run if it starts at most
    ``max_gap`` after the previous interval ends. Each group is sorted in a single task, so
    pre-aggregate the input, for example to one row per week or per block.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(start_col)
    continues_run = coalesce(
        lag(end_col).over(ordered_window) + max_gap >= col(start_col), lit(False)
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("run_start", when(~continues_run, col(start_col)))
        .withColumn("run_start", F.max("run_start").over(cumulative_window))
        .withColumn(
            "run_end", F.max(end_col).over(Window.partitionBy(*group_cols, "run_start"))
        )
    )


def assign_consecutive_runs(
    df: DataFrame, value_col: str, line_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add the ``run_start`` and ``run_end`` line numbers of each row's run of equal values.

    Rows are consecutive if their unique ``line_col`` numbers differ by one; each null value forms
    its own run. Runs are computed within fixed-size blocks, and only those at a block boundary are
    then merged, so long runs are distributed across tasks.
    """
    block_start = col(line_col) - pmod(line_col, lit(block_rows))
    block_runs = assign_interval_runs(
        df.withColumn("_block", block_start),
        [value_col, "_block"],
        line_col,
        line_col,
        1,
    )
    block_runs = block_runs.withColumnsRenamed(
        {"run_start": "_first", "run_end": "_last"}
    )
    at_boundary = (col("_first") == col("_block")) | (
        col("_last") - col("_block") == block_rows - 1
    )
    boundary_runs = block_runs.filter(
        at_boundary & (col(line_col) == col("_first"))
    ).select(value_col, "_first", "_last")
    merged_runs = assign_interval_runs(
        boundary_runs, [value_col], "_first", "_last", 1
    ).drop("_last")
    null_value_line = when(isnull(value_col), col(line_col))
    return (
        skew_join(block_runs, merged_runs, [value_col, "_first"])
        .withColumn("run_start", coalesce(null_value_line, "run_start", "_first"))
        .withColumn("run_end", coalesce(null_value_line, "run_end", "_last"))
        .drop("_block", "_first", "_last")
    )
