"""Row numbering and ranking without sorting a large group, or a whole table, in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from musterbook.functions import ColumnOrName
from musterbook.operators.joins import skew_join
from musterbook.session import get_shuffle_partitions
from musterbook.workspace import materialize

# Columns added by ``add_row_numbers``, prefixed to avoid collisions with worksheet columns.
POSITION, GROUP_SIZE = "_position", "_group_size"

# Groups with at most this many rows are not worth splitting, even in a small table.
SMALL_GROUP_THRESHOLD = 500

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``POSITION`` in its group and the ``GROUP_SIZE``. Null keys form a group.

    Unskewed groups use a single window. A group larger than the average shuffle partition is
    range-partitioned on ``order_by``; each range is numbered separately, then offset by the number
    of preceding rows.
    """
    group_sizes = df.groupBy(*group_cols).count()
    max_group_size, total_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    skew_threshold = max(
        SMALL_GROUP_THRESHOLD,
        (total_rows or 0) // get_shuffle_partitions(df.sparkSession),
    )
    if (max_group_size or 0) <= skew_threshold:
        return _number_rows_by_window(df, group_cols, order_by)

    # Safe to broadcast: each skewed group exceeds the average partition size, so they cannot outnumber the partitions.
    skewed_keys = broadcast(
        materialize(
            group_sizes.filter(col("count") > skew_threshold).select(*group_cols)
        )
    )
    unskewed_df = skew_join(df, skewed_keys, group_cols, "anti", nulls_match=True)
    skewed_df = skew_join(df, skewed_keys, group_cols, "semi", nulls_match=True)
    return _number_rows_by_window(unskewed_df, group_cols, order_by).unionByName(
        _number_rows_by_range(skewed_df, group_cols, order_by)
    )


def _number_rows_by_window(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            POSITION: F.row_number().over(ordered_window).cast("bigint"),
            GROUP_SIZE: count("*").over(unbounded_window),
        }
    )


def _number_rows_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled; checkpoint so that both uses below see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    # At most one row per skewed group plus one per range.
    offsets = (
        partitioned_df.groupBy(*range_key)
        .count()
        .select(
            *range_key,
            (F.sum("count").over(group_window.orderBy("_range")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("_total"),
        )
    )
    return (
        skew_join(
            _number_rows_by_window(partitioned_df, range_key, order_by),
            broadcast(offsets),
            range_key,
            nulls_match=True,
        )
        .withColumns(
            {POSITION: col(POSITION) + col("_before"), GROUP_SIZE: col("_total")}
        )
        .drop("_range", "_before", "_total")
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    lag_col: str,
) -> DataFrame:
    """Add ``lag_col`` with the previous row's ``value_col`` in each group, equivalent to ``lag``."""
    numbered_df = add_row_numbers(df, group_cols, order_by).drop(GROUP_SIZE)
    lagged_df = numbered_df.select(
        *group_cols, (col(POSITION) + 1).alias(POSITION), col(value_col).alias(lag_col)
    )
    return skew_join(
        numbered_df, lagged_df, [*group_cols, POSITION], nulls_match=True
    ).drop(POSITION)


def sort_with_line_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally and prepend a consecutive, 1-based ``line_no`` column.

    Only one count per partition is collected. Output partitions are in line order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_line = get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), partition_id
    )
    line_no = first_line + col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(line_no.alias("line_no"), "*").drop("_place")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the rank by descending ``value_col`` within each group, with gaps after ties.

    The window runs over a group's distinct values rather than its rows. Use it for low-cardinality
    columns, such as counts and ratios of counts.
    """
    df = materialize(df)
    descending_window = Window.partitionBy(*group_cols).orderBy(desc(value_col))
    ranks = (
        df.groupBy(*group_cols, value_col)
        .count()
        .select(
            *group_cols,
            value_col,
            (F.sum("count").over(descending_window) - col("count") + 1).alias(rank_col),
        )
    )
    return skew_join(df, ranks, [*group_cols, value_col], nulls_match=True)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
