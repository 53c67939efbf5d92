"""Skew-aware joins and deduplication by key."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, isnotnull, max_by, min_by

from musterbook.functions import ColumnOrName


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup_df``.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly
    from a shuffle. An aggregated ``lookup_df`` does not: Spark would reuse its partitioning and
    process the hot key in one task. Null-safe equality forces a new shuffle on each side, so the
    optimization applies. Spark still broadcasts a ``lookup_df`` that it estimates to be small,
    possibly from compressed file size, so add a ``merge`` hint if it grows with the input.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(on)}
    if not nulls_match:
        for key in on:
            lookup_df = lookup_df.filter(isnotnull(key))
            df = df.filter(isnotnull(key)) if how in ("inner", "semi") else df
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, preserving nulls and aggregating map-side."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key, preserving nulls and aggregating map-side."""
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # One aggregate per column allows column pruning; rows that tie on order_by must be exact duplicates.
    agg_exprs = [
        agg_func(name, order_by).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
