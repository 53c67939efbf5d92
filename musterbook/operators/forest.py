"""Hierarchy traversal over a table of unique ``node`` values, each with at most one ``parent``.

A parent may be null or unknown, and the graph may contain cycles. Traversals use pointer jumping,
which doubles the stride on each iteration, so depth d takes about log2(d) joins and depth is
unbounded. Only parent nodes take part in the iterations; the leaves, which are most of an org
chart, are attached by one final join. Join keys are skewed near the roots, where many rows point
to the same node, so those joins use :func:`skew_join`.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from musterbook.operators.joins import skew_join
from musterbook.workspace import materialize


def build_ancestor_paths(
    edges: DataFrame, give_up_beyond: float = inf
) -> DataFrame | None:
    """Return each ``node`` with its ``path``: the node followed by its ancestors, without duplicates.

    Returns None once path length exceeds ``give_up_beyond``, so the caller can fall back to
    another strategy for deep hierarchies.
    """
    initial_walks = materialize(
        edges.select("node", array("node").alias("path"), col("parent").alias("next"))
    )
    merge_exprs = {
        "path": coalesce(array_union("path", "ahead.path"), "path"),
        "next": when(~arrays_overlap("path", "ahead.path"), col("ahead.next")),
    }
    walks = _get_parent_walks(initial_walks)
    stride = 1
    while stride < give_up_beyond:
        walks = materialize(_extend_walks(walks, walks, merge_exprs))
        stride = 2 * stride
        if _filter_active_walks(walks).isEmpty():
            return _extend_walks(initial_walks, walks, merge_exprs).select(
                "node", "path"
            )
    return None


def collect_ancestor_labels(
    edges: DataFrame, label_col: str, max_length: int
) -> DataFrame:
    """Return each ``node`` with the ``labels`` of itself and its ancestors, up to ``max_length``.

    Cycles repeat until the array is full; reaching a root early gives a shorter array.
    """
    initial_walks = materialize(
        edges.select(
            "node", array(label_col).alias("labels"), col("parent").alias("next")
        )
    )
    merge_exprs = {
        "labels": coalesce(
            F.slice(concat("labels", "ahead.labels"), 1, max_length), "labels"
        ),
        "next": col("ahead.next"),
    }
    walks = _get_parent_walks(initial_walks)
    stride = 1
    while stride < max_length - 1:
        walks = materialize(_extend_walks(walks, walks, merge_exprs))
        stride = 2 * stride
    return _extend_walks(initial_walks, walks, merge_exprs).select("node", "labels")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its root (``top``) and its ``depth`` below that root.

    Both are null if the ancestor chain enters a cycle. For nodes on a cycle, but not their
    descendants, ``loop`` is the cycle's minimum node. Row size does not grow with depth.
    """
    initial_walks = materialize(_init_walks(edges))
    walks = _run_pointer_jumping(_get_parent_walks(initial_walks))
    reached_root = isnull("next")
    return (
        _extend_walks(initial_walks, walks, _step_merge_exprs())
        .join(_find_cycle_nodes(walks), "node", "left")
        .select(
            "node",
            when(reached_root, col("last")).alias("top"),
            when(reached_root, col("steps")).cast("int").alias("depth"),
            "loop",
        )
    )


def aggregate_subtrees(edges: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Sum ``measure_cols`` over each ``node`` and all of its descendants.

    Sums propagate upward with map-side aggregation, without enumerating node-ancestor pairs.
    Every node on a cycle gets the total of the cycle and all of its descendants.
    """
    initial_walks = materialize(_init_walks(edges))
    leaves = initial_walks.join(_get_next_nodes(initial_walks), "node", "anti")
    parents = _propagate_sums(
        leaves, _get_parent_walks(initial_walks), measure_cols
    ).withColumn("own", struct(*measure_cols))
    walks = _run_pointer_jumping(materialize(parents), measure_cols)
    cycle_nodes = _find_cycle_nodes(walks)
    cycle_totals = (
        skew_join(
            _filter_active_walks(walks).select(col("next").alias("node"), "own"),
            cycle_nodes,
            ["node"],
        )
        .groupBy("loop")
        .agg(
            struct(*[F.sum(f"own.{name}").alias(name) for name in measure_cols]).alias(
                "whole"
            )
        )
    )
    return (
        walks.join(skew_join(cycle_nodes, cycle_totals, ["loop"]), "node", "left")
        .select(
            "node",
            *[coalesce(f"whole.{name}", name).alias(name) for name in measure_cols],
        )
        .unionByName(leaves.select("node", *measure_cols))
    )


def _filter_active_walks(walks: DataFrame) -> DataFrame:
    return walks.filter(isnotnull("next"))


def _get_next_nodes(walks: DataFrame) -> DataFrame:
    return walks.select(col("next").alias("node")).distinct()


def _get_parent_walks(walks: DataFrame) -> DataFrame:
    return walks.join(_get_next_nodes(walks), "node", "semi")


def _extend_walks(
    walks: DataFrame, next_walks: DataFrame, merge_exprs: Mapping[str, Column]
) -> DataFrame:
    """Extend each walk with the walk in ``next_walks`` that starts at its ``next`` node.

    ``merge_exprs`` can reference the joined walk as the struct ``ahead``, which is null if unmatched.
    """
    lookup_df = next_walks.select(
        col("node").alias("next"), struct(*merge_exprs).alias("ahead")
    )
    return (
        skew_join(walks, lookup_df, ["next"])
        .withColumns(dict(merge_exprs))
        .drop("ahead")
    )


def _init_walks(edges: DataFrame) -> DataFrame:
    """Initialize walks that track their ``last`` node, hop count (``steps``) and minimum node (``least``)."""
    initial_state = {
        "last": col("node"),
        "least": col("node"),
        "steps": lit(0).cast("bigint"),
    }
    return edges.withColumnRenamed("parent", "next").withColumns(initial_state)


def _step_merge_exprs() -> dict[str, Column]:
    return {
        "next": col("ahead.next"),
        "last": coalesce("ahead.last", "last"),
        "least": least("least", "ahead.least"),
        "steps": col("steps") + zeroifnull(col("ahead.steps") + 1),
    }


def _run_pointer_jumping(
    walks: DataFrame, measure_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply pointer jumping until every walk has terminated or is known to have entered a cycle.

    Convergence is detected when three counts over the active walks stop decreasing: the number of
    walks (all acyclic chains have terminated), of distinct ``next`` nodes (only cycle nodes
    remain), and of distinct ``least`` nodes (all nodes on a cycle share the same minimum).
    """
    previous_counts = None
    while True:
        walks = materialize(
            _propagate_sums(
                walks, _extend_walks(walks, walks, _step_merge_exprs()), measure_cols
            )
        )
        counts = (
            _filter_active_walks(walks)
            .agg(count("*"), count_distinct("next"), count_distinct("least"))
            .first()
        )
        if counts[0] == 0 or counts == previous_counts:
            return walks
        previous_counts = counts


def _propagate_sums(
    source_df: DataFrame, target_df: DataFrame, measure_cols: Sequence[str]
) -> DataFrame:
    """Add each source row's running sums to those of its ``next`` node in ``target_df``."""
    if not measure_cols:
        return target_df
    sums = struct(*[F.sum(name).alias(name) for name in measure_cols]).alias("received")
    incoming_sums = (
        _filter_active_walks(source_df).groupBy(col("next").alias("node")).agg(sums)
    )
    updated_sums = {
        name: col(name) + zeroifnull(f"received.{name}") for name in measure_cols
    }
    return (
        target_df.join(incoming_sums, "node", "left")
        .withColumns(updated_sums)
        .drop("received")
    )


def _find_cycle_nodes(walks: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's minimum node as ``loop``."""
    return _get_parent_walks(_filter_active_walks(walks)).select(
        "node", col("least").alias("loop")
    )
