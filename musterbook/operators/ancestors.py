"""Lowest common ancestor (LCA) queries on a ``node``/``parent`` edge table that may contain cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from musterbook.operators import forest
from musterbook.operators.joins import skew_join
from musterbook.workspace import materialize, stage

ENDPOINTS = ("one", "other")
# Paths of up to this many nodes are small enough to join onto every pair as arrays.
SHORT_PATH = 32


def find_lowest_common_ancestors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the LCA of nodes ``one`` and ``other`` as ``meeting``, with distances ``one_steps`` and ``other_steps``.

    The LCA is the first node on the ancestor path of ``one``, itself included, that is also on the
    path of ``other``; all three columns are null if there is none. Shallow hierarchies need only two
    joins to attach the full paths to each pair. Deeper ones fall back to binary lifting.
    """
    paths = forest.build_ancestor_paths(edges, give_up_beyond=SHORT_PATH)
    lca_df = (
        _lca_by_binary_lifting(edges, pairs)
        if paths is None
        else _lca_by_paths(paths, pairs)
    )
    return lca_df.select(
        *pairs.columns,
        "meeting",
        *[col(f"{end}_steps").cast("int") for end in ENDPOINTS],
    )


def _lca_by_paths(paths: DataFrame, pairs: DataFrame) -> DataFrame:
    distances = {
        f"{end}_steps": array_position(f"{end}_path", col("meeting")) - 1
        for end in ENDPOINTS
    }
    lca = get(array_intersect("one_path", "other_path"), 0)
    return (
        _join_on_endpoints(pairs, paths)
        .withColumn("meeting", lca)
        .withColumns(distances)
    )


def _lca_by_binary_lifting(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find LCAs treating each cycle node as a tree root; pairs spanning two trees of a cycle resolve on that cycle."""
    labelled_edges = stage(
        edges.join(forest.find_roots(edges).select("node", "loop"), "node")
    )
    trees = labelled_edges.select(
        "node", when(isnull("loop"), col("parent")).alias("parent")
    )
    positions = forest.find_roots(trees).drop("loop")
    positions = stage(
        skew_join(
            positions,
            _get_cycle_positions(labelled_edges.filter(isnotnull("loop"))),
            ["top"],
        )
    )
    lifted = _lift_to_common_ancestor(
        _join_on_endpoints(pairs, positions), _build_jump_tables(trees)
    )

    same_tree = col("one_top") == col("other_top")
    same_cycle = col("one_loop") == col("other_loop")
    steps_via_cycle = col("other_depth") + pmod(
        col("other_place") - col("one_place"), "one_length"
    )
    tree_exprs = {"meeting": col("one_at")} | {
        f"{end}_steps": col(f"{end}_climbed") for end in ENDPOINTS
    }
    cycle_exprs = {
        "meeting": col("one_top"),
        "one_steps": col("one_depth"),
        "other_steps": steps_via_cycle,
    }
    return lifted.withColumns(
        {
            name: when(same_tree, tree_exprs[name]).when(same_cycle, cycle_exprs[name])
            for name in tree_exprs
        }
    )


def _get_cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """Return each cycle node (``top``) with its cycle ID (``loop``), distance to that node (``place``) and cycle ``length``."""
    acyclic_edges = cycle_nodes.select(
        "node", when(col("node") != col("loop"), col("parent")).alias("parent")
    )
    positions = (
        forest.find_roots(acyclic_edges).drop("loop").toDF("top", "loop", "place")
    )
    return skew_join(
        positions, cycle_nodes.groupBy("loop").agg(count("*").alias("length")), ["loop"]
    )


def _build_jump_tables(trees: DataFrame) -> list[DataFrame]:
    """Build tables of each node's ancestor (``above``) at distance 1, 2, 4, ..., ending with an empty table."""
    jump_tables = [stage(trees.filter(isnotnull("parent")).toDF("node", "above"))]
    while not jump_tables[-1].isEmpty():
        doubled = skew_join(
            jump_tables[-1].toDF("node", "via"),
            jump_tables[-1].toDF("via", "above"),
            ["via"],
            "inner",
        )
        jump_tables.append(stage(doubled.drop("via")))
    return jump_tables


def _lift_to_common_ancestor(pairs: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """Lift both endpoints of each same-tree pair to their LCA, ``<end>_at``, with the distance in ``<end>_climbed``."""

    def lift(df: DataFrame, power: int, conditions: dict[str, Column]) -> DataFrame:
        updates = {}
        for end, should_lift in conditions.items():
            updates[f"{end}_at"] = when(should_lift, col(f"{end}_above")).otherwise(
                col(f"{end}_at")
            )
            updates[f"{end}_climbed"] = col(f"{end}_climbed") + when(
                should_lift, 1 << power
            ).otherwise(0)
        with_ancestors = _join_on_endpoints(df, strides[power], "_at")
        return materialize(
            with_ancestors.withColumns(updates).drop("one_above", "other_above")
        )

    for end in ENDPOINTS:
        pairs = pairs.withColumns({f"{end}_at": col(end), f"{end}_climbed": lit(0)})
    depth_diff = (
        col("one_depth")
        - col("one_climbed")
        - col("other_depth")
        + col("other_climbed")
    )
    descending_powers = range(len(strides) - 2, -1, -1)
    # Equalise the depths, lift both endpoints while their ancestors differ, then take the final step to the LCA.
    for power in descending_powers:
        pairs = lift(
            pairs,
            power,
            {"one": depth_diff >= 1 << power, "other": -depth_diff >= 1 << power},
        )
    for power in descending_powers:
        pairs = lift(
            pairs,
            power,
            dict.fromkeys(ENDPOINTS, col("one_above") != col("other_above")),
        )
    return lift(pairs, 0, dict.fromkeys(ENDPOINTS, col("one_at") != col("other_at")))


def _join_on_endpoints(
    pairs: DataFrame, node_attrs: DataFrame, suffix: str = ""
) -> DataFrame:
    """Join ``node_attrs`` on each endpoint, prefixing the added columns with the endpoint name."""
    for end in ENDPOINTS:
        names = [
            f"{end}{suffix}" if name == "node" else f"{end}_{name}"
            for name in node_attrs.columns
        ]
        pairs = skew_join(pairs, node_attrs.toDF(*names), [f"{end}{suffix}"])
    return pairs
