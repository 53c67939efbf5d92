"""Test the generic operators against brute-force results, including on skewed keys and deep hierarchies."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from musterbook.errors import MissingColumnError
from musterbook.operators import ancestors, columns, edit_distance, forest, ordering
from musterbook.operators.components import connected_components
from musterbook.operators.joins import first_per_key, skew_join
from musterbook.operators.runs import assign_consecutive_runs
from tests import by_hand
from tests.support import assert_same_rows, get_final_plan, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_insert_column_respects_position_and_drop_rejects_missing_columns(spark):
    df = create_df(spark, [], a="int", c="int").withColumnRenamed("c", "c.d")
    assert columns.insert_column(df, "b", lit(1), after="a").columns == [
        "a",
        "b",
        "c.d",
    ]
    with pytest.raises(MissingColumnError, match="x, y"):
        columns.drop_columns(df, "a", "x", "y")


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, [(1,), (None,), (0,)], key="int")
    lookup_df = create_df(spark, [(1, "one"), (None, "none")], key="int", word="string")
    assert_same_rows(
        skew_join(df, lookup_df, ["key"]), [(1, "one"), (None, None), (0, None)]
    )
    assert_same_rows(skew_join(df, lookup_df, ["key"], "anti"), [(None,), (0,)])
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], "inner", nulls_match=True),
        [(1, "one"), (None, "none")],
    )


def test_skew_join_with_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_conf):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("id"), F.sum("count")
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_first_per_key_keeps_first_row_with_null_value(spark):
    df = create_df(
        spark,
        [("a", 2, "filled"), ("a", 1, None)],
        key="string",
        line="int",
        value="string",
    )
    assert_same_rows(first_per_key(df, ["key"], "line"), [("a", 1, None)])


def test_row_numbers_and_lag_on_range_partitioned_skewed_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", None, f"g{line % 400}"]), rng.randrange(50), line)
        for line in range(4000)
    ]
    group_sizes = Counter(row[0] for row in rows)
    row_numbers = Counter()
    previous_lines = {}
    expected = []
    for group, value, line in sorted(rows, key=lambda row: row[1:]):
        row_numbers[group] += 1
        expected.append(
            (
                group,
                value,
                line,
                row_numbers[group],
                group_sizes[group],
                previous_lines.get(group),
            )
        )
        previous_lines[group] = line
    df = create_df(spark, rows, group="string", value="int", line="int")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.add_row_numbers(df, ["group"], ["value", "line"])
        assert "_range" in get_final_plan(numbered_df)
        assert_same_rows(numbered_df, [row[:5] for row in expected])
        lagged_df = ordering.with_lag(
            df, ["group"], ["value", "line"], "line", "before"
        )
        assert_same_rows(lagged_df, [(*row[:3], row[5]) for row in expected])


def test_line_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(2).sample(range(10_000), 1000)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.sort_with_line_numbers(
            create_df(spark, zip(values), value="int"), ["value"]
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert numbered_df.collect() == list(enumerate(sorted(values), start=1))


def test_consecutive_runs_span_block_boundaries(spark):
    rng = random.Random(3)
    values = {
        line: rng.choice(["a"] * 12 + ["b", None])
        for line in range(-40, 300)
        if rng.random() < 0.97
    }

    def find_boundary(line: int, step: int) -> int:
        return (
            find_boundary(line + step, step)
            if values[line] and values.get(line + step) == values[line]
            else line
        )

    runs_df = assign_consecutive_runs(
        create_df(spark, values.items(), line="bigint", value="string"),
        "value",
        "line",
        block_rows=4,
    )
    assert_same_rows(
        runs_df,
        [
            (line, value, find_boundary(line, -1), find_boundary(line, 1))
            for line, value in values.items()
        ],
    )


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Return a parent map with a deep chain, a long cycle with a long tail, a self-loop, an orphan and random branches."""
    rng = random.Random(4)
    edges = (
        {0: None, 300: 300, 301: -1}
        | {node: node - 1 for node in [*range(1, 100), *range(101, 200)]}
        | {100: 136}
    )
    edges |= {
        node: rng.choice([0, 300, 301, rng.randrange(200), node - 1, node + 1])
        for node in range(400, 600)
    }
    random_ids = dict(zip(edges, rng.sample(range(1000), len(edges))))
    return {
        random_ids[node]: random_ids.get(parent, parent and -1)
        for node, parent in edges.items()
    }


def expected_ancestor_path(node: int, parents: dict) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_ancestor_paths_stop_at_root_missing_parent_or_cycle(spark, parents):
    paths_df = forest.build_ancestor_paths(
        create_df(spark, parents.items(), node="int", parent="int")
    )
    assert_same_rows(
        paths_df, [(node, expected_ancestor_path(node, parents)) for node in parents]
    )


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_ancestor_labels_follow_cycles_up_to_requested_length(spark, parents, length):
    def expected_labels(node: int, remaining: int) -> list[int]:
        return (
            [node, *expected_labels(parents[node], remaining - 1)]
            if remaining and node in parents
            else []
        )

    edges_df = create_df(spark, parents.items(), node="int", parent="int")
    assert_same_rows(
        forest.collect_ancestor_labels(edges_df, "node", length),
        [(node, expected_labels(node, length)) for node in parents],
    )


def test_find_roots_distinguishes_cycle_members_from_descendants(spark, parents):
    expected = []
    for node in parents:
        path = expected_ancestor_path(node, parents)
        next_parent = parents[path[-1]]
        cycle_id = min(path) if next_parent == node else None
        expected.append(
            (node, None, None, cycle_id)
            if next_parent in path
            else (node, path[-1], len(path) - 1, None)
        )
    assert_same_rows(
        forest.find_roots(create_df(spark, parents.items(), node="int", parent="int")),
        expected,
    )


def test_subtree_totals_count_each_node_once(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(expected_ancestor_path(node, parents), node))
    edges_df = create_df(
        spark, parents.items(), node="bigint", parent="bigint"
    ).withColumn("weight", col("node"))
    assert_same_rows(forest.aggregate_subtrees(edges_df, ["weight"]), totals.items())


@pytest.mark.parametrize("short_path", [2, 1000], ids=["by_climbing", "by_paths"])
def test_finds_lowest_common_ancestors_in_trees_and_cycles(
    spark, parents, monkeypatch, short_path
):
    monkeypatch.setattr(ancestors, "SHORT_PATH", short_path)
    rng = random.Random(8)
    paths = {node: expected_ancestor_path(node, parents) for node in parents} | {
        None: []
    }
    pairs = [(node, node) for node in paths] + [
        tuple(rng.choices(list(paths), k=2)) for _ in range(3000)
    ]
    expected = []
    for left, right in pairs:
        common_ancestor = next(
            (node for node in paths[left] if node in paths[right]), None
        )
        distances = [
            None if common_ancestor is None else paths[node].index(common_ancestor)
            for node in (left, right)
        ]
        expected.append((left, right, common_ancestor, *distances))
    edges_df = create_df(spark, parents.items(), node="int", parent="int")
    assert_same_rows(
        ancestors.find_lowest_common_ancestors(
            edges_df, create_df(spark, pairs, one="int", other="int")
        ),
        expected,
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, node) for node in range(300, 500))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        create_df(spark, edges, one="int", other="int"), "one", "other"
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def generate_misspellings(rng: random.Random, count: int) -> list[str]:
    """Generate variants of a few strings, above and below the length threshold at which signatures change."""
    base_rng = random.Random(0)
    lengths = [
        1,
        3,
        8,
        edit_distance.SHORT_TEXT_LENGTH - 1,
        edit_distance.SHORT_TEXT_LENGTH + 1,
        90,
    ]
    originals = ["".join(base_rng.choices("abé😀 ", k=length)) for length in lengths]
    texts = set()
    for text in rng.choices(originals, k=count):
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "😀"])
                + text[position + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts - {""})


def test_finds_all_pairs_one_edit_apart(spark):
    texts = generate_misspellings(random.Random(6), 150)
    pairs_df = edit_distance.pairs_one_edit_apart(
        create_df(spark, zip(texts), name="string"), "name"
    )
    expected = [
        (a, b)
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) < 2 and by_hand.edit_distance(a, b) == 1
    ]
    assert_same_rows(pairs_df.select("a.name", col("b.name").alias("other")), expected)


def test_finds_all_pairs_within_two_edits_per_group(spark):
    rng = random.Random(7)
    probes, references = (
        [(rng.choice([1, 1, 1, 2]), text) for text in generate_misspellings(rng, 120)]
        for _ in range(2)
    )
    candidate_pairs = [
        (a, b)
        for unit_a, a in probes
        for unit_b, b in references
        if unit_a == unit_b and abs(len(a) - len(b)) < 3
    ]
    distances = [(a, b, by_hand.edit_distance(a, b)) for a, b in candidate_pairs]
    input_dfs = (
        create_df(spark, rows, unit="int", name="string")
        for rows in (probes, references)
    )
    pairs_df = edit_distance.pairs_within_two_edits(*input_dfs, ["unit"], "name")
    actual_df = pairs_df.select("a.name", col("b.name").alias("other"), "edits")
    assert_same_rows(actual_df, [row for row in distances if row[2] <= 2])
