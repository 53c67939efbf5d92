"""Test dual-tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from musterbook.llm.cover_tree import CoverTree, DualTreeSearch
from musterbook.llm.search import top_inner_products
from tests.support import assert_same_rows


def brute_force_search(queries: dict, rows: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, row)), row_id)
            for row_id, row in rows.items()
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(top_k, start=1)
        ]
    return results


def generate_clustered_vectors(count: int, dim: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    return np.floor(
        rng.normal(0, 50, (12, dim))[rng.integers(12, size=count)]
        + rng.normal(0, cluster_std, (count, dim))
    )


def test_nodes_cover_their_points_and_children_partition_them():
    tree = CoverTree(generate_clustered_vectors(500, 4, 5))
    for node, members in enumerate(tree.members):
        assert (
            np.linalg.norm(
                tree.points[members] - tree.points[tree.centre[node]], axis=1
            ).max()
            <= tree.radius[node]
        )
        children = [
            tree.members[child] for child in tree.children(np.array([node]))
        ] or [members[:1]]
        assert children[0][0] == members[0] and sorted(
            np.concatenate(children)
        ) == sorted(members)


@pytest.mark.parametrize(
    ("width", "spread", "factor"),
    [(2, 0.4, 1), (3, 6, 1), (32, 60, 1), (3, 2, 4_000_001)],
)
def test_search_is_exact_with_ties_and_beyond_double_precision(width, spread, factor):
    points = generate_clustered_vectors(600, width, spread) * factor
    ids = np.random.default_rng(0).permutation(600)
    search = DualTreeSearch(ids[:120], points[:120], ids, points, 5)
    expected = brute_force_search(
        dict(zip(ids[:120], points[:120])), dict(zip(ids, points)), 5
    )
    assert list(zip(*search.run())) == [
        (query_id, row_id, score) for query_id, _, row_id, score in expected
    ]


def test_search_prunes_most_pairs_on_clustered_data():
    points = generate_clustered_vectors(4000, 3, 3)
    search = DualTreeSearch(np.arange(400), points[:400], np.arange(4000), points, 5)
    search.run()
    assert search.pairs_scored < 0.25 * 400 * 4000


def test_merges_blocks_exactly_and_ignores_invalid_vectors(spark):
    vectors = {
        vec_id: (row / 64).tolist()
        for vec_id, row in enumerate(generate_clustered_vectors(300, 4, 1))
    }
    vectors |= {300: [], 301: [1.0], 310: [0.0] * 4, 311: [-0.001] * 5}
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0] * 4),
    ]
    rows = [*vectors.items(), *invalid_rows, (10, vectors[10]), (301, [2.0])]
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS row_block")
    quantized = {
        vec_id: [math.floor(256 * x) for x in vec] for vec_id, vec in vectors.items()
    }
    expected = brute_force_search(
        {vec_id: vec for vec_id, vec in quantized.items() if vec_id % 10 == 0},
        quantized,
        5,
    )
    assert_same_rows(
        top_inner_products(df.filter("vec_id % 10 = 0"), df, block_values=400), expected
    )
    small_df = df.filter("vec_id < 3")
    assert top_inner_products(small_df, small_df).count() == 6
