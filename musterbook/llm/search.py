"""Exact top-k search by inner product.

Query and corpus vectors are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
A dual-tree search runs on each pair of query and corpus blocks and returns at most k results per
query. Spark then merges these partial results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
)

from musterbook.llm.arrays import segment_ids, concat_ranges
from musterbook.llm.cover_tree import DualTreeSearch
from musterbook.llm.frames import hash_block_id
from musterbook.session import get_shuffle_partitions

_TILE_KEY = ["query_block", "row_block"]
# Clipping bound: far above any 64-bit score, but small enough for squares to stay finite.
_MAX_COMPONENT = 1e100
# Per-row overhead in a tree, measured in vector components.
_ROW_OVERHEAD = 16


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` corpus vectors for each query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to floor(``scale`` * x), and
    the score is the integer inner product, clamped to 64 bits. Ties are broken by the smaller id, and a
    query never matches its own id. A block holds at most roughly ``block_values`` components.

    Rows with a null id, a null vector or a null or non-finite component are excluded. Shorter vectors
    are zero-padded. For duplicate ids, the lexicographically smallest vector is used.
    Other columns are ignored.
    """
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    total_size = F.sum(size("embedding") + _ROW_OVERHEAD)
    query_size, corpus_size = (
        df.agg(total_size).first()[0] or 1 for df in (queries, corpus)
    )
    n_partitions = get_shuffle_partitions(corpus.sparkSession)
    # Each side is replicated once per block of the other, so use the largest blocks that keep every task busy.
    n_query_blocks = math.ceil(query_size / block_values)
    n_corpus_blocks = math.ceil(
        max(
            corpus_size / block_values,
            min(n_partitions / n_query_blocks, 8 * corpus_size / block_values),
        )
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        other_block_ids = explode(
            sequence(lit(0).cast("bigint"), lit(n_other_blocks - 1))
        )
        tiles = df.withColumn(block_col, hash_block_id(n_blocks, "vec_id")).withColumn(
            other_block_col, other_block_ids
        )
        return tiles.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)

    def search_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        results = [np.empty(0, np.int64)] * 3
        if query_block.num_rows and corpus_block.num_rows:
            dim = max(
                pc.max(pc.list_value_length(block["embedding"])).as_py()
                for block in (query_block, corpus_block)
            )
            results = DualTreeSearch(
                *_quantize(query_block, dim, scale),
                *_quantize(corpus_block, dim, scale),
                k,
            ).run()
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    candidates = (
        group_by_tile(
            queries, "query_block", n_query_blocks, "row_block", n_corpus_blocks
        )
        .cogroup(
            group_by_tile(
                corpus, "row_block", n_corpus_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite)
    return valid_vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("embedding"),
    )


def _quantize(block: pa.Table, dim: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct ids and their vectors, quantized to integer values."""
    ids = block["vec_id"].to_numpy()
    lengths = pc.list_value_length(block["embedding"]).to_numpy()
    components = pc.list_flatten(block["embedding"]).to_numpy().astype(np.float64)
    vectors = np.zeros((len(ids), dim))
    components = components.clip(-_MAX_COMPONENT, _MAX_COMPONENT)
    vectors[segment_ids(lengths), concat_ranges(0, lengths)] = np.floor(
        scale * components
    )
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    sort_order = np.lexsort([*vectors.T[::-1], ids])
    ids, first_idx = np.unique(ids[sort_order], return_index=True)
    return ids, vectors[sort_order[first_idx]]
