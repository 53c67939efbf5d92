"""Near-duplicate clustering with circulant MinHash, LSH banding, exact verification and connected components.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first.
The minimum id in each LSH bucket is its hub, and all buckets with the same hub form a neighbourhood,
which therefore contains every candidate pair from those buckets. Neighbourhoods are verified in
bounded-size blocks that emit at most one edge per member.

These blocks alone connect a large cluster of near duplicates in linear time. If a multi-block
neighbourhood still has several components, an edge may have been missed between two blocks. Matching
sets must share one of their rarest shingles (prefix filtering), so those members are rebucketed by
these shingles. Members outside each new neighbourhood's largest component are then compared with all its blocks.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from musterbook.llm.arrays import find_sorted, offsets, segment_ids, concat_ranges
from musterbook.llm.frames import (
    hash_block_id,
    stage_and_clean_shuffle,
    unique_column_name,
)
from musterbook.llm.minhash import (
    CirculantMinHash,
    Similarity,
    cluster_by_exact_jaccard,
    hash_shingle_sets,
)
from musterbook.llm.tasks import as_bytes, map_texts, select_id_and_text, map_rows
from musterbook.operators.components import connected_components
from musterbook.operators.joins import skew_join
from musterbook.session import get_shuffle_partitions

# A document takes one slot in a block per this many shingles, and always at least one.
_SHINGLES_PER_SLOT = 1024
_BLOCK_KEY = ["hub", "block"]
_TILE_KEY = [*_BLOCK_KEY, "stray_block"]
_BLOCK_COUNT_SCHEMA = "hub bigint, block bigint, bucket bigint, sets bigint"
_ENTRY_SCHEMA = "doc_id bigint, component_id bigint, n_shingles bigint, bucket bigint"


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, block_slots: int = 400
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``kept`` flag.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    counts as a single shingle. A null or blank text has no shingles and matches nothing.
    Rows with the same id are treated as one document and can match through any of their texts. Rows with
    a null id are not clustered: they have no component and are kept. Other columns are ignored.
    """
    similarity = similarity or Similarity()
    sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = stage_and_clean_shuffle(
        map_texts(docs, CirculantMinHash(similarity).sketch, sketch_schema)
    )
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    canonical_ids = valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("other"))
    duplicates = skew_join(
        valid_sketches.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
    )
    duplicates = stage_and_clean_shuffle(
        duplicates.filter(col("doc_id") != col("other"))
    )
    unique_sketches = valid_sketches.join(duplicates, ["doc_id", "digest"], "anti")
    bucket_entries = unique_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = _build_neighbourhoods(
        bucket_entries, count("*") > 1, select_id_and_text(docs), block_slots
    )
    edges = _verify(_assign_blocks(members), similarity).unionByName(
        duplicates.drop("digest")
    )
    components = connected_components(edges, "doc_id", "other")
    clustered = _with_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    unresolved = _get_unresolved_members(
        _with_component(members.filter(col("blocks") > 1), "doc_id", components)
    )
    if not unresolved.isEmpty():
        texts = unresolved.select("doc_id", "text", "component_id")
        candidates = _build_neighbourhoods(
            _select_prefix_shingles(unresolved, similarity),
            _has_multiple_components(),
            texts,
            block_slots,
        )
        cross_edges = _verify(
            _pair_unmatched_blocks(candidates, block_slots), similarity
        )
        clustered = _with_component(
            clustered,
            "component_id",
            connected_components(cross_edges, "doc_id", "other"),
        )
    return clustered.select(
        "doc_id",
        "n_shingles",
        "component_id",
        equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Drop near duplicates, preserving all columns. For rows with the same id, keep the one whose text sorts first."""
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    row_number_col = unique_column_name(docs, "turn")
    ranked = docs.join(duplicate_ids, "doc_id", "anti").withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))),
    )
    return ranked.filter((col(row_number_col) == 1) | isnull("doc_id")).to(docs.schema)


def _build_neighbourhoods(
    bucket_entries: DataFrame, bucket_filter: Column, texts: DataFrame, block_slots: int
) -> DataFrame:
    """Return ``texts`` for each ``hub`` and its members, with slots per member (``places``) and ``blocks`` per hub.

    ``bucket_entries`` maps documents to buckets, and the aggregate ``bucket_filter`` selects the buckets to verify.
    """
    hubs = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), bucket_filter.alias("matters"))
        .filter("matters")
    )
    members = (
        skew_join(bucket_entries, hubs, ["bucket"], "inner")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )
    members = stage_and_clean_shuffle(members).withColumn(
        "places", ceil(col("n_shingles") / _SHINGLES_PER_SLOT)
    )
    block_counts = members.groupBy("hub").agg(
        ceil(F.sum("places") / block_slots).alias("blocks")
    )
    memberships = collect_list(struct("hub", "n_shingles", "places", "blocks")).alias(
        "seats"
    )
    candidates = (
        skew_join(members, block_counts, ["hub"], "inner")
        .groupBy("doc_id")
        .agg(memberships)
    )
    return stage_and_clean_shuffle(texts.join(candidates, "doc_id")).select(
        *texts.columns, inline("seats")
    )


def _has_multiple_components() -> Column:
    return F.min("component_id") < F.max("component_id")


def _get_unresolved_members(multi_block_members: DataFrame) -> DataFrame:
    """Return each member of a multi-component neighbourhood once, with its ``block`` in the largest such neighbourhood.

    ``smallest`` is the minimum shingle set size across all such neighbourhoods that the member belongs to.
    """
    hubs = multi_block_members.groupBy("hub").agg(
        F.min("n_shingles").alias("smallest"),
        _has_multiple_components().alias("is_split"),
    )
    members = skew_join(multi_block_members, hubs.filter("is_split"), ["hub"], "inner")
    doc_cols = ["doc_id", "component_id", "n_shingles", "text"]
    largest_hub = F.max(struct("blocks", "hub"))
    assigned = members.groupBy(*doc_cols).agg(
        F.min("smallest").alias("smallest"), largest_hub.alias("seat")
    )
    return stage_and_clean_shuffle(
        assigned.select(*doc_cols, "smallest", "seat.*").withColumn(
            "block", _assigned_block_id("blocks")
        )
    )


def _select_prefix_shingles(unresolved: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's rarest shingles as ``bucket``, taking enough that the rest cannot reach the threshold.

    Members of a block share most of their shingles, so frequencies are counted and looked up once per block.
    """
    member_cols = ["doc_id", "component_id", "n_shingles"]

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = hash_shingle_sets(
            as_bytes(block["text"]), similarity.shingle_words
        )
        return np.concatenate(shingle_sets).view(np.int64), np.array(
            [len(shingles) for shingles in shingle_sets]
        )

    def count_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(extract_shingles(block)[0], return_counts=True)
        key_columns = {
            name: pa.repeat(value, len(counts)) for name, value in zip(_BLOCK_KEY, key)
        }
        return pa.table({**key_columns, "bucket": shingles, "sets": counts})

    def select_rarest(block: pa.Table, totals: pa.Table) -> pa.Table:
        (shingles, sizes), totals = extract_shingles(block), totals.sort_by("bucket")
        counts = np.append(totals["total"].to_numpy(), 1)[
            find_sorted(totals["bucket"].to_numpy(), shingles)
        ]
        doc_idx = segment_ids(sizes)
        prefix_sizes = np.minimum(sizes, block["enough"].to_numpy())
        prefix_idx = np.lexsort((shingles, counts, doc_idx))[
            concat_ranges(offsets(sizes)[:-1], prefix_sizes)
        ]
        shared_idx = prefix_idx[counts[prefix_idx] > 1]
        return (
            block.select(member_cols)
            .take(doc_idx[shared_idx])
            .append_column("bucket", pa.array(shingles[shared_idx]))
        )

    size = col("n_shingles")
    threshold = similarity.threshold
    min_overlap = floor(
        greatest(
            threshold * size, threshold / (1 + threshold) * (size + col("smallest"))
        )
    )
    blocks = unresolved.withColumn("enough", size - min_overlap + 1).groupBy(
        *_BLOCK_KEY
    )
    partial_counts = stage_and_clean_shuffle(
        blocks.applyInArrow(count_shingles, _BLOCK_COUNT_SCHEMA)
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("sets").alias("total"))
        .filter(col("total") > 1)
    )
    cogrouped = blocks.cogroup(
        skew_join(partial_counts, totals, ["bucket"], "inner").groupBy(*_BLOCK_KEY)
    )
    return stage_and_clean_shuffle(cogrouped.applyInArrow(select_rarest, _ENTRY_SCHEMA))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its neighbourhood, and replicate the hub to every block."""
    block_ids = when(col("doc_id") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_assigned_block_id("blocks"))
    )
    return members.select(
        "hub",
        explode(block_ids).alias("block"),
        lit(0).alias("stray_block"),
        "doc_id",
        "text",
    )


def _pair_unmatched_blocks(members: DataFrame, block_slots: int) -> DataFrame:
    """Pair each block of members outside the largest component with every block, using component ids as ``doc_id``."""
    component_sizes = members.groupBy("hub", "component_id").agg(
        F.sum("places").alias("places")
    )
    hubs = component_sizes.groupBy("hub").agg(
        F.max(struct("places", "component_id")).component_id.alias("main"),
        ceil((F.sum("places") - F.max("places")) / block_slots).alias("stray_blocks"),
    )
    members = skew_join(members, hubs, ["hub"], "inner")
    unmatched = members.filter(col("component_id") != col("main"))
    member_tiles = members.withColumn(
        "stray_block", explode(_all_block_ids("stray_blocks"))
    ).withColumn("block", _assigned_block_id("blocks"))
    unmatched_tiles = unmatched.withColumn(
        "block", explode(_all_block_ids("blocks"))
    ).withColumn("stray_block", _assigned_block_id("stray_blocks"))
    tiles = member_tiles.unionByName(
        unmatched_tiles.filter(col("block") != _assigned_block_id("blocks"))
    )
    return tiles.select(*_TILE_KEY, col("component_id").alias("doc_id"), "text")


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _assigned_block_id(block_count_col: str) -> Column:
    return hash_block_id(col(block_count_col), "hub", "doc_id")


def _verify(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity, and link each ``doc_id`` to its cluster's minimum id (``other``)."""

    def cluster_tiles(rows):
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            members = [
                (doc_id, text)
                for *_, doc_id, text in tile
                if text and not text.isspace()
            ]
            if len(members) > 1:
                ids, texts = zip(*members)
                root_ids = [
                    ids[root_idx]
                    for root_idx in cluster_by_exact_jaccard(texts, similarity)
                ]
                yield from {
                    (doc_id, root_id)
                    for doc_id, root_id in zip(ids, root_ids)
                    if doc_id != root_id
                }

    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "doc_id")
    texts = partitioned.select(*_TILE_KEY, "doc_id", col("text").cast("binary"))
    return map_rows(texts, cluster_tiles, "doc_id bigint, other bigint")


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    labelled = skew_join(df, components.toDF(node_col, "least"), [node_col])
    return labelled.withColumn("component_id", coalesce("least", node_col)).drop(
        "least"
    )
