"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split. The pieces are hash-partitioned into
bounded-size shards, each with a representative mix of lengths, and every shard is packed longest piece
first. Only token counts are shuffled; the texts are not moved until the sequences are built.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from musterbook.errors import SetupError
from musterbook.llm.frames import DOCUMENT_KEY, hash_block_id, select_keyed_texts
from musterbook.llm.tasks import map_columns, map_rows, iter_slices
from musterbook.llm.tokens import Tokenizer, read_vocabulary
from musterbook.operators.joins import skew_join
from musterbook.workspace import stage

# Cost in tokens of each allowed sequence length: a fixed overhead, the length and a quadratic attention term.
BIN_COSTS = {
    length: 256 + length + length**2 / 65_536
    for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_SCHEMA = "doc_id bigint, checksum int, first_token bigint, n_tokens bigint"
_PLACEMENT_SCHEMA = (
    "bin_id bigint, bin_offset bigint, bin_tokens bigint, capacity bigint"
)


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = BIN_COSTS,
    vocabulary_path: str | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Return the packing plan: one row per document piece, with its bin placement.

    A piece is the ``n_tokens`` tokens starting at ``first_token`` in the text keyed by ``doc_id`` and ``checksum``.
    It is placed at ``bin_offset`` in bin ``bin_id``, which uses ``bin_tokens`` of its ``capacity``.
    ``costs`` maps each allowed sequence length to its cost. A shard of ``shard_pieces`` pieces fills
    hundreds of bins, so its final, partially filled bin adds little padding.

    A null or empty text produces one row with zero tokens and a null placement. Duplicate rows are each packed,
    ties in length are broken by id with nulls first, and other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise SetupError(
            "packing needs at least one sequence length, and only positive ones"
        )
    max_length = max(costs)
    token_counts = stage(_count_tokens(docs, read_vocabulary(vocabulary_path)))
    piece_starts = sequence(
        lit(0).cast("bigint"), greatest(col("tokens") - 1, lit(0)), lit(max_length)
    )
    pieces = token_counts.withColumn("first_token", explode(piece_starts)).select(
        *DOCUMENT_KEY,
        "first_token",
        least(col("tokens") - col("first_token"), lit(max_length)).alias("n_tokens"),
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shards(rows):
        for shard_id, shard_rows in groupby(rows, itemgetter(-1)):
            shard_rows = [row[:-1] for row in shard_rows]
            placements = best_fit([row[-1] for row in shard_rows if row[-1]], costs)
            for row, (bin_idx, *placement) in zip(shard_rows, placements):
                yield *row, bin_idx * n_shards + shard_id, *placement
            for row in shard_rows[len(placements) :]:
                yield *row, None, None, None, None

    partitioned = pieces.withColumn(
        "shard", hash_block_id(n_shards, *DOCUMENT_KEY, "first_token")
    ).repartition("shard")
    sorted_pieces = partitioned.sortWithinPartitions(
        "shard", desc("n_tokens"), *DOCUMENT_KEY, "first_token"
    )
    return map_rows(sorted_pieces, pack_shards, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}")


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int, int]]:
    """Pack ``sizes``, given in descending order, and return (bin index, offset, final bin load, capacity) for each.

    Each item goes into the open bin that would have the least space left. If none fits, a new bin is opened
    with the lowest cost per token among the lengths that fit the item. Finally, each bin is shrunk to the
    cheapest length that fits its load.
    """
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins, bin_loads, placements = [], [], []
    for size in sizes:
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_idx)
        else:
            free_space, bin_idx = next(
                length for length in lengths_by_unit_cost if length >= size
            ), len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    capacities = [
        next(length for length in lengths_by_cost if length >= load)
        for load in bin_loads
    ]
    return [
        (bin_idx, offset, bin_loads[bin_idx], capacities[bin_idx])
        for bin_idx, offset in placements
    ]


def build_sequences(
    docs: DataFrame, plan: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Build sequences from a ``pack_documents`` plan: ``bin_id``, ``capacity``, unpadded ``token_ids`` and ``pieces``.

    ``pieces`` lists each piece's starting ``bin_offset`` and its ``doc_id``, for building attention masks.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def tokenize_and_split(rows):
        tokenizer = Tokenizer(vocabulary)
        for text, pieces in rows:
            tokens = tokenizer.encode(text)
            for start, size, *placement in pieces:
                yield *placement, tokens[start : start + size]

    piece_spec = array(
        "first_token", "n_tokens", "bin_id", "capacity", "bin_offset", "doc_id"
    )
    pieces_by_doc = (
        plan.dropna(subset="bin_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(piece_spec).alias("pieces"))
    )
    texts = skew_join(
        select_keyed_texts(docs).dropDuplicates(DOCUMENT_KEY),
        pieces_by_doc,
        DOCUMENT_KEY,
        "inner",
        nulls_match=True,
    )
    schema = "bin_id bigint, capacity bigint, bin_offset bigint, doc_id bigint, token_ids array<int>"
    tokenized = map_rows(
        texts.select(col("text").cast("binary"), "pieces"), tokenize_and_split, schema
    )
    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "doc_id", "token_ids"))
    )
    return tokenized.groupBy("bin_id", "capacity").agg(
        flatten(sorted_pieces.token_ids).alias("token_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    def count_tokens(batches):
        tokenizer = Tokenizer(vocabulary)
        for batch, texts in iter_slices(batches):
            yield batch["doc_id"], batch["checksum"], tokenizer.count(texts)

    return map_columns(
        select_keyed_texts(docs),
        count_tokens,
        "doc_id bigint, checksum int, tokens bigint",
    )
