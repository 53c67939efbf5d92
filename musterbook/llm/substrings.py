"""Exact substring deduplication: use suffix arrays to remove every long byte string that occurs more than once.

A suffix array of the whole corpus does not fit on one machine, so windows are partitioned by content. A window's
anchor is its minimizer (the substring with the lowest hash), and consecutive windows with the same anchor form a piece.
Identical windows have identical anchors, so only pieces that share an anchor need to be sorted together, and duplicate
pieces only once. Each task sorts the suffixes of its pieces column by column (see ``bwt``).

A hot anchor with too many distinct pieces, such as one at the boundary of a widely quoted passage, is split
by repartitioning its windows on longer anchors, and finally on the whole window.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    shiftleft,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from musterbook import filesystem
from musterbook.llm import bwt
from musterbook.llm.arrays import mix64, offsets
from musterbook.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    let,
    stage_and_clean_shuffle,
)
from musterbook.llm.tasks import Texts, map_columns, map_rows, iter_slices
from musterbook.operators.joins import skew_join
from musterbook.session import get_shuffle_partitions
from musterbook.workspace import get_shared_folder

# A string starts at byte offset ``origin`` in its document; ``start`` and ``end`` are also relative to the document.
_STRING_KEY = [*DOCUMENT_KEY, "origin"]
_SPAN_SCHEMA = "doc_id bigint, checksum int, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
# Anchor lengths to try in order, as fractions of the window size.
_ANCHOR_SHARES = (0.45, 0.92, 1.0)
# An anchor is split if its distinct pieces would fill more than this fraction of one suffix array.
_HOT_ANCHOR_FRACTION = 0.25
_WINDOWS_PER_BATCH = 1 << 15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    pieces_per_array: int = 2048,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and remaining bytes (``kept``).

    A UTF-8 byte is removed if a substring of ``min_bytes`` covering it also occurs elsewhere, in the
    same text or another, so no copy is retained. A span may split a multi-byte character, so ``kept`` is
    binary. Each suffix array covers about ``pieces_per_array`` pieces. Its files are written to the shared
    folder, or to ``scratch_dir`` if given, which must be accessible to the executors.

    A null text is treated as empty. Duplicate rows count as repeats, a null id is treated like any
    other id, and other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_path = filesystem.qualify_path(
        spark, scratch_dir or get_shared_folder(spark)
    )
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    )
    anchor_sizes = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _ANCHOR_SHARES}
    )
    spans = _find_duplicate_spans(
        texts.withColumn("origin", lit(0)),
        min_bytes,
        anchor_sizes,
        pieces_per_array,
        scratch_path,
    )
    # Pack start with length: the JVM hashes a long by XORing its halves, so start and end would collide in the set.
    packed_span = shiftleft(col("start").cast("bigint"), 32) + (
        col("end") - col("start")
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(packed_span).alias("spans")
    )
    texts_with_spans = skew_join(texts, spans_by_doc, DOCUMENT_KEY, nulls_match=True)
    return map_rows(
        texts_with_spans.select("doc_id", "text", "spans"), _cut_out, _RESULT_SCHEMA
    )


def split_by_anchor(
    texts: Texts, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Split ``texts`` into pieces, and return each piece's text index, start, end, anchor hash and content hash."""
    data = b"".join(texts)
    text_offsets = offsets([len(text) for text in texts])
    batch_results = [(np.empty(0, np.int64),) * 2]
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        anchor_starts = offset + _find_anchor_positions(
            data[offset : offset + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            anchor_size,
        )
        is_piece_start = np.append(
            not offset or anchor_starts[0] != batch_results[-1][1][-1],
            anchor_starts[1:] != anchor_starts[:-1],
        )
        is_piece_start[
            text_offsets[
                slice(
                    *np.searchsorted(
                        text_offsets, [offset, offset + len(anchor_starts)]
                    )
                )
            ]
            - offset
        ] = True
        batch_results.append(
            (offset + np.flatnonzero(is_piece_start), anchor_starts[is_piece_start])
        )
    starts, anchor_starts = map(np.concatenate, zip(*batch_results))
    text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:] + window_size - 1, text_offsets[text_idx + 1]
    )
    text_idx, starts, ends, anchor_starts = (
        values[ends - starts >= window_size]
        for values in (text_idx, starts, ends, anchor_starts)
    )

    def hash_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        digests = [
            xxh3_64_intdigest(data[start:end])
            for start, end in zip(range_starts.tolist(), range_ends.tolist())
        ]
        return np.array(digests, np.uint64).view(np.int64)

    spans = starts - text_offsets[text_idx], ends - text_offsets[text_idx]
    return (
        text_idx,
        *spans,
        hash_ranges(anchor_starts, anchor_starts + anchor_size),
        hash_ranges(starts, ends),
    )


def _find_anchor_positions(
    data: bytes, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the offset of each window's minimizer: its leftmost lowest-hash substring of ``anchor_size`` bytes."""
    byte_hashes = _BYTE_HASHES.take(np.frombuffer(data, np.uint8))
    hashes = _rolling_reduce(
        byte_hashes,
        anchor_size,
        lambda left, right: (left ^ (left >> 15)) * np.uint32(0x2C1B3C6D) + right,
    )
    sort_keys = (hashes.astype(np.int64) << 24) | np.arange(len(hashes))
    return (
        _rolling_reduce(sort_keys, window_size - anchor_size + 1, np.minimum) & 0xFFFFFF
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_duplicate_spans(
    strings: DataFrame,
    window_size: int,
    anchor_sizes: list[int],
    pieces_per_array: int,
    scratch_path: str,
) -> DataFrame:
    """Return spans that together cover all repeated windows in ``strings``."""
    pieces = stage_and_clean_shuffle(
        _split_into_pieces(strings, window_size, anchor_sizes[0])
    )
    repeated_anchors = pieces.groupBy("anchor").count().filter(col("count") > 1)
    candidates = stage_and_clean_shuffle(
        skew_join(pieces, repeated_anchors, ["anchor"], "semi")
    )
    variants = candidates.groupBy("anchor", "digest").agg(
        count("*").alias("copies"),
        F.min(struct(*_STRING_KEY, "start", "end")).alias("first"),
    )
    variants = stage_and_clean_shuffle(
        variants.select("anchor", "digest", "copies", "first.*")
    )
    duplicate_pieces = skew_join(
        candidates, variants.filter(col("copies") > 1), ["anchor", "digest"], "semi"
    )
    unresolved = stage_and_clean_shuffle(
        _with_piece_text(_filter_unresolved_variants(variants), strings)
    )
    is_hot_anchor = (col("variants") > _HOT_ANCHOR_FRACTION * pieces_per_array) & lit(
        len(anchor_sizes) > 1
    )
    repeats = stage_and_clean_shuffle(
        _find_suffix_array_repeats(
            unresolved.filter(~is_hot_anchor),
            window_size,
            pieces_per_array,
            scratch_path,
        )
    )
    spans = duplicate_pieces.select(*repeats.columns).union(repeats)
    hot_pieces = unresolved.filter(is_hot_anchor).select(
        *DOCUMENT_KEY, col("start").alias("origin"), "text"
    )
    if hot_pieces.isEmpty():
        return spans
    return spans.union(
        _find_duplicate_spans(
            hot_pieces, window_size, anchor_sizes[1:], pieces_per_array, scratch_path
        )
    )


def _split_into_pieces(
    strings: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    def split_strings(batches):
        for batch, texts in iter_slices(batches):
            text_idx, starts, ends, *hashes = split_by_anchor(
                texts, window_size, anchor_size
            )
            ids, checksums, origins = batch.select(_STRING_KEY).take(text_idx).columns
            yield ids, checksums, starts + origins.to_numpy(), ends + origins.to_numpy(), origins, *hashes

    return map_columns(
        strings,
        split_strings,
        f"{_SPAN_SCHEMA}, origin int, anchor bigint, digest bigint",
    )


def _filter_unresolved_variants(variants: DataFrame) -> DataFrame:
    """Keep the distinct pieces of each anchor that has more than one, unless all are already known duplicates."""
    anchor_stats = variants.groupBy("anchor").agg(
        count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    return skew_join(
        variants,
        anchor_stats.filter((col("variants") > 1) & (col("fewest") == 1)),
        ["anchor"],
        "inner",
    )


def _with_piece_text(pieces: DataFrame, strings: DataFrame) -> DataFrame:
    def extract_pieces(text: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text",
                text.substr(piece.start - col("origin") + 1, piece.end - piece.start),
            )

        return transform("pieces", with_text)

    piece_list = collect_list(struct("anchor", "variants", "start", "end")).alias(
        "pieces"
    )
    joined = skew_join(
        strings,
        pieces.groupBy(*_STRING_KEY).agg(piece_list),
        _STRING_KEY,
        "inner",
        nulls_match=True,
    )
    exploded = joined.select(*DOCUMENT_KEY, inline(let(col("text"), extract_pieces)))
    return exploded.select("anchor", "variants", *DOCUMENT_KEY, "start", "text")


def _find_suffix_array_repeats(
    pieces: DataFrame, window_size: int, pieces_per_array: int, scratch_path: str
) -> DataFrame:
    """Find repeated spans in ``pieces`` using suffix arrays, keeping all pieces of an anchor in the same array."""

    def batch_by_anchor(rows) -> Iterator[list[tuple]]:
        batch = []
        for _, group in groupby(rows, itemgetter(0)):
            batch.extend(group)
            if len(batch) >= pieces_per_array:
                yield batch
                batch = []
        if batch:
            yield batch

    def sort_suffixes(rows):
        for batch in batch_by_anchor(rows):
            with bwt.scratch_files(scratch_path) as files:
                repeats = bwt.find_repeated_spans(
                    [text for *_, text in batch], window_size, files
                )
            for piece_idx, start, end in repeats:
                _, doc_id, checksum, origin, _ = batch[piece_idx]
                yield doc_id, checksum, origin + start, origin + end

    partitioned = pieces.drop("variants").repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    )
    return map_rows(
        partitioned.sortWithinPartitions("anchor"), sort_suffixes, _SPAN_SCHEMA
    )


def _cut_out(rows) -> Iterator[tuple]:
    """Merge each text's spans, given as start and length packed into one integer, and remove them from the text."""
    for doc_id, text, packed_spans in rows:
        bounds = []
        for span in sorted(packed_spans or ()):
            start, length = divmod(span, 1 << 32)
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], start + length)
            else:
                bounds += [start, start + length]
        remaining_text = b"".join(
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        )
        yield doc_id, len(text), list(zip(bounds[::2], bounds[1::2])), remaining_text
