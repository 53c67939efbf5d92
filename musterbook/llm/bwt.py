"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Each pass extends every string's sorted suffixes by one symbol. It scans
the previous pass's file sequentially, one suffix bucket (pile) at a time, inserts one row per string
and writes the next file, computing the next pass's insertion positions in the same scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from musterbook.llm.arrays import load_bytes, offsets, segment_ids, concat_ranges
from musterbook.sources.folders import Folder

# Suffixes are bucketed into piles by first symbol. Rare symbols share a pile of up to about this many rows.
PILE_ROWS = 1 << 16

_SYMBOL_DTYPE = np.dtype(np.int32)
_MAX_SYMBOL_BYTES = 8


class _Insertions(NamedTuple):
    """The suffixes inserted by one pass, in sorted order.

    ``rank`` is a suffix's position among those with the same ``first`` symbol. ``above`` and ``below``
    are its longest common prefix (LCP) lengths with the previous and next rows.
    """

    string: np.ndarray
    rank: np.ndarray
    first: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Pile(NamedTuple):
    """A bucket of consecutive BWT rows: symbols, LCP values and string ids (-1 unless newly inserted)."""

    symbols: np.ndarray
    common: np.ndarray
    string: np.ndarray


@contextmanager
def scratch_files(uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory under ``uri`` for one task attempt and delete it on exit."""
    folder = Folder(uri)
    scratch_dir = f"{folder.root}suffixes-{uuid.uuid4().hex}"
    folder.system.create_dir(scratch_dir)
    try:
        yield fs.SubTreeFileSystem(scratch_dir, folder.system)
    finally:
        folder.system.delete_dir(scratch_dir)


def find_repeated_spans(
    texts: list[bytes], length: int, scratch_fs: fs.FileSystem
) -> list[tuple[int, int, int]]:
    """Return (text index, start, end) for each run of positions whose next ``length`` bytes also occur elsewhere.

    The end offset covers the run's last repeated window. Every pass copies all existing rows, so several
    bytes are packed into each symbol to reduce the number of passes. Each text is then added once per byte
    offset within a symbol, so a suffix still starts at every byte. Texts must have at least ``length`` bytes.
    """
    width = max(size for size in range(1, _MAX_SYMBOL_BYTES + 1) if length % size == 0)
    data = b" ".join([*texts, b" " * 8])
    bounds = offsets([len(text) + 1 for text in texts])
    starts = bounds[:-1, None] + np.arange(width)
    sizes = ((bounds[1:, None] - 1 - starts) // width).ravel()
    longest_first = np.argsort(-sizes)[: np.count_nonzero(sizes * width >= length)]
    starts = starts.ravel()[longest_first]
    sizes = sizes[longest_first]
    positions = np.repeat(starts, sizes + 1) + width * concat_ranges(0, sizes + 1)
    symbols = load_bytes(
        data, np.delete(positions, offsets(sizes + 1)[1:] - 1), width
    ).byteswap()
    bwt, lcp = build_transform(symbols, sizes, length // width, scratch_fs)
    matches_prev = lcp >= length // width
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        positions[
            build_suffix_array(bwt, sizes)[matches_prev | np.roll(matches_prev, -1)]
        ]
    ] = True
    start, end = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(bounds, start, side="right") - 1
    return list(
        zip(
            text_idx.tolist(),
            (start - bounds[text_idx]).tolist(),
            (end - bounds[text_idx] + length - 1).tolist(),
        )
    )


def build_transform(
    symbols: np.ndarray, sizes: np.ndarray, max_lcp: int, scratch_fs: fs.FileSystem
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array of a string collection, capping LCP values at ``max_lcp``.

    ``symbols`` holds the concatenated strings, and ``sizes`` must be in descending order. The BWT stores
    symbol ranks; 0 is the terminator and never matches. A string is added once the passes reach its
    length, so all strings finish in the same pass.
    """
    _, ranks, frequencies = np.unique(symbols, return_inverse=True, return_counts=True)
    alphabet_size = len(frequencies) + 1
    lcp_dtype = np.min_scalar_type(max_lcp + 1)
    preceding = np.zeros((sizes[0] + 1, len(sizes)), _SYMBOL_DTYPE)
    preceding[concat_ranges(1, sizes), segment_ids(sizes)] = ranks + 1
    pile_ids = offsets(np.append(len(sizes), frequencies))[:-1] // PILE_ROWS
    pile_symbols = np.append(
        np.flatnonzero(np.diff(pile_ids, prepend=-1)), alphabet_size
    )

    counts = np.zeros(alphabet_size, np.int64)
    inserts = _Insertions(*np.zeros((5, 0), np.int64))
    scratch_fs.open_output_stream(f"column-{sizes[0] + 1}").close()
    for column in range(sizes[0], -1, -1):
        new_ids = np.arange(len(inserts.string), np.count_nonzero(sizes >= column))
        inserts = _Insertions(
            *map(np.append, [new_ids, new_ids, *[0 * new_ids] * 3], inserts)
        )
        np.add.at(counts, inserts.first, 1)
        starts = offsets(counts)
        new_symbols = preceding[column, inserts.string]
        piles = _merge_piles(
            scratch_fs,
            column,
            starts[pile_symbols],
            starts[inserts.first] + inserts.rank,
            inserts,
            new_symbols,
            lcp_dtype,
        )
        if column:
            inserts = _next_insertions(piles, new_symbols, alphabet_size, max_lcp)
    bwt, lcp, _ = zip(*piles)
    scratch_fs.delete_file("column-0")
    return np.concatenate(bwt), np.concatenate(lcp)


def build_suffix_array(bwt: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each row's suffix offset in the concatenated strings, counting one terminator after each string."""
    lf_mapping = np.empty(len(bwt), np.int64)
    all_rows = np.arange(len(bwt))
    lf_mapping[_sort_by_symbol(bwt, all_rows)[1]] = all_rows
    suffix_array = np.empty_like(lf_mapping)
    rows = np.arange(len(sizes))
    ends = offsets(sizes + 1)[1:] - 1
    for length in range(sizes[0] + 1):
        rows = rows[: np.count_nonzero(sizes >= length)]
        suffix_array[rows] = ends[: len(rows)] - length
        rows = lf_mapping[rows]
    return suffix_array


def _merge_piles(
    scratch_fs: fs.FileSystem,
    column: int,
    bounds: np.ndarray,
    new_rows: np.ndarray,
    inserts: _Insertions,
    new_symbols: np.ndarray,
    kind: np.dtype,
) -> Iterator[_Pile]:
    """Merge the previous column's file with ``inserts`` into this column's file, yielding each pile once written."""
    splits = np.searchsorted(new_rows, bounds).tolist()
    prev_path = f"column-{column + 1}"
    with scratch_fs.open_input_stream(
        prev_path
    ) as source, scratch_fs.open_output_stream(f"column-{column}") as sink:
        for start, size, span in zip(
            bounds.tolist(), np.diff(bounds).tolist(), map(slice, splits, splits[1:])
        ):
            rows, string_ids = new_rows[span] - start, np.full(size, -1, np.int32)
            string_ids[rows] = inserts.string[span]
            symbols, lcp, is_existing = (
                np.empty(size, _SYMBOL_DTYPE),
                np.empty(size + 1, kind),
                string_ids < 0,
            )
            for values in (symbols, lcp[:size]):
                values[is_existing] = np.frombuffer(
                    source.read((size - len(rows)) * values.itemsize), values.dtype
                )
            symbols[rows], lcp[rows + 1], lcp[rows] = (
                new_symbols[span],
                inserts.below[span],
                inserts.above[span],
            )
            sink.write(symbols)
            sink.write(lcp[:size])
            yield _Pile(symbols, lcp[:size], string_ids)
    scratch_fs.delete_file(prev_path)


def _next_insertions(
    piles: Iterator[_Pile], new_symbols: np.ndarray, alphabet_size: int, max_lcp: int
) -> _Insertions:
    """Compute the next pass's insertions by prepending ``new_symbols`` to the most recently inserted suffixes.

    An extended suffix keeps its rank among the rows with the same symbol. Its LCP with the nearest such
    row on either side is 1 plus the minimum LCP between them; that minimum is 0 across piles.
    """
    is_active = np.zeros(alphabet_size, bool)
    seen_counts = np.zeros(alphabet_size, np.int64)
    results = []
    is_active[new_symbols] = True
    for pile in piles:
        symbols, rows = _sort_by_symbol(
            pile.symbols, np.flatnonzero(is_active.take(pile.symbols))
        )
        new_idx = np.flatnonzero(pile.string[rows] >= 0)
        prepended = symbols[new_idx]
        new_rows = rows[new_idx]
        is_boundary = np.diff(symbols, prepend=-1, append=-1) != 0
        prev_rows = np.where(is_boundary[new_idx], -1, rows[new_idx - 1])
        next_rows = np.where(
            is_boundary[new_idx + 1],
            len(pile.common),
            rows.take(new_idx + 1, mode="clip"),
        )
        bounds = np.array([prev_rows, new_rows, next_rows]) + 1
        lcp_above, lcp_below = _range_minima(
            np.append(pile.common, np.zeros(1, pile.common.dtype)),
            bounds[:2],
            bounds[1:],
        )
        results.append(
            (
                pile.string[new_rows],
                seen_counts[prepended] + new_idx - np.searchsorted(symbols, prepended),
                prepended,
                lcp_above,
                lcp_below,
            )
        )
        np.add.at(seen_counts, symbols, 1)
    string_ids, ranks, first_symbols, lcp_above, lcp_below = map(
        np.concatenate, zip(*results)
    )
    lcp_above = np.minimum(lcp_above + 1, max_lcp) * (ranks > 0)
    lcp_below = np.minimum(lcp_below + 1, max_lcp) * (
        ranks + 1 < seen_counts[first_symbols]
    )
    _, order = _sort_by_symbol(first_symbols, np.arange(len(first_symbols)))
    return _Insertions(
        *[
            values[order]
            for values in (string_ids, ranks, first_symbols, lcp_above, lcp_below)
        ]
    )


def _sort_by_symbol(
    symbols: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols at ``rows`` and their row indices, sorted by (symbol, row)."""
    keys = np.sort(symbols[rows].astype(np.int64) << 32 | rows)
    return keys >> 32, keys & 0xFFFFFFFF


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over ``[start, end)`` using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        prev_level = table[level - 1]
        np.minimum(prev_level[:-half], prev_level[half:], out=table[level, :-half])
    level = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[level, starts], table[level, ends - (1 << level)])
