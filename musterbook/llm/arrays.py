"""Vectorized tokenization, hashing and ragged-sequence operations on flat NumPy arrays, avoiding per-word loops."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are included.
NOT_SPACE = bytes(chr(value) not in string.whitespace for value in range(256))
LETTERS = bytes(value > 127 or chr(value).isalpha() for value in range(256))
LETTERS_AND_DIGITS = bytes(value > 127 or chr(value).isalnum() for value in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_to_buckets(values: np.ndarray, num_bits: int, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values into ``2 ** num_bits`` buckets. Each ``seed`` selects a different hash function."""
    multiplier = np.uint64(pow(int(_HASH_MULTIPLIER), seed + 1, 1 << 64))
    return ((values * multiplier) >> np.uint64(64 - num_bits)).view(np.int64)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``rows`` by ``group_ids``, returning a matrix with ``num_groups`` rows."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each value, and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, representative_indices


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, values)
    return (
        np.where(keys.take(indices, mode="clip") == values, indices, len(keys))
        if len(keys)
        else indices
    )


def load_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to 8 bytes at each offset as a little-endian integer. ``data`` must end in 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in the padded ``data``."""
    hashes = mix64(
        load_bytes(data, starts, lengths) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, extra_block_counts)
    offset = 8 * concat_ranges(1, extra_block_counts)
    partials = mix64(
        mix64(load_bytes(data, starts[span] + offset, lengths[span] - offset))
        + offset.view(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(partials, offsets(extra_block_counts)[:-1])
    return hashes


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words. Text ``i`` starts at byte ``origins[i]`` and at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def trigrams(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte trigram centered on each byte of the selected words, space-padded at word boundaries."""
        return load_bytes(
            self.data,
            concat_ranges(self.starts[word_indices] - 1, self.lengths[word_indices]),
            3,
        )


def split_words(texts: list[bytes], alphabet: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` into maximal runs of the bytes marked in ``alphabet``, lowercasing ASCII letters."""
    translation_table = bytes(
        value if in_word else 32 for value, in_word in enumerate(alphabet)
    ).lower()
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_offsets = offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data,
        starts,
        edges[1::2] - edges[::2],
        text_offsets,
        np.searchsorted(starts, text_offsets),
    )


class PackedLayout(NamedTuple):
    """Time-major layout of sequences, sorted longest first, so a recurrence can process them as one batch.

    Position ``i`` holds element ``step[i]`` of sequence ``sequence[i]``. Each slice in ``spans`` covers one
    time step, and the sequences that continue to the next step come first within it.
    """

    sequence: np.ndarray
    step: np.ndarray
    spans: list[slice]


def build_packed_layout(lengths: np.ndarray) -> PackedLayout:
    """Build the time-major packed layout for sequences with the given lengths."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    bounds = offsets(batch_sizes).tolist()
    order = np.argsort(-lengths, kind="stable")
    return PackedLayout(
        order[concat_ranges(0, batch_sizes)],
        segment_ids(batch_sizes),
        list(map(slice, bounds, bounds[1:])),
    )
