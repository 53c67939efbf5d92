"""Circulant MinHash signatures of word shingles, and exact Jaccard clustering within a block of texts.

The signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (2022): one permutation randomises a set, and circular shifts of a second give each hash value.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from musterbook.llm.arrays import (
    NOT_SPACE,
    factorize,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    split_words,
)
from musterbook.llm.tasks import Texts

_UNIVERSE_BITS = 21
_ROWS_PER_BATCH = 1024
_CELLS_PER_BATCH = 1 << 22


@dataclass
class Similarity:
    """Near-duplicate settings: texts match if their ``shingle_words``-word shingles reach the Jaccard ``threshold``.

    The number of LSH bands, each with ``band_rows`` hash values, is chosen so that the false negative
    rate for a pair at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = self.threshold**self.band_rows
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))
        )


class CirculantMinHash:
    """A C-MinHash signature generator. Its two permutations are identical in every task."""

    def __init__(self, similarity: Similarity):
        self.similarity = similarity
        self.coordinates = similarity.bands * similarity.band_rows

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum over the permuted shingles for each circular shift of the second permutation."""
        permutation, shifts = self._permutations
        permuted = permutation[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        min_hashes = np.full(self.coordinates, len(permutation), np.int32)
        for start in range(0, len(permuted), _ROWS_PER_BATCH):
            np.minimum(
                min_hashes,
                shifts[permuted[start : start + _ROWS_PER_BATCH]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: Texts) -> tuple[list[int], list[bytes], pa.Array]:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket key per band."""
        shingle_sets = hash_shingle_sets(texts, self.similarity.shingle_words)
        bands = self.similarity.bands
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(len(shingle_sets), bands, -1)
        keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
        for row in range(self.similarity.band_rows):
            keys = mix64(keys + signatures[:, :, row])
        buckets = pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), bands)
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            buckets,
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(0)
        first, second = (
            rng.permutation(np.arange(1 << _UNIVERSE_BITS, dtype=np.int32))
            for _ in range(2)
        )
        return first, sliding_window_view(
            np.concatenate([second, second[: self.coordinates - 1]]), self.coordinates
        )


def cluster_by_exact_jaccard(texts: Texts, similarity: Similarity) -> np.ndarray:
    """Label each text with the lowest index in its connected component. Every text must contain a word."""
    text_idx, shingle_ids = _exact_shingle_sets(texts, similarity.shingle_words)
    sizes = np.bincount(text_idx)
    is_shared = np.bincount(shingle_ids) > 1
    text_idx = text_idx[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    batch_size = max(1, _CELLS_PER_BATCH // len(texts))
    for start in range(0, is_shared.sum(), batch_size):
        batch = slice(*np.searchsorted(col_idx, [start, start + batch_size]))
        incidence = np.zeros((len(texts), col_idx[batch][-1] - start + 1), np.float32)
        incidence[text_idx[batch], col_idx[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    cluster_ids = np.full(len(texts), -1)
    for root in range(len(texts)):
        frontier = [root] if cluster_ids[root] < 0 else []
        while len(frontier):
            cluster_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (cluster_ids < 0)
            )
    return cluster_ids


def hash_shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, NOT_SPACE)
    rolling_hashes = hashes = words.hashes()
    for offset in range(1, shingle_words):
        rolling_hashes = mix64(rolling_hashes[:-1]) + hashes[offset:]
    shingle_sets, bounds = [], words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= shingle_words:
            shingles = np.sort(rolling_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            shingle_sets.append(
                np.array(
                    (
                        [xxhash.xxh3_64_intdigest(hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )
            )
    return shingle_sets


def _exact_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, shingle) id pairs sorted by shingle. Shingles are dictionary-encoded, not hashed."""
    words, counts = [], []
    for text in texts:
        tokens = text.lower().split()
        # Pad texts shorter than a shingle with empty tokens, which never match a real word.
        words.append(
            pa.array(tokens + [b""] * (shingle_words - len(tokens)), pa.large_binary())
        )
        counts.append(len(words[-1]))
    codes = (
        pa.concat_arrays(words).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    n_shingles = np.array(counts) - shingle_words + 1
    starts = concat_ranges(offsets(counts)[:-1], n_shingles)
    shingles = codes[starts]
    for offset in range(1, shingle_words):
        shingles, _ = factorize(shingles * len(codes) + codes[starts + offset])
    pairs = np.sort(shingles * len(texts) + segment_ids(n_shingles))
    shingle, text = np.divmod(
        pairs[np.append(True, pairs[1:] != pairs[:-1])], len(texts)
    )
    return text, shingle
