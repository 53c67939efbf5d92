"""An inverted index for finding every text window that shares an n-gram, or enough words, with an excerpt.

Excerpts and windows are ranges of word hashes. Whether a pair matches does not depend on the other excerpts.
"""

import numpy as np

from musterbook.llm.arrays import (
    hash_to_buckets,
    find_sorted,
    offsets,
    segment_ids,
    concat_ranges,
)

_NGRAM_HASH_BASE = np.uint64(0xD1342543DE82EF95)
# Tolerance for comparing weight shares, so that rounding errors cause no false negatives.
_ROUNDING_TOLERANCE = 1e-4


class OverlapIndex:
    """Map each word and n-gram to the excerpts containing it and the share of their weight credited for a match.

    ``words`` holds the concatenated excerpts. Their lowest-weight words, up to half of ``min_share``, occur
    almost everywhere. These are assumed present instead of being indexed, which can only add candidate pairs.
    """

    def __init__(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
        min_share: float,
        ngram_size: int,
    ):
        excerpt_ids = segment_ids(sizes).astype(np.int32)
        starts = offsets(sizes)[:-1]
        weight_order = np.lexsort((weights, excerpt_ids))
        shares = weights[weight_order] / np.bincount(excerpt_ids, weights)[excerpt_ids]
        cumulative_shares = np.append(0, np.cumsum(shares))
        is_indexed = (
            cumulative_shares[1:] - cumulative_shares[starts][excerpt_ids]
            > min_share / 2
        )
        self.needed = (
            min_share
            - _ROUNDING_TOLERANCE
            - np.bincount(excerpt_ids, shares * ~is_indexed, len(sizes))
        )

        ngram_starts = concat_ranges(starts, np.maximum(sizes - ngram_size + 1, 0))
        keys = np.append(
            words[weight_order[is_indexed]],
            _hash_ngrams(words, ngram_size)[ngram_starts],
        )
        key_order = np.argsort(keys)
        self.excerpts = np.append(excerpt_ids[is_indexed], excerpt_ids[ngram_starts])[
            key_order
        ]
        self.shares = np.append(shares[is_indexed], np.ones(len(ngram_starts))).astype(
            np.float32
        )[key_order]
        self.keys, counts = np.unique(keys, return_counts=True)
        self.bounds, self.run_words, self.bits = (
            offsets(counts),
            ngram_size,
            len(self.keys).bit_length() + 4,
        )
        self.occupied = np.zeros(1 << self.bits, bool)
        self.occupied[hash_to_buckets(self.keys, self.bits)] = True

    def may_match(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a window-by-excerpt mask of candidate pairs.

        An entry is false only if the pair shares no n-gram and less than ``min_share`` of the excerpt's weight.
        ``starts`` and ``ends`` are the window offsets in ``words`` and must both be in ascending order.
        """
        words, starts, ends = (
            words[starts[0] : ends[-1]],
            starts - starts[0],
            ends - starts[0],
        )
        hits = np.append(
            self._occurrences(words),
            self._occurrences(_hash_ngrams(words, self.run_words)),
        )
        hits.sort()
        key_idx, positions = hits >> 32, hits & 0xFFFFFFFF
        # Each occurrence counts towards a range of windows, excluding those covered by the key's previous occurrence.
        first, last = (
            np.cumsum(np.bincount(bounds, minlength=len(words)))[positions]
            for bounds in (ends, starts)
        )
        first[1:] = np.maximum(first[1:], last[:-1] * (key_idx[1:] == key_idx[:-1]))
        key_idx, first, last = (
            values[first < last] for values in (key_idx, first, last)
        )
        counts = self.bounds[key_idx + 1] - self.bounds[key_idx]
        postings = concat_ranges(self.bounds[key_idx], counts)
        deltas = np.zeros((len(self.needed), len(starts) + 1))
        row_offsets = self.excerpts[postings] * np.int64(deltas.shape[1])
        shares = self.shares[postings].astype(float)
        np.add.at(deltas.reshape(-1), row_offsets + np.repeat(first, counts), shares)
        np.subtract.at(
            deltas.reshape(-1), row_offsets + np.repeat(last, counts), shares
        )
        return (np.cumsum(deltas, axis=1, out=deltas)[:, :-1] >= self.needed[:, None]).T

    def _occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """Look up ``hashes`` and return each hit's key index and position, packed into one integer."""
        positions = np.flatnonzero(
            self.occupied.take(hash_to_buckets(hashes, self.bits))
        )
        key_idx = find_sorted(self.keys, hashes[positions])
        return (key_idx << 32 | positions)[key_idx < len(self.keys)]


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words."""
    hashes = np.zeros(max(0, len(words) - ngram_size + 1), np.uint64)
    for offset in range(ngram_size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _NGRAM_HASH_BASE
    return hashes
