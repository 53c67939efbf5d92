"""A latent semantic space for passages, from a distributed randomised SVD of their TF-IDF matrix.

Given the passage matrix A and a random matrix G, each task computes its rows' contribution to A'AG and
Spark sums the results. The right singular vectors are recovered from that small sketch by the Nyström
method (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Words are hashed to
a fixed number of terms, so neither the sketch nor the space grows with the corpus.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from musterbook.llm.arrays import (
    LETTERS_AND_DIGITS,
    hash_to_buckets,
    offsets,
    segment_ids,
    concat_ranges,
    split_words,
)
from musterbook.llm.tasks import Texts, map_columns, iter_slices

# A passage is a sliding window of two word blocks with a stride of one block. Terms are deduplicated
# within each block so that a repeated word cannot dominate.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_TERM_BITS = 15
_PADDING = 1 << _TERM_BITS
_TERMS = _PADDING + 1
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 2048
# Typographic quotes, dashes and spaces (U+2000 to U+203F) in UTF-8.
_PUNCTUATION = re.compile(rb"\xe2\x80.")


class Passages(NamedTuple):
    """The half-overlapping passages of a text batch. Passage ``i`` starts at word ``start[i]`` of ``text[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the terms of the passages at ``indices``, padded to full length."""
        return np.hstack(
            [
                self.blocks[self.first_block[indices]],
                self.blocks[self.first_block[indices] + 1],
            ]
        )

    def around(self, passage: int, margin: int) -> np.ndarray:
        """Return a passage's word hashes with ``margin`` words of context on each side, clipped to its text."""
        words = self.hashes[
            self.bounds[self.text[passage]] : self.bounds[self.text[passage] + 1]
        ]
        return words[
            max(0, self.start[passage] - margin) : self.start[passage]
            + PASSAGE_WORDS
            + margin
        ]

    def edges(self, margin: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``hashes`` of each passage's context window (see ``around``)."""
        text_starts = self.bounds[self.text]
        text_ends = self.bounds[self.text + 1]
        starts = text_starts + self.start
        return np.maximum(starts - margin, text_starts), np.minimum(
            starts + PASSAGE_WORDS + margin, text_ends
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by ``matrix`` (one row per term)."""
        block_sums = _sum_indexed_rows(matrix, self.blocks)
        return block_sums[self.first_block] + block_sums[self.first_block + 1]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed count matrix by ``matrix`` (one row per passage). The padding row is zero."""
        block_sums = np.zeros((len(self.blocks), matrix.shape[1]), matrix.dtype)
        block_sums[self.first_block] = matrix
        block_sums[self.first_block + 1] += matrix
        postings = np.argsort(self.blocks, axis=None, kind="stable") // BLOCK_WORDS
        term_counts = np.bincount(self.blocks.ravel(), minlength=_TERMS)[:_PADDING]
        starts = offsets(term_counts)
        product = np.zeros((_TERMS, matrix.shape[1]), matrix.dtype)
        # Terms with the same frequency have equal-length posting lists, so each group is summed as one 2-D array.
        sorted_terms = np.argsort(term_counts)
        for terms in np.split(
            sorted_terms, np.flatnonzero(np.diff(term_counts[sorted_terms], prepend=0))
        )[1:]:
            product[terms] = _sum_indexed_rows(
                block_sums,
                postings[starts[terms, None] + np.arange(term_counts[terms[0]])],
            )
        return product


@dataclass
class LatentSpace:
    """Passage-level IDF weights, with the leading singular values and right singular vectors."""

    idf: np.ndarray
    singular_values: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return L2-normalised passage embeddings."""
        vectors = passages.times(self.basis * self.idf[:, None])
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20
        )


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return hash_to_buckets(hashes, _TERM_BITS)


def split_passages(texts: Texts) -> Passages:
    """Split ``texts`` into passages that cover every word, ignoring case and punctuation."""
    words = split_words(
        [text if text.isascii() else _normalize_text(text) for text in texts],
        LETTERS_AND_DIGITS,
    )
    hashes, counts = words.hashes(), words.counts()
    n_passages = np.maximum((counts - 1) // BLOCK_WORDS, counts > 0)
    block_starts = offsets(n_passages + (counts > 0))
    blocks = np.full(
        (block_starts[-1], BLOCK_WORDS), _PADDING, np.min_scalar_type(_PADDING)
    )
    blocks.reshape(-1)[concat_ranges(block_starts[:-1] * BLOCK_WORDS, counts)] = (
        hashes_to_terms(hashes)
    )
    blocks.sort(axis=1)
    blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = _PADDING
    text_idx = segment_ids(n_passages)
    passage_idx = concat_ranges(0, n_passages)
    return Passages(
        hashes,
        words.bounds,
        blocks,
        block_starts[text_idx] + passage_idx,
        text_idx,
        passage_idx * BLOCK_WORDS,
    )


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, rank: int = 64, target_weight: float = 2.0
) -> LatentSpace:
    """Fit a latent space on the L2-normalised passages in the ``text`` column of ``corpus`` and ``targets``.

    The total weight of the ``targets`` passages is ``target_weight`` times that of the corpus. Otherwise
    the leading components would capture only common words, not those that identify the target passages.
    """
    corpus_freqs, target_freqs = (
        _aggregate_term_matrix(df, _passage_frequencies, 1, "bigint")[:, 0]
        for df in (corpus, targets)
    )
    frequencies = corpus_freqs + target_freqs
    idf = np.log((frequencies[_PADDING] + 2) / (frequencies + 1)).astype(np.float32)
    idf[_PADDING] = 0
    projection = np.random.default_rng(0).standard_normal(
        (_TERMS, rank + _OVERSAMPLING), np.float32
    )
    weighted_projection = projection * idf[:, None]

    def compute_partial_sketch(passages: Passages) -> np.ndarray:
        return passages.transposed_times(
            passages.times(weighted_projection) / passages.times(idf[:, None] ** 2)
        )

    def compute_mean_sketch(df: DataFrame, passages: int) -> np.ndarray:
        return (
            _aggregate_term_matrix(
                df, compute_partial_sketch, projection.shape[1], "float"
            )
            * idf[:, None]
            / max(passages, 1)
        )

    sketch = compute_mean_sketch(
        corpus, corpus_freqs[_PADDING]
    ) + target_weight * compute_mean_sketch(targets, target_freqs[_PADDING])
    eigvals, eigvecs = np.linalg.eigh(projection.T @ sketch)
    above_tolerance = eigvals > 1e-6 * eigvals.max()
    factor = sketch @ (eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance]))
    gram_eigvals, eigvecs = np.linalg.eigh(factor.T @ factor)
    singular_values = np.sqrt(gram_eigvals[::-1][:rank])
    return LatentSpace(
        idf,
        singular_values,
        (factor @ (eigvecs[:, ::-1][:, :rank] / singular_values)).astype(np.float32),
    )


def _sum_indexed_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, in cache-sized batches."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    batch_size = max(1, _ROWS_PER_BATCH // indices.shape[1])
    for start in range(0, len(indices), batch_size):
        matrix.take(indices[start : start + batch_size].T, axis=0).sum(
            axis=0, out=sums[start : start + batch_size]
        )
    return sums


def _normalize_text(text: bytes) -> bytes:
    return _PUNCTUATION.sub(b" ", text.decode(errors="replace").casefold().encode())


def _passage_frequencies(passages: Passages) -> np.ndarray:
    """Count the passages containing each term. The padding row holds the total passage count."""
    terms = np.sort(passages.terms().astype(np.int32), axis=1)
    counts = np.bincount(
        terms[np.diff(terms, axis=1, prepend=-1) > 0], minlength=_TERMS
    )
    counts[_PADDING] = len(terms)
    return counts[:, None]


def _aggregate_term_matrix(
    df: DataFrame,
    compute_partial: Callable[[Passages], np.ndarray],
    n_cols: int,
    sql_type: str,
) -> np.ndarray:
    """Sum partial matrices (one row per term) over all passages, first within each partition and then by term."""
    value_cols = [f"value_{col_idx}" for col_idx in range(n_cols)]

    def sum_partition(batches):
        total = np.zeros((_TERMS, n_cols))
        for _, texts in iter_slices(batches):
            total += compute_partial(split_passages(texts))
        nonzero_terms = np.flatnonzero(total.any(axis=1))
        yield nonzero_terms, *total[nonzero_terms].T

    partial_sums = map_columns(
        df.select("text"),
        sum_partition,
        ", ".join(["term int", *[f"{name} {sql_type}" for name in value_cols]]),
    )
    # Each partition is already aggregated, so map-side aggregation before the shuffle would gain nothing.
    sums = partial_sums.repartition("term").groupBy("term").sum(*value_cols).toArrow()
    matrix = np.zeros((_TERMS, n_cols))
    for col_idx, values in enumerate(sums.columns[1:]):
        matrix[sums["term"].to_numpy(), col_idx] = values.to_numpy()
    return matrix
