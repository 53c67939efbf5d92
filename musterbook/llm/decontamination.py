"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic
space. A short item or a quotation covers only part of a passage and may score low, so an inverted index
adds every other pair with enough word overlap to be a leak (see ``overlap``). Each candidate is then
verified at the word level, using the longest common subsequence (LCS) and the item's answer. The
benchmark is sent to the executors, one size-bounded block per pass, so the search shuffles no text and
writes only its matches.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from musterbook.llm.arrays import (
    LETTERS_AND_DIGITS,
    segment_ids,
    concat_ranges,
    split_words,
)
from musterbook.llm.frames import (
    DOCUMENT_KEY,
    hash_block_id,
    broadcast_if_small,
    matches_document_key,
    select_keyed_texts,
    unique_column_name,
)
from musterbook.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    hashes_to_terms,
)
from musterbook.llm.overlap import OverlapIndex
from musterbook.llm.tasks import Texts, select_id_and_text, map_columns, iter_slices
from musterbook.operators.joins import skew_join
from musterbook.sources.tables import create_empty_df
from musterbook.workspace import stage

_LEAK_TYPE = "struct<item_id:bigint,near_word:bigint,cosine:double,lcs_share:double,has_answer:boolean>"
_MATCH_SCHEMA = f"doc_id bigint, checksum int, leak {_LEAK_TYPE}"
_SENTENCE_END = re.compile(rb"[.!?:]\s+|\n")
_COSINES_AT_ONCE = 1 << 20
_CANDIDATES_PER_BATCH = 4096


@dataclass
class LeakRules:
    """Leak detection thresholds. Ratios are relative to an item excerpt: a passage plus one block on each side.

    A passage is a candidate for an item if their cosine similarity is at least ``min_cosine`` or they
    share enough words to be a leak. Its context must then contain ``min_weight`` of the excerpt's IDF
    weight and ``min_lcs`` of its words in order, or just ``min_lcs_with_answer`` if the item's answer
    is also present. A quotation of ``quoted_words`` consecutive words is a leak regardless of these
    ratios. Items shorter than ``min_item_words`` never match.
    """

    rank: int = 64
    min_cosine: float = 0.6
    min_weight: float = 0.5
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.3
    quoted_words: int = 13
    min_item_words: int = 5
    block_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, the best match per leaked item, sorted by item id.

    A match has ``item_id``, ``near_word`` (the passage's start offset), ``cosine``, ``lcs_share`` and
    ``has_answer``. ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; a missing answer
    defaults to the item's last sentence.

    Null or empty texts in either table produce no matches, nor does an empty benchmark. Each row is
    evaluated on its own text, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    matches_df = _find_matches(docs, benchmark, rules or LeakRules())
    leaks_df = matches_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    joined_df = skew_join(
        select_keyed_texts(docs).select(*DOCUMENT_KEY),
        leaks_df,
        DOCUMENT_KEY,
        nulls_match=True,
    )
    return joined_df.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_leaks`` reports a leak, preserving all columns."""
    key_col = unique_column_name(docs, "leaking")
    contaminated_keys = _find_matches(docs, benchmark, rules or LeakRules()).select(
        struct(*DOCUMENT_KEY).alias(key_col)
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        matches_document_key(col(key_col)),
        "anti",
    )


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row stored in an integer."""
    position_masks = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        matched = row & position_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def has_common_run(match_matrix: np.ndarray, length: int) -> bool:
    """Return whether two sequences share ``length`` consecutive elements, given their pairwise equality matrix."""
    for _ in range(length - 1):
        match_matrix = match_matrix[:-1, :-1] & match_matrix[1:, 1:]
    return bool(match_matrix.any())


class BenchmarkIndex:
    """Search index over one block of benchmark items, embedded as passages in the latent space."""

    def __init__(
        self,
        items: list[tuple[int | None, bytes, bytes | None]],
        space: LatentSpace,
        rules: LeakRules,
    ):
        word_counts = split_words(
            [text for _, text, _ in items], LETTERS_AND_DIGITS
        ).counts()
        items = [
            item
            for item, count in zip(items, word_counts)
            if count >= rules.min_item_words
        ]
        answers = split_words(
            [answer or _last_sentence(text) for _, text, answer in items],
            LETTERS_AND_DIGITS,
        )
        self.space = space
        self.rules = rules
        self.ids = [item_id for item_id, _, _ in items]
        self.answers = np.split(answers.hashes(), answers.bounds[1:-1])
        self.passages = split_passages([text for _, text, _ in items])
        self.vectors = space.embed(self.passages)
        starts, ends = self.passages.edges(BLOCK_WORDS)
        word_hashes = self.passages.hashes[concat_ranges(starts, ends - starts)]
        weights = space.idf[hashes_to_terms(word_hashes)]
        self.overlaps = OverlapIndex(
            word_hashes, weights, ends - starts, rules.min_weight, rules.quoted_words
        )

    def leaks(self, texts: Texts) -> list[list[tuple]]:
        """Return each text's best verified match per leaked item, breaking ties by highest cosine similarity."""
        passages = split_passages(texts)
        best_matches = [{} for _ in texts]
        for passage, item_passage, cosine in self._candidates(passages):
            if result := self._verify(passages, passage, item_passage):
                matches, item_id = (
                    best_matches[passages.text[passage]],
                    self.ids[self.passages.text[item_passage]],
                )
                if item_id not in matches or (result, cosine) > (
                    matches[item_id][-2:],
                    matches[item_id][2],
                ):
                    matches[item_id] = (
                        item_id,
                        passages.start[passage],
                        cosine,
                        *result,
                    )
        return [list(matches.values()) for matches in best_matches]

    def are_clean(self, texts: Texts) -> list[bool]:
        """Return whether each text is free of leaks."""
        return [not matches for matches in self.leaks(texts)]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item passage, cosine) for pairs that are similar or that ``_verify`` could accept."""
        vectors = self.space.embed(passages)
        batch_size = max(1, _COSINES_AT_ONCE // max(1, len(self.vectors)))
        starts, ends = passages.edges(PASSAGE_WORDS)
        for offset in range(0, len(vectors), batch_size):
            batch = slice(offset, offset + batch_size)
            cosines = vectors[batch] @ self.vectors.T
            is_candidate = self.overlaps.may_match(
                passages.hashes, starts[batch], ends[batch]
            )
            similar_pairs = np.flatnonzero(cosines >= self.rules.min_cosine)
            for start in range(0, len(similar_pairs), _CANDIDATES_PER_BATCH):
                rows, item_passages = np.divmod(
                    similar_pairs[start : start + _CANDIDATES_PER_BATCH],
                    len(self.vectors),
                )
                item_terms = self.passages.terms(item_passages).T.copy()
                doc_terms = passages.terms(offset + rows).T.copy()
                weights = self.space.idf.take(item_terms)
                is_shared = (item_terms == doc_terms[:, None]).any(axis=0)
                # Some passage contains at least half of any match, so passages with less need no verification.
                has_overlap = (weights * is_shared).sum(
                    axis=0
                ) >= self.rules.min_weight / 2 * weights.sum(axis=0)
                is_candidate[rows[has_overlap], item_passages[has_overlap]] = True
            item_passages, rows = np.divmod(
                np.flatnonzero(is_candidate.T), len(is_candidate)
            )
            yield from zip(
                offset + rows,
                item_passages,
                np.minimum(cosines[rows, item_passages], 1.0).tolist(),
            )

    def _verify(
        self, passages: Passages, passage: int, item_passage: int
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, has_answer)`` if the candidate pair is a leak, otherwise None."""
        excerpt = self.passages.around(item_passage, BLOCK_WORDS)
        answer = self.answers[self.passages.text[item_passage]]
        context = passages.around(passage, PASSAGE_WORDS)
        rules = self.rules
        match_matrix = excerpt[:, None] == context
        weights = self.space.idf[hashes_to_terms(excerpt)]
        is_quoted = has_common_run(match_matrix, rules.quoted_words)
        if (
            not is_quoted
            and weights[match_matrix.any(axis=1)].sum()
            < rules.min_weight * weights.sum()
        ):
            return None
        lcs_share = lcs_length(excerpt.tolist(), context.tolist()) / len(excerpt)
        answer_context = passages.around(passage, PASSAGE_WORDS + len(answer))
        has_answer = len(answer) > 0 and answer.tobytes() in answer_context.tobytes()
        threshold = rules.min_lcs_with_answer if has_answer else rules.min_lcs
        return (lcs_share, has_answer) if is_quoted or lcs_share >= threshold else None


def _last_sentence(text: bytes) -> bytes:
    return _SENTENCE_END.split(text.strip())[-1]


def _iter_benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> Iterator[BenchmarkIndex]:
    """Hash-partition the benchmark into blocks of about ``rules.block_bytes`` and yield an index for each."""
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items_df = benchmark.filter(col("text") != "").select(
        col("item_id").cast("bigint"),
        col("text").cast("binary"),
        answer.cast("binary").alias("answer"),
    )
    total_bytes = items_df.agg(
        F.sum(F.length("text") + coalesce(F.length("answer"), lit(0)))
    ).first()[0]
    if not total_bytes:
        return
    space = fit_latent_space(select_id_and_text(docs), items_df, rules.rank)
    num_blocks = math.ceil(total_bytes / rules.block_bytes)
    for block_id in range(num_blocks):
        yield BenchmarkIndex(
            items_df.filter(
                hash_block_id(num_blocks, "item_id", "text") == block_id
            ).collect(),
            space,
            rules,
        )


def _find_matches(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per document and ``leak``, staging each block's matches before collecting the next block."""
    matches_df = create_empty_df(docs.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))
    for index in _iter_benchmark_indexes(docs, benchmark, rules):
        matches_df = matches_df.union(
            stage(_search_index(select_keyed_texts(docs), index))
        )
    return matches_df


def _search_index(texts_df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search_texts(batches):
        for batch, texts in iter_slices(batches):
            leaks = index.leaks(texts)
            contaminated_keys = batch.select(DOCUMENT_KEY).take(
                segment_ids([len(doc_leaks) for doc_leaks in leaks])
            )
            yield *contaminated_keys.columns, list(chain.from_iterable(leaks))

    return map_columns(texts_df, search_texts, _MATCH_SCHEMA)
