"""Test near-duplicate clustering against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from musterbook.llm.minhash import CirculantMinHash, Similarity
from musterbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows


def expected_clusters(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    doc_words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in doc_words
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_signatures_estimate_jaccard_similarity():
    hasher = CirculantMinHash(Similarity())
    samples = np.random.default_rng(0).integers(0, 2**64, (40, 2000), dtype=np.uint64)
    estimates = [
        np.mean(hasher.signature(sample[:1500]) == hasher.signature(sample[500:]))
        for sample in samples
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize(
    ("size", "percent", "block_places"), [(3, 85, 400), (3, 85, 6), (5, 80, 20)]
)
def test_connected_components_match_brute_force(spark, size, percent, block_places):
    rng = random.Random(block_places)
    base_text = prose(rng, 150)
    long_text = prose(rng, 20_000)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    distinct_words = [f"w{i}" for i in range(22)]
    texts = [
        *edit_chain,
        *[apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(90)],
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
        "one\xa0two",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[:19]),
        " ".join(distinct_words[4:]),
    ]
    rng.shuffle(texts)
    clusters_df = group_near_duplicates(
        create_documents_df(spark, texts), Similarity(size, percent / 100), block_places
    )
    assert_same_rows(clusters_df, expected_clusters(texts, size, percent))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(7)
    text = prose(rng, 200)
    docs = create_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (1, None),
            (2, apply_random_edits(rng, text, 1)),
            (3, None),
            (4, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "turn"),
        [
            (1, text, "extra"),
            (3, None, "extra"),
            (4, None, "extra"),
            (None, text, "extra"),
        ],
    )
