"""Test randomised SVD against exact SVD, and leak detection against injected leaks and brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    drop_contaminated,
    find_leaks,
    lcs_length,
)
from musterbook.llm.latent import split_passages, fit_latent_space
from musterbook.llm.queries import benchmark_decontamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
    generate_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, read_rows

SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if word == candidate else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_sketch_recovers_svd_of_low_rank_matrix(spark):
    rng = random.Random(15)
    texts = rng.choices([prose(rng, 60) for _ in range(6)], k=40)
    space = fit_latent_space(
        create_documents_df(spark, texts), create_documents_df(spark, []), rank=18
    )
    terms = split_passages([text.encode() for text in texts]).terms()
    matrix = np.array(
        [
            np.bincount(term_ids, space.idf[term_ids], len(space.idf))
            / np.linalg.norm(space.idf[term_ids])
            for term_ids in terms
        ]
    )
    assert np.allclose(
        space.singular_values**2,
        np.linalg.eigvalsh(matrix @ matrix.T / len(matrix))[::-1][:18],
        atol=1e-4,
    )
    assert np.allclose(matrix @ space.basis @ space.basis.T, matrix, atol=1e-3)


def test_detects_all_copies_and_most_paraphrases_without_false_positives(
    spark, sample_dir, tmp_path
):
    rng = random.Random(16)
    items = {row["item_id"]: row["text"] for row in read_rows(sample_dir, "benchmark")}
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    copies = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id in items
        if items[item_id] in text
    }
    overlapping_doc_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        for item in items.values()
        if item[:40] in text or item[-40:] in text
    }
    paraphrases = set()
    for item_id in list(items) * 5:
        context = rng.choice(texts[:500])
        paraphrase = apply_random_edits(
            rng, items[item_id], items[item_id].count(" ") // 5
        )
        paraphrases.add((len(texts), item_id))
        texts.append(
            f"{context[: rng.randrange(900)]} {paraphrase.upper()} {context[-300:]}"
        )
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=items.items()
    )
    rows = benchmark_decontamination(spark, corpus_dir).collect()
    detected = {
        (row.doc_id, int(item_id))
        for row in rows
        if row.contaminated
        for item_id in row.item_ids.split(",")
    }
    assert len(rows) == len(texts) and copies and copies <= detected
    assert len(paraphrases & detected) >= 0.9 * len(paraphrases)
    assert {doc_id for doc_id, _ in detected} <= overlapping_doc_ids | {
        doc_id for doc_id, _ in paraphrases
    }


def test_reordered_clauses_require_answer_with_multiple_benchmark_blocks(spark):
    rng = random.Random(17)
    clauses = [prose(rng, 8) for _ in range(3)]
    long_item = prose(rng, 400, "south")
    items = [
        (1, " ".join(clauses), "forty two"),
        (2, long_item, None),
        (2, long_item, None),
        (3, None, None),
        (4, "th", "th"),
    ]
    benchmark = create_df(
        spark, items, item_id="bigint", text="string", answer="string"
    )
    reordered = " ".join(clauses[::-1])
    texts = [
        f"{reordered}? Forty-two!",
        f"{reordered}? Nobody knows.",
        f"{prose(rng, 30_000)} {long_item[900:1500]}",
    ]
    docs = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, (None, texts[0]), (1, texts[1])]
    )
    rules = LeakRules(block_bytes=4000)
    detected = [
        (row.doc_id, leak.item_id, leak.has_answer)
        for row in find_leaks(docs, benchmark, rules).collect()
        for leak in row.leaks
    ]
    assert_same_rows(detected, [(0, 1, True), (None, 1, True), (2, 2, False)])
    assert_same_rows(
        drop_contaminated(docs, benchmark, rules), docs.filter("doc_id NOT IN (0, 2)")
    )
    assert (
        drop_contaminated(docs, benchmark.filter("item_id > 2")).count() == docs.count()
    )


def test_detects_short_items_and_long_quotations_in_small_corpus(spark):
    rng = random.Random(19)
    items = [generate_words(rng, count, "south") for count in (60, 60, 60, 60, 7)]
    excerpts = [
        item[20 : 20 + size] for item, size in zip(items, (6, 12, 13, 20))
    ] + items[-1:]
    texts = [
        f"{prose(rng, 50)} {' '.join(excerpt)} {prose(rng, 50)}" for excerpt in excerpts
    ]
    benchmark = create_df(
        spark, list(enumerate(map(" ".join, items))), item_id="bigint", text="string"
    )
    rows = sorted(find_leaks(create_documents_df(spark, texts), benchmark).collect())
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [],
        [],
        [2],
        [3],
        [4],
    ]


def test_detects_short_items_quotations_and_paraphrases_in_large_benchmark(spark):
    # The items and their deliberately altered copies are synthetic test data.
    rng = random.Random(20)

    def generate_text(count: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))

    items = [generate_text(count) for count in (6, 50, 10) * 700]
    injected = {item_id: items[item_id] for item_id in range(0, 150, 3)}
    injected |= {
        item_id: " ".join(items[item_id].split()[item_id % 38 :][:13])
        for item_id in range(1, 150, 3)
    }
    injected |= {
        item_id: apply_random_edits(rng, items[item_id], 2)
        for item_id in range(2, 150, 3)
    }
    contexts = {
        item_id: (generate_text(item_id), generate_text(item_id % 40))
        for item_id in injected
    }
    # Add hard negatives: reversed context is not a leak, but is closer to the document's passages than the injected item.
    items += [
        " ".join(" ".join(context).split()[::-1])
        for context in contexts.values()
        if len(context[0].split()) > 9
    ]
    docs = create_documents_df(
        spark,
        [
            *[
                (item_id, f" {injected[item_id]} ".join(contexts[item_id]))
                for item_id in injected
            ],
            (-1, generate_text(200)),
        ],
    )
    benchmark = create_df(
        spark, list(enumerate(items)), item_id="bigint", text="string"
    )
    detected = {
        (row.doc_id, leak.item_id)
        for row in find_leaks(docs, benchmark).collect()
        for leak in row.leaks
    }
    assert detected == {(item_id, item_id) for item_id in injected}
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [-1]


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_weight=0.8, quoted_words=6)]
)
def test_candidates_include_all_verified_leaks(spark, monkeypatch, rules):
    # The items and their deliberately altered copies are synthetic test data.
    monkeypatch.setattr("musterbook.llm.decontamination._COSINES_AT_ONCE", 500)
    rng = random.Random(21)
    items = [prose(rng, count) for count in (5, 9, 13, 20, 40, 90) * 5]
    paraphrases = [
        apply_random_edits(rng, item, rng.randrange(item.count(" ") // 2))
        for item in items
    ]
    texts = [
        f"{prose(rng, rng.randrange(70))} {paraphrase} {prose(rng, rng.randrange(70))}"
        for paraphrase in paraphrases
    ]
    space = fit_latent_space(
        create_documents_df(spark, texts), create_documents_df(spark, items)
    )
    index = BenchmarkIndex(
        [(item_id, item.encode(), None) for item_id, item in enumerate(items)],
        space,
        rules,
    )
    passages = split_passages([text.encode() for text in ["", *texts, "", items[0]]])
    leaks = {
        pair
        for pair in np.ndindex(len(passages.text), len(index.vectors))
        if index._verify(passages, *pair)
    }
    assert leaks and leaks <= {
        (passage, item_passage)
        for passage, item_passage, _ in index._candidates(passages)
    }
