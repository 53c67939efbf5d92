"""Test forward-backward against brute-force enumeration, and language identification on held-out text."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from musterbook.llm import crf
from musterbook.llm.arrays import build_packed_layout
from musterbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from musterbook.llm.queries import language_id
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, read_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    return fit_language_model(
        create_df(
            spark,
            [*rows, (None, "north"), ("123", "digits"), ("abc", None)],
            text="string",
            lang="string",
        )
    )


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    layout = build_packed_layout(np.array([2, 5, 1, 4]))
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=12)
    expected_marginals = np.zeros((12, 3))
    expected_transition_grad = np.zeros((3, 3))
    for sequence_id in range(4):
        indices = np.flatnonzero(layout.sequence == sequence_id)
        paths = np.array(list(product(range(3), repeat=len(indices))))
        weights = np.exp(
            scores[indices, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            expected_marginals[indices, path] += weight
            np.add.at(expected_transition_grad, (path[:-1], path[1:]), weight)
        np.add.at(
            expected_transition_grad, (labels[indices][:-1], labels[indices][1:]), -1
        )
    score_grad, transition_grad = crf.gradients(scores, transitions, layout, labels)
    assert np.allclose(
        crf.compute_marginals(scores, transitions, layout), expected_marginals
    )
    assert np.allclose(
        score_grad, expected_marginals - np.eye(3)[labels]
    ) and np.allclose(transition_grad, expected_transition_grad)


def test_detects_language_span_boundaries(spark, model):
    rng = random.Random(9)
    parts = [
        f"{prose(rng, 30)} thing",
        f"ñación {prose(rng, 60, 'south')}",
        prose(rng, 10, "east"),
    ]
    prediction = identify_languages(
        create_documents_df(spark, [" ".join(parts)]), model
    ).first()
    text_bytes = " ".join(parts).encode()
    assert [
        (text_bytes[span.start_byte : span.end_byte].decode(), span.lang)
        for span in prediction.spans
    ] == list(zip(parts, SYLLABLES))
    assert prediction.lang_pred == "south" and prediction.score == pytest.approx(
        0.6, abs=0.02
    )
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_handles_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(10)
    long_mixed_text = f"{prose(rng, 20_000)} {prose(rng, 30_000, 'east')}"
    rows = sorted(
        identify_languages(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, long_mixed_text]), model
        ).collect()
    )
    assert [tuple(row[1:]) for row in rows[:5]] == [("und", 0.0, [])] * 5
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[5:])
    assert rows[-1].lang_pred == "east" and rows[-1].score == pytest.approx(
        0.6, abs=0.01
    )


def test_filter_drops_mixed_language_and_non_alphabetic_texts(spark, model):
    rng = random.Random(11)
    mixed_text = " ".join(prose(rng, 40, language) for language in SYLLABLES)
    docs = create_documents_df(
        spark,
        [
            (1, prose(rng, 9)),
            (None, prose(rng, 9, "east")),
            (3, mixed_text),
            (4, "42"),
            (5, None),
        ]
        * 2,
    )
    assert_same_rows(
        filter_by_language(docs, model).select("doc_id", "score"),
        [(1, "extra"), (None, "extra")] * 2,
    )
    assert_same_rows(
        filter_by_language(docs, model, languages=["north"]).select("doc_id"),
        [(1,)] * 2,
    )
    untrained_model = fit_language_model(
        create_df(spark, [], text="string", lang="string")
    )
    assert filter_by_language(docs, untrained_model).count() == 6
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    mislabelled_docs = [
        (
            doc["doc_id"],
            doc["text"],
            "wrong" if doc["doc_id"] in true_labels else doc["lang"],
        )
        for doc in docs
    ]
    rows = language_id(
        spark, write_corpus(tmp_path, documents=mislabelled_docs)
    ).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == true_labels.keys()
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
