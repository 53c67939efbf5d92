"""Test GRU gradients against finite differences, and toxicity scores on held-out text."""

import random
import zlib

import numpy as np
import pytest

from musterbook.llm import gru
from musterbook.llm.arrays import LETTERS, build_packed_layout, split_words
from musterbook.llm.queries import toxicity_scores
from musterbook.llm.toxicity import (
    WINDOW_WORDS,
    split_windows,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    generate_words,
    write_corpus,
)
from tests.support import create_df, read_rows

# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["zorblat", "quexnik", "vrumple", "kazzock"]


def insulting(chance: random.Random, count: int) -> str:
    return " ".join(
        chance.choice(TOXIC_WORDS) if i % 25 == 3 else word
        for i, word in enumerate(generate_words(chance, count))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layout = build_packed_layout(np.array([3, 6, 1, 4]))
    network = {
        name: value.astype(float) for name, value in gru.init_network(3, 2, rng).items()
    }
    inputs = rng.normal(size=(14, 3))
    weights = rng.normal(size=4)
    gradients, input_gradient = gru.ForwardPass(
        network, inputs, layout, training=True
    ).backward(weights)
    loss = gru.ForwardPass(network, inputs, layout).logits @ weights
    for values, gradient in [
        (inputs, input_gradient),
        *[(network[name], gradients[name]) for name in network],
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                gru.ForwardPass(network, inputs, layout).logits @ weights - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 224, 225, 1000])
def test_windows_overlap_and_cover_every_word(count):
    windows = split_windows(split_words([b"a " * count], LETTERS))
    assert {
        word for start, size in zip(*windows[:2]) for word in range(start, start + size)
    } == set(range(count))
    assert (np.diff(windows.starts) < WINDOW_WORDS).all()


def test_detects_toxic_passage_at_end_of_long_text(spark):
    rng = random.Random(12)
    texts = [
        (insulting if doc_id % 4 == 0 else prose)(rng, rng.randrange(20, 200))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(201)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, [*texts, None]),
        create_df(spark, labels, doc_id="bigint", toxic="int"),
        steps=60,
    )
    long_text = prose(rng, 60_000)
    rows = sorted(
        score_toxicity(
            create_documents_df(
                spark,
                [*EDGE_CASE_TEXTS, long_text, f"{long_text} {insulting(rng, 100)}"],
            ),
            model,
        ).collect()
    )
    assert [tuple(row[1:]) for row in rows[:3]] == [(0.0, 0, None)] * 3
    assert all(0 <= row.score < 0.5 for row in rows[:-1])
    assert rows[-1].score > 0.5 and rows[-1].worst_word > 60_000 - WINDOW_WORDS


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = create_documents_df(
        spark, [(1, "some words"), (1, "some words"), (None, "more words")]
    )
    model = fit_toxicity_model(
        docs_df, create_df(spark, [(1, 0)], doc_id="bigint", toxic="int")
    )
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0.0] * 3


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, None, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in labels.items()
    ]
    rows = toxicity_scores(
        spark,
        write_corpus(
            tmp_path, documents=[doc.values() for doc in docs], labels=flipped_labels
        ),
    ).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) <= 0.02 and np.mean(toxic_predictions) >= 0.6
