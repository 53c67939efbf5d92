"""Test best-fit bin packing on worked examples, token counts against tiktoken, and packed sequence round trips."""

import base64
import random
from collections import defaultdict

import pytest
import tiktoken

from musterbook.llm.packing import best_fit, build_sequences, pack_documents
from musterbook.llm.queries import best_fit_packing
from musterbook.llm.tokens import PRETOKENIZE_PATTERN, Tokenizer, read_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def encoding():
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_vocabulary().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert [placement[:2] for placement in best_fit([12, 10, 9, 1], {20: 20})] == [
        (0, 0),
        (1, 0),
        (1, 10),
        (1, 19),
    ]


def test_best_fit_opens_bins_with_lowest_unit_cost_and_shrinks_to_fit():
    costs = {4: 6, 10: 10, 20: 30}
    assert best_fit([15, 7, 5, 3, 2], costs) == [
        (0, 0, 20, 20),
        (1, 0, 10, 10),
        (0, 15, 20, 20),
        (1, 7, 10, 10),
        (2, 0, 2, 4),
    ]


def test_per_word_tokenization_matches_full_text_encoding(encoding):
    rng = random.Random(13)
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "　",
        "\x1c",
        "it",
        "'s",
        "é",
        "ア",
        "42",
        "!?",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    tokenizer = Tokenizer(read_vocabulary())
    expected = [encoding.encode_ordinary(text) for text in texts]
    assert [tokenizer.encode(text.encode()) for text in texts] == expected
    for _ in ("cold", "cached"):
        assert tokenizer.count([text.encode() for text in texts]).tolist() == [
            len(tokens) for tokens in expected
        ]


def test_packed_sequences_round_trip_to_original_texts(spark, encoding):
    rng = random.Random(14)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[prose(rng, rng.randrange(1, 90)) for _ in range(80)],
                "tie",
                "tie",
            ]
        )
    )
    docs = create_documents_df(spark, [*rows, (None, "no id"), rows[-1]])
    costs = {16: 20, 64: 66, 128: 140}
    plan = pack_documents(docs, costs, shard_pieces=60)
    sequences = {row.bin_id: row for row in build_sequences(docs, plan).collect()}
    tokens_by_doc = defaultdict(list)
    for chunk in plan.orderBy("first_token").collect():
        sequence = sequences[chunk.bin_id].token_ids if chunk.n_tokens else []
        tokens_by_doc[chunk.doc_id] += sequence[chunk.bin_offset :][: chunk.n_tokens]
        assert len(sequence) == (chunk.bin_tokens or 0)
    expected = {
        **{doc_id: text or "" for doc_id, text in rows},
        None: "no id",
        rows[-1][0]: "tietie",
    }
    assert {
        doc_id: encoding.decode(tokens) for doc_id, tokens in tokens_by_doc.items()
    } == expected
    assert all(
        row.capacity == min(size for size in costs if size >= len(row.token_ids))
        for row in sequences.values()
    )


def test_packs_sample_documents_with_minimal_splits_and_padding(
    spark, sample_dir, encoding
):
    plan = best_fit_packing(spark, sample_dir)
    lengths = [
        (row["doc_id"], len(encoding.encode_ordinary(row["text"])))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(plan.groupBy("doc_id").sum("n_tokens"), lengths)
    assert plan.count() == sum(-(-length // 8192) for _, length in lengths)
    assert (
        sum(length for _, length in lengths)
        / sum(dict(plan.select("bin_id", "capacity").collect()).values())
        > 0.99
    )
