"""Test the column-wise BWT against sorted suffixes, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import bwt
from musterbook.llm.queries import substring_dedup
from musterbook.llm.substrings import remove_repeated_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows, read_rows


def expected_substring_results(rows: list[tuple], length: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in rows
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, repeated in zip(text, mask) if not repeated),
            )
        )
    return results


@pytest.mark.parametrize(
    ("alphabet", "pile_rows", "limit"),
    [(b"a", 9, 200), (b"ab", 9, 4), (b"abcde", 99, 300), (range(256), 50, 9)],
)
def test_bwt_lcp_and_suffix_array_match_sorted_suffixes(
    tmp_path, monkeypatch, alphabet, pile_rows, limit
):
    monkeypatch.setattr(bwt, "PILE_ROWS", pile_rows)
    rng = random.Random(limit)
    strings = [
        bytes(alphabet),
        *[bytes(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(30)] * 2,
    ]
    strings.sort(key=len, reverse=True)
    suffixes = sorted(
        (text[start:], index, start)
        for index, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    sizes = np.array([len(text) for text in strings])
    with bwt.scratch_files(str(tmp_path)) as files:
        transform, lcp = bwt.build_transform(
            np.frombuffer(b"".join(strings), np.uint8), sizes, limit, files
        )
    assert transform.tolist() == [
        start and 1 + list(alphabet).index(strings[index][start - 1])
        for _, index, start in suffixes
    ]
    assert lcp.tolist() == [
        0,
        *[
            min(limit, len(os.path.commonprefix([a[0], b[0]])))
            for a, b in zip(suffixes, suffixes[1:])
        ],
    ]
    assert bwt.build_suffix_array(transform, sizes).tolist() == [
        sum(sizes[:index] + 1) + start for _, index, start in suffixes
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length", [1, 6, 11, 16, 21])
def test_multibyte_symbols_find_repeats_at_every_byte_offset(
    tmp_path, monkeypatch, length
):
    monkeypatch.setattr(bwt, "PILE_ROWS", 100)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0 a", [9, 1, 1], k=length + rng.randrange(40)))
        for _ in range(40)
    ]
    deduped = [list(text) for text in texts]
    with bwt.scratch_files(str(tmp_path)) as files:
        for index, start, end in bwt.find_repeated_spans(
            [text.encode() for text in texts], length, files
        ):
            deduped[index][start:end] = [""] * (end - start)
    assert ["".join(chars).encode() for chars in deduped] == [
        row[-1] for row in expected_substring_results(list(enumerate(texts)), length)
    ]


@pytest.mark.parametrize(("length", "collection"), [(200, 2048), (25, 8), (1, 2048)])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, collection):
    rng = random.Random(length)
    passage = prose(rng, 70, "south")
    long_text = prose(rng, 9000)
    phrase = prose(rng, 9)
    at_threshold = prose(rng, 99)[:length]
    too_short = prose(rng, 99)[: length - 1]
    texts = [
        f"{prose(rng, rng.randrange(60))} {passage} {prose(rng, rng.randrange(60))}"
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 200)[::-1][:9000][::-1],
        phrase * 9,
        f"{passage}|{passage}"[::-1],
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        passage[:150],
        passage[150:300],
    ]
    duplicate = prose(rng, 80, "east")
    rows = [
        *enumerate(texts),
        (99, duplicate),
        (99, duplicate),
        (99, prose(rng, 80, "east")),
        (None, passage.upper() + passage),
    ]
    actual = remove_repeated_substrings(
        create_documents_df(spark, rows), length, collection
    ).collect()
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual],
        expected_substring_results(rows, length),
    )


def test_substring_dedup_hashes_retained_bytes_of_real_documents(spark):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    expected = expected_substring_results(
        [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")],
        200,
    )
    digests = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected
    ]
    assert_same_rows(substring_dedup(spark, corpus_dir), digests)
