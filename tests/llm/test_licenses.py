"""Test licence scanning against a brute-force phrase search and on reworded notices."""

import random
import re

from musterbook.llm import licenses
from musterbook.llm.license_templates import BASE_PHRASES, NOTICES
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.queries import license_scan
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose, write_corpus
from tests.support import assert_same_rows, get_final_plan, create_df, read_rows


def expected_base_row(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_on_consecutive_words(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    tokens = "CC cc by BY- all ALL rights Reserved. general public LICENSE licensé LİCENSE _ \n".split(
        " "
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "by cc",
        "cc by " * 20_000,
        *[row["text"] for row in read_rows(sample_dir, "documents")],
    ]
    rows = license_scan(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    ).collect()
    assert_same_rows(
        [row[:6] for row in rows], [expected_base_row(*row) for row in enumerate(texts)]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_matches_reworded_notice_as_one_span_and_ignores_shuffled_notice(spark):
    rng = random.Random(2)
    notice = re.findall(r"\w+", NOTICES["mit"])
    reworded = [*notice[:12], "kindly", "and", "freely", *notice[12:26], *notice[28:]]
    reversed_trigrams = [
        word
        for start in range(len(notice) // 3 * 3, -1, -3)
        for word in notice[start : start + 3]
    ]
    texts = [
        f"{prose(rng, 30)} {' '.join(body)} {prose(rng, 9)}"
        for body in (notice, reworded, reversed_trigrams)
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(create_documents_df(spark, texts)).collect()
    }
    assert [tuple(match) for match in matches_by_doc[0]] == [
        (30, 29 + len(notice), "mit notice", "mit", 1.0)
    ]
    assert [tuple(match) for match in matches_by_doc[1]] == [
        (30, 29 + len(reworded), "mit notice", "mit", 1 - 2 / len(notice))
    ]
    assert matches_by_doc[2] == []


def test_handles_custom_templates_duplicate_rows_and_null_ids_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "BROADCAST_GRAMS", 0)
    rows = [
        ("word", "w", "Copyleft", 1.0),
        ("none", "n", None, 1.0),
        ("long", "l", "free for all to use", 0.8),
    ]
    templates = create_df(
        spark, rows, name="string", label="string", text="string", min_coverage="double"
    )
    docs = create_documents_df(
        spark,
        [
            (1, "copyleft"),
            (1, "copyleft"),
            (1, "free for all to"),
            (None, "a COPYLEFT"),
        ],
    )
    result_df = scan_licenses(docs, templates)
    actual = [
        (row.doc_id, row.n_words, [match.label for match in row.matches])
        for row in result_df.collect()
    ]
    assert_same_rows(actual, [(1, 1, ["w"]), (1, 4, ["l"]), (None, 2, ["w"])])
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
