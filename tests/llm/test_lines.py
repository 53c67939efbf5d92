"""Test line deduplication against a sequential reference implementation."""

import random

from musterbook.llm.lines import dedup_lines, drop_repeated_lines
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows


def expected_line_results(texts: list[str | None]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                removed.update(range(start, start + 3))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        rows.append(
            (
                doc_id,
                text and deduped_text,
                len(lines),
                len(removed),
                sum(i - 1 not in removed for i in removed),
            )
        )
    return rows


def test_dedup_lines_matches_sequential_reference(spark):
    rng = random.Random(3)
    lines = ["a", "b", "c", "A", "é", "a ", "", " ", "d\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n" * 9,
        "\n".join(f"line {i % 30_000}" for i in range(50_000)),
    ]
    assert_same_rows(
        dedup_lines(create_documents_df(spark, texts)), expected_line_results(texts)
    )


def test_duplicate_rows_get_same_result_and_null_ids_sort_first(spark):
    docs = create_documents_df(
        spark, [(1, "a\nb\nc"), (1, "a\nb\nc"), (1, "x\ny\nz\nw"), (None, "x\ny\nz")]
    )
    expected = [
        (1, "a\nb\nc", 3, 0, 0),
        (1, "a\nb\nc", 3, 0, 0),
        (1, "w", 4, 3, 1),
        (None, "x\ny\nz", 3, 0, 0),
    ]
    assert_same_rows(dedup_lines(docs), expected)


def test_filter_preserves_columns_and_drops_only_documents_emptied_by_dedup(spark):
    docs = create_documents_df(spark, ["a\nb\nc", "a\nb\nc", "a\nb\nc\nd", "", None])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (0, "a\nb\nc", "extra"),
        (2, "d", "extra"),
        (3, "", "extra"),
        (4, None, "extra"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "outcome"), expected)
