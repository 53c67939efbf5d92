"""Test jobs against their reference SQL, on empty tables, and through the CLI."""

import re

import pyarrow.parquet as pq
import pytest

from musterbook import cli
from musterbook.jobs import get_reference_sql
from musterbook.llm.queries import JOBS
from tests.llm.samples import query_corpus, write_corpus
from tests.support import assert_same_rows, get_final_plan


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir),
        query_corpus(sample_dir, get_reference_sql(JOBS[name])),
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_no_rows_and_plan_avoids_slow_operators(
    spark, tmp_path, name
):
    result_df = JOBS[name](spark, write_corpus(tmp_path))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_final_plan(result_df),
    )
    assert not result_df.collect()


def test_cli_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    corpus_dir = write_corpus(tmp_path, documents=[(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
    assert (
        cli.main(["line_dedup", corpus_dir, "--save", f"{corpus_dir}/cleaned"], JOBS)
        == 0
    )
    assert pq.read_table(f"{corpus_dir}/cleaned").sort_by("doc_id")[
        "text"
    ].to_pylist() == ["a\nb\nc", "d"]
