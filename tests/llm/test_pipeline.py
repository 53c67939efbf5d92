"""Test that each pipeline stage removes only the documents it is expected to filter out."""

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    prose,
    write_corpus,
)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    benchmark_text = prose(rng, 30)
    footer = "\n".join(prose(rng, 5) for _ in range(3))
    clean_docs = [
        (prose(rng, 150, language), language) for language in ("north", "south") * 15
    ]
    injected_docs = {
        100: None,
        101: "",
        102: "404 / 500",
        103: f"{prose(rng, 60)}\n{footer}",
        104: f"{prose(rng, 60)}\n{footer}",
        105: footer,
        106: apply_random_edits(rng, clean_docs[0][0], 1),
        107: f"{prose(rng, 200)} {benchmark_text} {prose(rng, 50)}",
        108: prose(rng, 20_000),
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_docs)] + list(
        injected_docs.items()
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[1]],
        benchmark=[(0, benchmark_text), (None, None)],
    )
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "with.dot", "_lookup_0", "Kept"], lit("extra")
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        extra_columns
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {105}, {106}, {107}]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected_ids -= dropped_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )
    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == len(docs_by_id) and all(
        row.n_chars == len(row.text) for row in docs_by_id.values()
    )
    assert (
        footer in docs_by_id[103].text
        and docs_by_id[104].text == injected_docs[104].partition("\n")[0]
    )
    packing_plan = corpus_pipeline.packing(spark, docs_df, corpus_dir).collect()
    assert {chunk.doc_id for chunk in packing_plan} == expected_ids
    assert all(
        chunk.bin_offset + chunk.n_tokens <= chunk.bin_tokens <= chunk.capacity
        for chunk in packing_plan
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, benchmark=[(0, "a made-up item of a benchmark")])
    ).isEmpty()
