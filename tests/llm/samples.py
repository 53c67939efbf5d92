"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import create_df

SYLLABLES = {
    "north": ["th", "er", "ing", "st", "ou", "an", "wh", "ed", "ly", "or"],
    "south": ["ción", "ña", "os", "ll", "ue", "do", "ra", "ja", "an", "es"],
    "east": ["ки", "на", "во", "ст", "ра", "ли", "же", "мо", "ть", "ус"],
}

# Inputs every operator must handle: null, empty, blank, no letters, multibyte characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "123 456 !!!",
    "\x00",
    "😀 日本語 İß",
    "x" * 30_000,
]

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = [
    "checksum",
    "score",
    "outcome",
    "turn",
    "label",
    "spans",
    "start",
    "leaks",
    "words",
    "bucket",
    "payload",
]

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}


def generate_words(
    chance: random.Random, count: int, language: str = "north"
) -> list[str]:
    return [
        "".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int, language: str = "north") -> str:
    return " ".join(generate_words(chance, count, language))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in chance.sample(range(len(words)), num_edits):
        words[i] = f"edit{chance.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, texts) -> DataFrame:
    """Create a multi-partition DataFrame with conflicting column names. Texts without an id use their index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_df(
        spark,
        rows,
        doc_id="bigint",
        text="string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    ).repartition(3)


def write_corpus(output_dir: Path, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.execute(sql).fetchall()
