"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the columns of ``docs``, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.frames import ensure_min_partitions, stage_and_clean_shuffle
from musterbook.llm.language import fit_language_model, filter_by_language
from musterbook.llm.lines import drop_repeated_lines
from musterbook.llm.minhash import Similarity
from musterbook.llm.near_duplicates import drop_near_duplicates
from musterbook.llm.packing import pack_documents
from musterbook.sources.tables import read_raw_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one of the languages learned from ``lang``.

    Documents whose text is null or has no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    return filter_by_language(docs, fit_language_model(docs), min_score=0.5)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows (keeping the first), drop documents left empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs, window=3).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group even if that row repeats."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_raw_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A document with no tokens gets one unassigned row."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean ``documents`` and return the packing plan. Each stage is materialized in the shared directory."""
    docs = ensure_min_partitions(
        read_raw_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    )
    for _, stage in STAGES:
        docs = stage_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
