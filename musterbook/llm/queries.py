"""Jobs that run each corpus operator, with its production settings, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from musterbook.llm.decontamination import find_leaks
from musterbook.llm.frames import in_fold, ensure_min_partitions
from musterbook.llm.language import fit_language_model, identify_languages
from musterbook.llm.license_templates import BASE_PHRASES
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.lines import dedup_lines
from musterbook.llm.minhash import Similarity
from musterbook.llm.near_duplicates import group_near_duplicates
from musterbook.llm.packing import pack_documents
from musterbook.llm.search import top_inner_products
from musterbook.llm.substrings import remove_repeated_substrings
from musterbook.llm.toxicity import fit_toxicity_model, score_toxicity
from musterbook.llm.warc import index_captures, read_records, write_archives
from musterbook.sources.tables import read_raw_table
from musterbook.workspace import new_scratch_path


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the base phrase matches and where they start.
    ``labels`` covers all templates, and ``score`` is the highest template coverage, or 0 if none match.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["name"].isin(*BASE_PHRASES))
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        col("n_words").cast("bigint"),
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.coverage), lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and index each page's capture."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_raw_table(spark, sf_dir, "pages", ["page_id", "url", "html"]), archive_dir
    )
    return index_captures(read_records(spark, archive_dir)).drop("n_segments")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (one of five)."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs,
        read_raw_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).filter(~held_out),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, sf_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and return each document's removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        _read_documents(spark, sf_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (one of four)."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = read_raw_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256.0
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plan for packing document pieces into sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_documents(spark, sf_dir)).drop("checksum")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, with the item ids and the highest longest-common-subsequence share."""
    benchmark = read_raw_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    return find_leaks(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        coalesce(array_max("leaks.lcs_share"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that appear earlier in the corpus."""
    return dedup_lines(_read_documents(spark, sf_dir), window=3)


JOBS = {
    job.__name__: job
    for job in (
        license_scan,
        warc_round_trip,
        toxicity_scores,
        near_dedup,
        substring_dedup,
        language_id,
        top_k_search,
        best_fit_packing,
        benchmark_decontamination,
        line_dedup,
    )
}


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_raw_table(spark, sf_dir, "documents", ["doc_id", "text"])
    )
