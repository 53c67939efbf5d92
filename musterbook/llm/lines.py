"""Line-level deduplication of repeated blocks, such as menus and footers, keeping the first occurrence.

Each window of consecutive lines is hashed to a digest, so texts are shuffled only once, to join them
with the positions to remove. Windows shared by most documents are counted map-side before the
shuffle, and adaptive query execution splits the skewed join partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from musterbook.llm.frames import (
    DOCUMENT_KEY,
    matches_document_key,
    select_keyed_texts,
    let,
    unique_column_name,
)
from musterbook.llm.tasks import select_id_and_text
from musterbook.operators.joins import skew_join


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``n_spans`` (removed runs).

    Lines are split on line feeds and compared exactly. Among identical windows of ``window`` lines, the
    first by id and position is kept; any line covered by a later one is removed, even in the same document.
    Whitespace-only windows are not deduplicated.

    A null text stays null and has no lines. Texts shorter than a window are unchanged. Rows with the same
    id and text count as one document and get the same result; null ids sort first. Other columns are ignored.
    """
    return _with_dedup_result(select_id_and_text(docs), window, "outcome").select(
        "doc_id", "outcome.*"
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Apply ``dedup_lines``, preserving all columns. Drop rows where removing lines leaves only whitespace."""
    result_col = unique_column_name(docs, "outcome")
    result = col(result_col)
    deduped = _with_dedup_result(docs, window, result_col).filter(
        (result.n_removed == 0) | result.text.rlike(r"\S")
    )
    return deduped.withColumn("text", result.text).drop(result_col)


def _with_dedup_result(docs: DataFrame, window: int, result_col: str) -> DataFrame:
    duplicates_df = _find_duplicate_windows(docs, window).select(
        struct(*DOCUMENT_KEY, "starts").alias(result_col)
    )
    duplicates = col(result_col)
    joined = docs.join(duplicates_df, matches_document_key(duplicates), "left")
    starts = coalesce(duplicates.starts, array().cast("array<int>"))
    # Bind the lines to a lambda argument so the text is split once, not once per retained segment.
    return joined.withColumn(
        result_col,
        explode(
            transform(
                array(_split_lines()),
                lambda lines: _remove_windows(lines, starts, window),
            )
        ),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``starts`` of duplicate windows, excluding first occurrences, for documents that have any."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(_: Column, start: Column) -> Column:
            content = array_join(F.slice(lines, start + 1, window), "\n")
            return when(
                (start + window <= size(lines)) & content.rlike(r"\S"),
                unhex(sha1(content)),
            )

        return transform(lines, hash_window)

    digests = let(_split_lines(), hash_windows)
    windows = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, posexplode(digests).alias("start", "digest"))
        .dropna(subset="digest")
    )
    location = struct(*DOCUMENT_KEY, "start")
    digest_counts = windows.groupBy("digest").agg(
        F.min(location).alias("first"), count("*").alias("places")
    )
    repeated_digests = digest_counts.filter(col("places") > 1).drop("places")
    duplicates = skew_join(windows, repeated_digests, ["digest"], "inner").filter(
        location != col("first")
    )
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("start")).alias("starts")
    )


def _remove_windows(lines: Column, starts: Column, window: int) -> Column:
    """Merge the windows at ``starts`` and keep the segments of ``lines`` outside them."""
    n_lines = coalesce(array_size(lines), lit(0))
    segment_starts = concat(
        array(lit(0)), transform(starts, lambda start: start + window)
    )
    segments = zip_with(
        segment_starts,
        concat(starts, array(n_lines)),
        lambda start, end: struct(
            start.alias("first"), greatest(end - start, lit(0)).alias("size")
        ),
    )
    retained_lines = flatten(
        transform(
            segments, lambda segment: F.slice(lines, segment.first + 1, segment.size)
        )
    )
    n_retained = aggregate(segments, lit(0), lambda acc, segment: acc + segment.size)
    span_starts = F.filter(
        starts,
        lambda start, index: (index == 0) | (start > get(starts, index - 1) + window),
    )
    return struct(
        array_join(retained_lines, "\n").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - n_retained).cast("bigint").alias("n_removed"),
        size(span_starts).cast("bigint").alias("n_spans"),
    )
