"""Exact edit-distance joins that avoid a cross join.

Candidate pairs come from joining on hashed signatures that any two strings within the distance must
share, and are then verified on the full strings. Only hashed IDs are shuffled with the signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from musterbook.operators.joins import skew_join

# Strings up to this length use deletion signatures, whose count grows quadratically with length.
# Longer strings are split into three segments, which by then are long enough to be selective.
SHORT_TEXT_LENGTH = 48


def pairs_one_edit_apart(df: DataFrame, text_col: str) -> DataFrame:
    """Return pairs of distinct, non-empty strings at edit distance 1, as structs ``a`` and ``b``.

    ``a`` holds the row whose string sorts first. Candidates match when deleting a character from one
    gives the other, or deleting the same position makes them equal, so every candidate is a true match.
    """
    originals = df.select(xxhash64(text_col).alias("id"), col(text_col).alias("text"))
    deletions = originals.withColumn(
        "at", _explode_range(1, F.length("text"))
    ).withColumn("rest", xxhash64(_delete_char_at("at")))
    signatures = deletions.select("id", xxhash64("rest", "at").alias("signature"))
    substitutions = _join_on_signature(signatures, signatures).filter(
        col("a_id") < col("b_id")
    )
    insertions = _join_on_signature(
        deletions.select("id", "rest"), originals.select("id", xxhash64("text"))
    )
    a_text = col("a")[text_col]
    b_text = col("b")[text_col]
    return (
        _join_source_rows(substitutions.unionByName(insertions), df, df, [text_col])
        .filter(levenshtein(a_text, b_text, 1) == 1)
        .select(
            when(a_text < b_text, col("a")).otherwise(col("b")).alias("a"),
            when(a_text < b_text, col("b")).otherwise(col("a")).alias("b"),
        )
    )


def pairs_within_two_edits(
    probe_df: DataFrame,
    reference_df: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
) -> DataFrame:
    """Join each probe row ``a`` to every reference row ``b`` in the same group within two ``edits``.

    On both sides, ``text_col`` must be unique within each group.
    """
    hashed_probe, hashed_reference = (
        df.select(
            xxhash64(*group_cols, text_col).alias("id"),
            xxhash64(*group_cols).alias("scope"),
            col(text_col).alias("text"),
        )
        for df in (probe_df, reference_df)
    )
    candidates = _join_on_signature(
        _generate_signatures(hashed_probe, slack=2),
        _generate_signatures(hashed_reference, slack=0),
    )
    pairs = _join_source_rows(
        candidates, probe_df, reference_df, [*group_cols, text_col]
    )
    for key in group_cols:
        pairs = pairs.filter(col("a")[key].eqNullSafe(col("b")[key]))
    distance = levenshtein(col("a")[text_col], col("b")[text_col], 2)
    return pairs.withColumn("edits", distance).filter(col("edits") >= 0)


def _generate_signatures(df: DataFrame, slack: int) -> DataFrame:
    """Generate each string's ``signature`` values, allowing length and segment offset to vary by up to ``slack``."""
    length = F.length("text")
    # Position 0 deletes nothing, and the second deletion is always to the left of the first.
    deletion_signatures = (
        df.filter(length <= SHORT_TEXT_LENGTH + slack)
        .withColumn("first", _explode_range(0, length))
        .withColumn("text", _delete_char_at("first"))
        .withColumn("second", _explode_range(0, greatest(col("first") - 1, lit(0))))
        .select("id", xxhash64("scope", _delete_char_at("second")).alias("signature"))
    )
    # Two edits leave at least one of the three segments intact, shifted by at most two positions.
    width = (col("size") / 3).cast("int")
    segment = substr("text", width * col("index") + col("shift") + 1, width)
    segment_signatures = (
        df.filter(length > SHORT_TEXT_LENGTH - slack)
        .withColumn("size", _explode_range(length - slack, length + slack))
        .withColumn("index", _explode_range(0, 2))
        .withColumn("shift", _explode_range(-slack, slack))
        .select("id", xxhash64("scope", "size", "index", segment).alias("signature"))
    )
    return deletion_signatures.unionByName(segment_signatures)


def _explode_range(start: Column | int, end: Column | int) -> Column:
    return explode(sequence(lit(start), lit(end)))


def _delete_char_at(pos_col: str) -> Column:
    """Remove the character of ``text`` at the 1-based position in ``pos_col``."""
    return concat(F.left("text", col(pos_col) - 1), substr("text", col(pos_col) + 1))


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two (id, signature) DataFrames on the signature and return the ``a_id``, ``b_id`` pairs."""
    # Spark estimates an exploded table's size from its input, so force a sort-merge join to prevent a broadcast.
    joined = (
        left.toDF("a_id", "signature")
        .hint("merge")
        .join(right.toDF("b_id", "signature"), "signature")
    )
    return joined.drop("signature")


def _join_source_rows(
    candidates: DataFrame, left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    pairs = candidates.distinct()
    for side, df in (("a", left), ("b", right)):
        source_rows = df.select(
            xxhash64(*key_cols).alias(f"{side}_id"), struct("*").alias(side)
        )
        pairs = skew_join(pairs, source_rows, [f"{side}_id"], "inner")
    return pairs.select("a", "b")
