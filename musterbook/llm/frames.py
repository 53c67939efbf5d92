"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from musterbook.llm.tasks import select_id_and_text
from musterbook.workspace import stage

# Composite key of id and text checksum, which distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "checksum"]

# Maximum row count to broadcast, assuming narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checksum() -> Column:
    """Return the hash of ``text`` used as the checksum in ``DOCUMENT_KEY``."""
    return F.hash(col("text").cast("string"))


def matches_document_key(key: Column) -> Column:
    """Build a null-safe condition matching a row's ``doc_id`` and text checksum to a ``DOCUMENT_KEY`` struct."""
    return col("doc_id").eqNullSafe(key.doc_id) & (checksum() == key.checksum)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return select_id_and_text(docs).select(
        "doc_id", checksum().alias("checksum"), "text"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even when used inside an array lambda."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small enough. Otherwise a join shuffles it."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def hash_block_id(num_blocks: Column | int, *key_cols: Column | str) -> Column:
    """Hash ``key_cols`` uniformly to a block id in ``[0, num_blocks)``. Deterministic across retries."""
    return pmod(xxhash64(*key_cols), lit(num_blocks))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it has so few partitions (e.g. a single row group) that most cores would be idle."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        docs.select(spark_partition_id().alias("part"))
        .agg(approx_count_distinct("part"))
        .first()[0]
    )
    return (
        docs.repartition(num_cores, "doc_id")
        if 0 < 2 * num_partitions < num_cores
        else docs
    )


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage ``df`` with eager shuffle cleanup, so shuffle files do not accumulate on disk across a job's steps."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
