"""Writers for plain Parquet tables: full overwrite, partition overwrite and idempotent append.

Partitions are calendar periods, so there are few enough to collect their values to the driver.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from musterbook.errors import PublishError
from musterbook.sources.tables import read_parquet_or_empty

log = logging.getLogger(__name__)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back. If it is partitioned, each partition's row count is verified."""
    if partition_by:
        write_verified(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> dict[str, int]:
    """Overwrite the partitions present in ``df`` and leave the files of all others untouched.

    Returns the verified row count of each overwritten partition.
    """
    return write_verified(df, path, partition_by, keep_others=True)


def append_new(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Append only rows with a new key, so retries are idempotent, and return the table.

    ``key_cols`` must be unique within ``df``. ``among`` filters the existing rows to those that could
    share a key, such as those of the same weeks. Each append writes to its own directory, so
    partial output from a killed write cannot be committed by the next one.
    """
    spark, schema = df.sparkSession, df.schema
    existing_df = read_parquet_or_empty(spark, path, schema)
    new_df = df.join(
        existing_df if among is None else existing_df.filter(among),
        list(key_cols),
        "anti",
    ).select(*schema.names)
    new_df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
        f"{path}/append={uuid.uuid4()}"
    )
    return read_parquet_or_empty(spark, path, schema)


def list_partition_values(df: DataFrame, partition_by: str) -> list:
    """Return the sorted distinct values of a partition column."""
    return sorted(value for (value,) in df.select(partition_by).distinct().collect())


def partition_name(partition_by: Sequence[str]) -> Column:
    """Format a row's partition values as the string used to report row counts."""
    return concat_ws("/", *partition_by)


def write_verified(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    keep_others: bool = False,
    regroup: bool = True,
) -> dict[str, int]:
    """Overwrite ``path`` and verify each written partition's row count against ``df``.

    ``df`` is cached for the write and the count, so it is computed only once. With ``regroup``,
    the data is rebalanced so that each partition is written as a few evenly sized files.
    """
    partition_key = partition_name(partition_by)
    df = df.select("*").cache()
    try:
        writer = (
            df.hint("rebalance", *partition_by) if regroup else df
        ).write.partitionBy(*partition_by)
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        ).parquet(path, "overwrite")
        row_counts = dict(sorted(df.groupBy(partition_key).count().collect()))
    finally:
        df.unpersist()
    verify_counts(
        read_parquet_or_empty(df.sparkSession, path, df.schema).filter(
            partition_key.isin(*row_counts)
        ),
        partition_key,
        row_counts,
    )
    for partition, count in row_counts.items():
        log.info("stored %d rows for %s in %s", count, partition, path)
    return row_counts


def verify_counts(
    df: DataFrame, partition_key: Column, expected: Mapping[str, int]
) -> None:
    """Raise ``PublishError`` unless the row counts of ``df`` by ``partition_key`` match ``expected``."""
    actual = dict(df.groupBy(partition_key).count().collect())
    mismatches = [
        f"{partition}: expected {expected.get(partition, 0)} rows, found {actual.get(partition, 0)}"
        for partition in sorted({*expected, *actual})
        if expected.get(partition, 0) != actual.get(partition, 0)
    ]
    if mismatches:
        raise PublishError("; ".join(mismatches))
