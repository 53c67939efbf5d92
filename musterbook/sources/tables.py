"""Readers for source tables (a Parquet file or folder named ``<name>.parquet``) and job output tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from musterbook import filesystem, layouts
from musterbook.operators.columns import require_columns


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read all columns of a source table, failing fast if any of ``required_columns`` is missing."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), required_columns, name
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and select the columns of its documented schema."""
    schema = layouts.TABLE_SCHEMAS[name]
    return read_raw_table(spark, data_dir, name, schema).select(*schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register source tables (all by default) as temporary views with the same names."""
    for name in names or layouts.TABLE_SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
