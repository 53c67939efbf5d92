"""The landing zone for downloaded exports and workbooks, backed by a folder or a Parquet table.

Both implementations provide the same three lookups and return the same rows. Jobs pass a
``transform`` that runs in the task that reads each file, so file contents are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lower,
    octet_length,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook import filesystem
from musterbook.operators.joins import skew_join
from musterbook.session import get_shuffle_partitions
from musterbook.sources import folders
from musterbook.sources.folders import Folder, is_workbook
from musterbook.sources.tables import read_table

cloudpickle.register_pickle_by_value(folders)

# A row-wise transform that consumes and drops ``csv_text`` and preserves the other columns.
FileTransform = Callable[[DataFrame], DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ENTRY_SCHEMA = "file_path string, is_file boolean, modified_at timestamp_ntz"


@dataclass(frozen=True)
class TableLandingZone:
    """A landing zone backed by a table with the ``landed_files`` schema, one row per file."""

    files: DataFrame

    def with_sizes(self, requests: DataFrame) -> DataFrame:
        """Add the ``size_bytes`` of the CSV file at each ``file_path``, or null if there is none."""
        sizes = self.files.select(
            "file_path", octet_length("csv_text").cast("bigint").alias("size_bytes")
        )
        return skew_join(requests, sizes, ["file_path"])

    def read_csv(self, requests: DataFrame, transform: FileTransform) -> DataFrame:
        """Apply ``transform`` to the CSV files and inner join the result to ``requests`` on ``file_path``."""
        # Downloads land in dated folders, so this range filter lets the scan skip files from other days.
        min_path, max_path = requests.agg(
            F.min("file_path"), F.max("file_path")
        ).first()
        files = self.files.where(
            col("file_path").between(lit(min_path), lit(max_path))
            & isnotnull("csv_text")
        )
        return skew_join(
            requests,
            transform(files.select("file_path", "csv_text")),
            ["file_path"],
            "inner",
        )

    def workbooks(self) -> DataFrame:
        """Return the ``file_path``, ``modified_at`` and ``workbook`` bytes of every workbook."""
        return self.files.where(isnotnull("workbook")).select(
            "file_path", "modified_at", "workbook"
        )


@dataclass(frozen=True)
class FolderLandingZone:
    """A landing zone backed by a folder. Tasks look up and read files individually, and only on request."""

    spark: SparkSession
    folder: str

    def with_sizes(self, requests: DataFrame) -> DataFrame:
        """See :meth:`TableLandingZone.with_sizes`. Reads file metadata only."""
        uri = self._uri()

        def add_sizes(batches):
            folder = Folder(uri)
            for batch in batches:
                paths = batch["file_path"].to_pylist()
                sizes = [
                    folder.size(path) if path and not is_workbook(path) else None
                    for path in paths
                ]
                yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

        return self._spread(requests).mapInArrow(
            add_sizes, _extend_schema(requests, "size_bytes bigint")
        )

    def read_csv(self, requests: DataFrame, transform: FileTransform) -> DataFrame:
        """See :meth:`TableLandingZone.read_csv`."""
        files = self.open(requests.where(~lower("file_path").endswith(".xlsx")))
        return transform(
            files.withColumn("csv_text", col("content").cast("string")).drop("content")
        )

    def workbooks(self) -> DataFrame:
        """See :meth:`TableLandingZone.workbooks`. Subfolders are listed recursively on the executors."""
        uri = self._uri()
        schema = StructType.fromDDL(_FILE_ENTRY_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
            def list_folders(batches):
                folder = Folder(uri)
                for batch in batches:
                    yield batch.filter(batch["is_file"]).cast(arrow_schema)
                    for row in batch.select(["file_path", "is_file"]).to_pylist():
                        listing = (
                            ()
                            if row["is_file"]
                            else folder.entries(row["file_path"], recursive)
                        )
                        matches = (
                            entry
                            for entry in listing
                            if (is_workbook(entry[0]) if entry[1] else not recursive)
                        )
                        yield from (
                            pa.record_batch(list(zip(*chunk)), arrow_schema)
                            for chunk in batched(matches, 10_000)
                        )

            return entries.mapInArrow(list_folders, schema)

        root = self.spark.sql(
            "SELECT '' AS file_path, false AS is_file, CAST(NULL AS timestamp_ntz) AS modified_at"
        )
        files = expand_folders(
            self._spread(expand_folders(root, recursive=False)), recursive=True
        )
        return self.open(files.drop("is_file")).withColumnRenamed("content", "workbook")

    def open(self, requests: DataFrame) -> DataFrame:
        """Return the rows of ``requests`` whose ``file_path`` exists, with the file's bytes as ``content``."""
        uri = self._uri()

        def read_files(batches):
            return Folder(uri).with_contents(batches)

        return self._spread(requests).mapInArrow(
            read_files, _extend_schema(requests, "content binary")
        )

    def arrivals(self) -> DataFrame:
        """Stream the ``file_path`` of each new file, excluding empty and hidden files."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        relative_path = substr(path, lit(len(self._uri().rstrip("/")) + 2))
        return reader.load(self.folder).select(relative_path.alias("file_path"))

    def _uri(self) -> str:
        return filesystem.qualify_path(self.spark, self.folder)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition on all columns to avoid skew from frequent paths, then sort each partition by path."""
        return df.repartition(
            get_shuffle_partitions(self.spark), *df.columns
        ).sortWithinPartitions("file_path")


LandingZone = TableLandingZone | FolderLandingZone


def open_landing_zone(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: str = "landed_files",
) -> LandingZone:
    """Return a landing zone backed by ``folder`` if given, otherwise by ``table`` in ``data_dir``."""
    return (
        FolderLandingZone(spark, folder)
        if folder
        else TableLandingZone(read_table(spark, data_dir, table))
    )


def _extend_schema(df: DataFrame, column_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(column_ddl)])
