"""A Parquet table whose partitions are swapped atomically.

An in-place overwrite leaves a partition briefly missing, and a crash at that point loses it.
Here every write goes to a new directory and takes effect when the next numbered commit record is
published. That record lists all current directories, so a reader opens only the latest record and sees
each partition either before or after a write. Superseded directories are retained for active readers.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from musterbook import filesystem
from musterbook.errors import CommitConflictError
from musterbook.operators.joins import skew_join
from musterbook.sinks.tables import (
    partition_name,
    list_partition_values,
    verify_counts,
    write_verified,
)
from musterbook.sources.tables import create_empty_df

# Config key and default for a new table's bucket count. The count is fixed at table creation.
BUCKETS_SETTING = "spark.musterbook.buckets"
DEFAULT_BUCKETS = "4"


class PartitionInfo(NamedTuple):
    """A partition's directory, row count and the versions that wrote it. The highest version is current."""

    folder: str
    row_count: int
    versions: list[str]


def format_version(number: int) -> str:
    """Zero-pad a counter, such as a micro-batch id, into a version string that sorts in numeric order."""
    return f"{number:019d}"


class VersionedTable:
    """A table partitioned by ``partition_by`` and bucketed by ``bucket_by`` within each partition.

    Versions must be strictly increasing. If two writers start from the same snapshot, and so claim
    the same version, the second fails with a ``CommitConflictError``. With ``any_order``, writers that
    overwrite whole partitions may run concurrently: the highest version of each partition wins,
    regardless of commit order, and the partition records all versions that wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        any_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.bucket_by = bucket_by
        self.any_order = any_order
        self._log = f"{path}/commits"

    def is_new(self) -> bool:
        """Return whether the table has no commits."""
        return not self._is_committed(0)

    def parts(self) -> dict[str, PartitionInfo]:
        """Return the current partitions by name. Buckets are named ``<partition>_<bucket number>``."""
        return _parse_partitions(self._record(self._commit_count() - 1))

    def has(self, version: str) -> bool:
        """Return whether ``version`` is committed or superseded, in which case a restarted job skips it."""
        return self._has(self._record(self._commit_count() - 1), version)

    def next_version(self) -> str:
        """Return the next version of a sequentially versioned table. Call this before reading the table."""
        return format_version(self._commit_count())

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of some or all partitions or buckets. Later commits do not change the result."""
        snapshot = self.parts()
        if partitions is not None:
            requested = set(map(str, partitions))
            snapshot = {
                name: info
                for name, info in snapshot.items()
                if requested & {name, name.rpartition("_")[0]}
            }
        return self._rows(snapshot)

    def commit(
        self,
        version: str,
        df: DataFrame,
        partitions: Iterable = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions or buckets present in ``df``, and truncate any others listed in ``partitions``."""
        folder = uuid.uuid4().hex
        num_buckets = self._buckets()
        output_df = df.select(
            *self.schema.names, self._part_name(num_buckets).alias("part")
        )
        regroup = regroup and self.partition_by is not None
        written_counts = write_verified(
            output_df, f"{self.path}/data/{folder}", ["part"], regroup=regroup
        )
        row_counts = (
            dict.fromkeys(map(str, partitions) if self.partition_by else ["all"], 0)
            | written_counts
        )
        while not self._try_to_record(version, folder, row_counts, num_buckets):
            pass

    def upsert(
        self,
        version: str,
        df: DataFrame,
        key_cols: Sequence[str],
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_cols``, rewriting only the affected partitions or buckets.

        Pass all keys to replace as ``keys`` when some of them have no rows in ``df`` and should be deleted.
        """
        keys = df if keys is None else keys
        if affected_partitions := list_partition_values(
            keys.select(self._part_name(self._buckets()).alias("part")), "part"
        ):
            unchanged_df = skew_join(
                self.read(affected_partitions), keys.select(*key_cols), key_cols, "anti"
            )
            self.commit(version, unchanged_df.unionByName(df), affected_partitions)

    def verify(self) -> None:
        """Raise unless every partition's current row count matches the count in the commit log."""
        snapshot = self.parts()
        expected_counts = {name: info.row_count for name, info in snapshot.items()}
        verify_counts(
            self._rows(snapshot), self._part_name(self._buckets()), expected_counts
        )

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need, for a retention job to expire. Reads the whole commit log."""
        all_folders, current_folders = set(), []
        for commit_id in range(self._commit_count()):
            current_folders = self._folders(_parse_partitions(self._record(commit_id)))
            all_folders.update(current_folders)
        return sorted(all_folders.difference(current_folders))

    def _try_to_record(
        self, version: str, folder: str, row_counts: dict[str, int], num_buckets: int
    ) -> bool:
        """Try to publish the next commit record. Return False if another writer claims its id first."""
        commit_id = self._commit_count()
        latest_record = self._record(commit_id - 1)
        if self._has(latest_record, version):
            raise CommitConflictError(f"{self.path} already has version {version}")
        snapshot = _parse_partitions(latest_record)
        for name, row_count in row_counts.items():
            versions = (
                sorted([*snapshot[name].versions, version])
                if self.any_order and name in snapshot
                else [version]
            )
            folder_and_count = (
                (folder, row_count) if version == versions[-1] else snapshot[name][:2]
            )
            snapshot[name] = PartitionInfo(*folder_and_count, versions)
        record_json = json.dumps(
            {"version": version, "buckets": num_buckets, "parts": snapshot}
        )
        try:
            filesystem.publish_text(
                self.spark, self._log, f"{format_version(commit_id)}.json", record_json
            )
        except CommitConflictError:
            return False
        return True

    def _has(self, record: dict, version: str) -> bool:
        if self.any_order:
            return any(
                version in info.versions for info in _parse_partitions(record).values()
            )
        return version <= record.get("version", "")

    def _is_committed(self, commit_id: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self._log}/{format_version(commit_id)}.json"
        )

    def _commit_count(self) -> int:
        """Count commits by exponential search. Commit ids are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self._is_committed(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda commit_id: not self._is_committed(commit_id),
        )

    def _record(self, commit_id: int) -> dict:
        return (
            json.loads(
                filesystem.read_text(
                    self.spark, f"{self._log}/{format_version(commit_id)}.json"
                )
            )
            if commit_id >= 0
            else {}
        )

    def _buckets(self) -> int:
        if not self.bucket_by:
            return 1
        if self.is_new():
            return int(self.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS))
        return self._record(0)["buckets"]

    def _part_name(self, num_buckets: int) -> Column:
        name = partition_name([self.partition_by]) if self.partition_by else lit("all")
        return (
            concat_ws("_", name, pmod(xxhash64(self.bucket_by), lit(num_buckets)))
            if self.bucket_by
            else name
        )

    def _folders(self, snapshot: dict[str, PartitionInfo]) -> list[str]:
        return [
            f"{self.path}/data/{info.folder}/part={name}"
            for name, info in snapshot.items()
            if info.row_count
        ]

    def _rows(self, snapshot: dict[str, PartitionInfo]) -> DataFrame:
        folders = self._folders(snapshot)
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, self.schema)
        )


def _parse_partitions(record: dict) -> dict[str, PartitionInfo]:
    return {
        name: PartitionInfo(*fields) for name, fields in record.get("parts", {}).items()
    }
