"""Tests for sink overwrite semantics, isolation and failure handling."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from threading import Barrier

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from musterbook import filesystem, layouts
from musterbook.errors import CommitConflictError, PublishError
from musterbook.sinks import tables as file_tables
from musterbook.sinks.csv_files import read_written_csv, write_csv
from musterbook.sinks.versioned import VersionedTable, format_version
from musterbook.sources.tables import read_parquet_or_empty
from tests.support import assert_same_rows, list_data_files, create_df

SCHEMA = {"week": "date", "key": "int", "value": "string"}
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)


@pytest.fixture
def weekly(spark):
    return lambda *rows: create_df(spark, rows, **SCHEMA)


@pytest.fixture
def versioned(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), layouts.schema(SCHEMA), "week")


def test_partition_overwrite_preserves_other_partitions(spark, weekly, tmp_path):
    path = str(tmp_path)
    file_tables.replace_table(
        weekly((FIRST, 1, "a"), (FIRST, 2, "a"), (SECOND, 1, "a")), path, ["week"]
    )
    other_partition_files = list_data_files(tmp_path / f"week={SECOND}")
    for _ in range(2):
        assert file_tables.replace_partitions(
            weekly((FIRST, 3, "b")), path, ["week"]
        ) == {str(FIRST): 1}
    assert_same_rows(
        read_parquet_or_empty(spark, path, layouts.schema(SCHEMA)),
        [(FIRST, 3, "b"), (SECOND, 1, "a")],
    )
    assert other_partition_files and other_partition_files <= list_data_files(tmp_path)


def test_row_count_mismatch_raises_publish_error(weekly):
    with pytest.raises(PublishError, match="2024-01-08: expected 2 rows, found 0"):
        expected_counts = {str(FIRST): 1, str(SECOND): 2}
        file_tables.verify_counts(
            weekly((FIRST, 1, "a")),
            file_tables.partition_name(["week"]),
            expected_counts,
        )


def test_append_skips_existing_keys_without_rewriting_files(weekly, tmp_path):
    file_tables.append_new(weekly((FIRST, 1, "old")), str(tmp_path), ["key"], ["week"])
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        batch = weekly((FIRST, 1, "new"), (SECOND, 2, "new"))
        stored_df = file_tables.append_new(
            batch, str(tmp_path), ["key"], ["week"], col("week") >= FIRST
        )
    assert_same_rows(stored_df, [(FIRST, 1, "old"), (SECOND, 2, "new")])
    assert files_before < list_data_files(tmp_path)


def test_snapshot_is_isolated_from_partition_overwrite(weekly, versioned):
    assert versioned.read().isEmpty()
    versioned.commit(format_version(9), weekly((FIRST, 1, "a"), (SECOND, 1, "a")))
    snapshot = versioned.read()
    versioned.commit(
        format_version(10), weekly((FIRST, 2, "b")), partitions=[FIRST, SECOND]
    )
    assert_same_rows(snapshot, [(FIRST, 1, "a"), (SECOND, 1, "a")])
    assert_same_rows(versioned.read(), [(FIRST, 2, "b")])
    assert len(versioned.superseded_folders()) == 2


def test_uncommitted_rows_are_not_visible(weekly, versioned, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    versioned.commit(format_version(0), weekly((FIRST, 1, "a")))
    files_before = list_data_files(tmp_path)
    monkeypatch.setattr("musterbook.filesystem.publish_text", raise_interrupted)
    with suppress(InterruptedError):
        versioned.commit(format_version(1), weekly((FIRST, 2, "b")))
    assert files_before < list_data_files(tmp_path) and not versioned.has(
        format_version(1)
    )
    assert_same_rows(versioned.read(), [(FIRST, 1, "a")])


def test_second_write_of_same_version_raises_commit_conflict(weekly, versioned):
    version_a = versioned.next_version()
    version_b = versioned.next_version()
    versioned.upsert(version_a, weekly((FIRST, 1, "a")), ["key"])
    with pytest.raises(CommitConflictError):
        versioned.upsert(version_b, weekly((FIRST, 2, "b")), ["key"])
    assert_same_rows(versioned.read(), [(FIRST, 1, "a")])


def test_exactly_one_concurrent_publish_to_same_path_succeeds(spark, tmp_path):
    barrier = Barrier(2)

    def publish_files(writer: str) -> list[int]:
        successful_attempts = []
        for attempt in range(200):
            barrier.wait(timeout=60)
            with suppress(CommitConflictError):
                filesystem.publish_text(spark, str(tmp_path), str(attempt), writer)
                successful_attempts.append(attempt)
        return successful_attempts

    with ThreadPoolExecutor(2) as pool:
        successes = dict(zip("ab", pool.map(publish_files, "ab")))
    assert sorted(successes["a"] + successes["b"]) == list(range(200))
    assert all(
        (tmp_path / str(attempt)).read_text() == writer
        for writer in successes
        for attempt in successes[writer]
    )


def test_read_opens_only_one_commit_record(weekly, versioned, monkeypatch):
    for version in range(5):
        assert versioned.next_version() == format_version(version)
        versioned.commit(
            format_version(version),
            weekly((SECOND if version else FIRST, version, "a")),
        )
    read_paths, read_text = [], filesystem.read_text
    monkeypatch.setattr(
        filesystem,
        "read_text",
        lambda spark, path: read_paths.append(path) or read_text(spark, path),
    )
    assert_same_rows(versioned.read(), [(FIRST, 0, "a"), (SECOND, 4, "a")])
    assert len(read_paths) == 1


def test_verified_write_does_not_break_ml_in_same_session(spark, weekly, tmp_path):
    file_tables.replace_table(weekly((FIRST, 1, "a")), str(tmp_path), ["week"])
    train_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_upsert_replaces_and_deletes_rows_by_key(weekly, versioned):
    versioned.commit(
        format_version(0),
        weekly((FIRST, 1, "a"), (FIRST, 1, "a"), (FIRST, 2, "a"), (SECOND, 3, "a")),
    )
    versioned.upsert(
        format_version(1),
        weekly((FIRST, 1, "b")),
        ["key"],
        keys=weekly((FIRST, 1, None), (SECOND, 3, None)),
    )
    assert_same_rows(versioned.read(), [(FIRST, 1, "b"), (FIRST, 2, "a")])


def test_verify_detects_uncommitted_rows(weekly, versioned, tmp_path):
    versioned.commit(format_version(0), weekly((FIRST, 1, "a")))
    versioned.verify()
    (file,) = list_data_files(tmp_path)
    file.with_name("copy.parquet").write_bytes(file.read_bytes())
    with pytest.raises(PublishError, match="expected 1 rows, found 2"):
        versioned.verify()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        "a,b",
        "a\\",
        '\\"',
        "\r",
        "a\r\nb",
        "\n",
        "#",
        "NULL",
        "😀",
    ]
    df = create_df(
        spark,
        [(text, 0.1, text) for text in texts],
        first="string",
        number="double",
        last="string",
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_written_csv(spark, str(tmp_path), df.schema), df)
