"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from musterbook.errors import CommitConflictError, PublishError


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with its scheme and authority, matching the format of Spark's file sources."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    _, new_path = _get_filesystem_and_path(spark, new_location)
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise PublishError(f"could not rename {location} to {new_location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. If concurrent writers use the same name, exactly one succeeds.

    The text is written to a temporary file, then committed by a hard link on a mounted file system or by a
    rename elsewhere, which HDFS rejects if the destination exists. Object stores that emulate rename with
    check-then-copy cannot resolve this race, so runs writing to the same table must not overlap on them.
    """
    fs, temp_path = _get_filesystem_and_path(spark, f"{folder}/_{uuid.uuid4().hex}")
    _, path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    try:
        if fs.getUri().getScheme() == "file":
            spark._jvm.java.nio.file.Files.createLink(
                *[fs.pathToFile(p).toPath() for p in (path, temp_path)]
            )
        elif fs.exists(path) or not fs.rename(temp_path, path):
            raise PublishError(f"could not publish {name} in {folder}")
    except (Py4JJavaError, PublishError) as error:
        if fs.exists(path):
            raise CommitConflictError(f"{folder} already holds {name}") from error
        raise
    finally:
        fs.delete(temp_path, False)
