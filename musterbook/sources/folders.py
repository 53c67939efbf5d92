"""List and read the files in a folder from within Spark tasks.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and they cannot read
only the paths listed in a column. This module is pickled by value for the executors, so it must not
import anything else from the package.
"""

import errno
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Emit a record batch once the buffered file contents reach this size.
BATCH_BYTES = 16 << 20


def is_workbook(path: str) -> bool:
    """Return whether the path has a workbook extension. All other files are treated as CSV."""
    return path.lower().endswith(".xlsx")


class Folder:
    """Access to files by path relative to a folder URI."""

    def __init__(self, uri: str):
        self.system, root = fs.FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
        )
        self.root = root.rstrip("/") + "/"

    def size(self, path: str | None) -> int | None:
        """Return the byte size of the file at exactly ``path``, or None if it is missing or outside the folder."""
        if not path or "\0" in path or {"", ".", ".."} & set(path.split("/")):
            return None
        try:
            file_info = self.system.get_file_info(self.root + path)
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            raise
        return file_info.size if file_info.is_file else None

    def entries(self, path: str, recursive: bool) -> Iterator[tuple[str, bool, int]]:
        """Yield (relative path, is_file, modification time in microseconds) for each entry under ``path``."""
        for entry in self.system.get_file_info(
            fs.FileSelector(self.root + path, recursive=recursive)
        ):
            yield entry.path.removeprefix(self.root), entry.is_file, (
                entry.mtime_ns or 0
            ) // 1000

    def read(self, path: str) -> bytes:
        """Return the raw bytes of a file."""
        with self.system.open_input_stream(
            self.root + path, compression=None
        ) as stream:
            return stream.read()

    def with_contents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield rows whose ``file_path`` exists, adding ``content``. Consecutive rows with one path share a read."""
        previous_path, content = None, None
        for batch in batches:
            indices, contents, buffered_bytes = [], [], 0
            for index, path in enumerate(batch["file_path"].to_pylist()):
                if path != previous_path:
                    previous_path = path
                    content = None if self.size(path) is None else self.read(path)
                if content is not None:
                    indices.append(index)
                    contents.append(content)
                    buffered_bytes += len(content)
                if indices and (
                    buffered_bytes >= BATCH_BYTES or index == batch.num_rows - 1
                ):
                    yield batch.take(indices).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    indices, contents, buffered_bytes = [], [], 0
