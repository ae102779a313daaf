"""File system operations that DataFrame readers and writers don't provide.

They use the session's Hadoop configuration, so paths resolve the same way as in
``spark.read``, whether on local disk, HDFS or an object store.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in a directory that match a glob pattern, or an empty list if it doesn't exist."""
        statuses = self._fs.globStatus(self._path(folder, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the application exits."""
        temp_dir = self._create_new_folder(parent, prefix)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory that is deleted when the context exits."""
        temp_dir = self._create_new_folder(parent, prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _create_new_folder(self, parent: str, prefix: str):
        folder = self._path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        return folder


def on_same_file_system(paths: Sequence[str]) -> bool:
    return len({urlsplit(path)[:2] for path in paths}) == 1


def build_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly these paths on one file system, for readers that accept only a single path."""
    root = commonprefix(paths).rpartition("/")[0]
    names_by_parent = defaultdict(list)
    for path in paths:
        parent, slash, name = _escape_glob(path.removeprefix(f"{root}/")).rpartition(
            "/"
        )
        names_by_parent[parent + slash].append(name)
    alternatives = (
        f"{parent}{{{','.join(siblings)}}}"
        for parent, siblings in names_by_parent.items()
    )
    return f"{_escape_glob(root)}/{{{','.join(alternatives)}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?,]", r"\\\g<0>", path)
