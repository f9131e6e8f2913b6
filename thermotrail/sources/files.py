"""Directory and small-file utilities for any storage Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_relative_name(status, pattern) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last result of `find` without fetching the others, or None if nothing matches."""
        statuses = self._matches(pattern)
        return _relative_name(statuses[-1], pattern) if statuses else None

    def has_data(self) -> bool:
        """Return whether the directory has an entry Spark would read, i.e. one not prefixed with ``_`` or ``.``."""
        return self.find_last("[^_.]*") is not None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file like `write_text`, but atomically, so readers never see partial content."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        source = self._hadoop_path(self / name)
        destination = self._hadoop_path(self / new_name)
        if self._file_system.exists(destination):
            raise FileExistsError(self / new_name)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(source, destination):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        path = self._hadoop_path(self / name)
        if self._file_system.exists(path):
            raise FileExistsError(self / name)
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)
        return self / name

    def remove_own(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths created by the current run."""
        self._file_system.delete(self._hadoop_path(self / name), True)

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._file_system.globStatus(self._hadoop_path(self / pattern)) or []


def _relative_name(status: Any, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
