"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemPath:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same in every process."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. Raises `FileExistsError` if it already exists.

        HDFS always rejects the second of two concurrent writers. On a local disk or an object store the
        existence check and the rename are separate steps, so two racing writers can both succeed.
        """
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())

    def move_to(self, path: str) -> None:
        """Move this file or folder to `path`, which must be on the same file system and must not exist."""
        target = self._new_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"cannot move {self._path.toString()} to {path}")

    def delete(self) -> None:
        """Delete this folder recursively. Only use this on folders that the caller created."""
        self._fs.delete(self._path, True)

    @contextmanager
    def temporary_folder(self, prefix: str = "scratch-") -> Iterator[str]:
        """Create a temporary subfolder and delete it on exit."""
        temp_dir = self._new_path(self._path, f"{prefix}{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)


def escape_glob(path: str) -> str:
    """Escape the glob characters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
