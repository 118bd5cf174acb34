"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that ``path`` matches literally. Spark treats every input path as a glob."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on shared storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def stamp(self) -> tuple[int, int, int]:
        """Return the total size in bytes, file count and modification time. Any write changes at least one."""
        summary = self._fs.getContentSummary(self._path)
        return (
            summary.getLength(),
            summary.getFileCount(),
            self._fs.getFileStatus(self._path).getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target_path = self._hadoop_path(path)
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise OSError(f"{self.path} could not be renamed to {path}")


class TemporaryFolder(Folder):
    """A new folder with a random name under ``parent``, removed at the end of its ``with`` block."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")

    def __enter__(self) -> str:
        self._fs.mkdirs(self._path)
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)
