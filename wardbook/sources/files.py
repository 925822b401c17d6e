"""Directory listings and small control files on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class HadoopPath:
    """A path backed by the Hadoop FileSystem API, for uniform access to HDFS, object stores and local disks."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def is_finished(self) -> bool:
        """Return whether this directory contains Spark's `_SUCCESS` marker."""
        return (self / SUCCESS_MARKER).exists()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().toString() for entry in matches)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = (
            HadoopPath(self._spark, self._path.getParent())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to `target`, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target} was written by another run")
