"""File utilities that work on any file system Spark is configured for."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FILE_URI = "_metadata.file_path"


def source_file_path(uri_col: str = FILE_URI) -> Column:
    """Return each row's source file path, decoded to match `HadoopFileSystem.absolute`.

    The rows must come directly from a file scan or retain their file URI in `uri_col`.
    """
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `root`. It exposes no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create `path` containing `text`. Return False if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
