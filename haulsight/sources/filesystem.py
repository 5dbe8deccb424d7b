"""Lightweight metadata operations on any file system accessible through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The absolute, URL-encoded URI of the folder."""
        return self._path.toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a child file or folder."""
        return self._fs.getContentSummary(self._make_path(self._path, name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._make_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(
            temp_path, self._make_path(self._path, name)
        ):
            raise FileExistsError(f"another writer has published {self.uri}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for temporary folders created by the current run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\[]{}*?" else char for char in path)
