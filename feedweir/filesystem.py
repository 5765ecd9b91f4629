"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a URI with scheme and authority, so it resolves the same on any node."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def absolute(self, path: str) -> str:
        """Like :meth:`qualified`, but not percent-encoded, as Spark readers and writers expect."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or directory in a single operation, failing if ``destination`` exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._files.rename(self._path(source), self._path(destination)):
            raise OSError(f"Could not rename {source} to {destination}")

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._files.deleteOnExit(self._path(path))
