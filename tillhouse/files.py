"""Small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system, for commit records and reports. Use Spark's writers for table data."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return a fully qualified URI that other applications can resolve."""
        return self._system.makeQualified(self._entry(name)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._entry(pattern)) or []
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> str:
        """Atomically create a text file and return its path. Raises FileExistsError if it already exists."""
        folder, _, _ = name.rpartition("/")
        temp_path = self._entry(f"{folder}/_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._system.rename(temp_path, self._entry(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.path(name))
        return self.path(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return self.path(name)

    @contextmanager
    def workspace(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the `with` block exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._new_path(path), True)

    def _entry(self, name: str):
        return self._new_path(self.path(name))
