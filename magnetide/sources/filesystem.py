"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def folder_names(self) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size_bytes(self) -> int:
        """Return the size of the file, or the recursive size of the directory, in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def overwrite_text(self, text: str) -> None:
        """Overwrite the file. This is not atomic, so concurrent readers may see partial content."""
        self._write(self._path, text)

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file, failing if the target already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Could not create {self._path.toString()}")

    def _write(self, path, text: str) -> None:
        with closing(self._system.create(path, True)) as stream:
            stream.write(text.encode())
