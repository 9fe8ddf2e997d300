"""Directory listings and small marker files on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        entries = self._system.globStatus(self._path(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def is_finished(self, directory: str) -> bool:
        """Return whether a directory contains Spark's ``_SUCCESS`` marker."""
        return self.exists(f"{directory}/{_SUCCESS_MARKER}")

    def finished_folders(self, pattern: str) -> list[str]:
        """Return the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
        return [
            marker.rpartition("/")[0]
            for marker in self.matches(f"{pattern}/{_SUCCESS_MARKER}")
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        directory, _, filename = path.rpartition("/")
        staging_path = f"{directory}/.{filename}.{uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def update_hint(self, path: str, text: str) -> None:
        """Overwrite a very small file in place. Readers may see it empty, but never corrupted."""
        # Local file systems store checksums in a sidecar file, which a reader could see out of sync.
        fs = self._system.getRawFileSystem() if self._is_local() else self._system
        stream = fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def require_setting(self, path: str, value: str) -> None:
        """Persist a setting that stored data depends on. Raise if a different value is stored."""
        if not self.exists(path):
            self.write_text(path, value)
        elif (stored_value := self.read_text(path)) != value:
            raise ValueError(
                f"{path} fixes {stored_value}, which cannot be changed to {value}"
            )

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._system.delete(self._path(path), True)

    def mark(self, path: str) -> None:
        """Create an empty marker file and its parent directories. Fails if the file exists."""
        self._system.create(self._path(path), False).close()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def publish(self, staging_path: str, path: str) -> None:
        """Rename completed output from its staging path to its final path, which must not exist."""
        if self.exists(path) or not self._system.rename(
            self._path(staging_path), self._path(path)
        ):
            raise OSError(f"could not publish {staging_path} as {path}")

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        temp_dir = self.new_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)

    def _is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"
