"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession

# Spark creates this file in the output directory when a write completes.
SUCCESS_MARKER = "_SUCCESS"


class MissingSourceError(FileNotFoundError):
    """Raised when a required table, log or snapshot does not exist."""


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        fs, path = Location(self.spark, f"{escaped_path}/{pattern}")._resolve()
        matches = (
            status.getPath().toString().split("/")
            for status in fs.globStatus(path) or []
        )
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in matches)

    def file_size(self) -> int:
        """Return the size of this file in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def touch(self) -> None:
        """Create an empty file and its parent directories, unless the file already exists."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme and authority."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> ManagedDirectory:
        """Create a uniquely named subdirectory."""
        return ManagedDirectory(self, prefix)

    @contextmanager
    def created_at_once(self) -> Iterator[Location]:
        """Yield a hidden staging directory and rename it to this location on success.

        The commit is atomic: readers see all files or none, even if the writer is interrupted.
        """
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(f"{self} already exists")
        staging_dir = Location(self.spark, path.getParent().toString()).new_folder(
            "_draft"
        )
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.publish(self)


class ManagedDirectory(Location):
    """A uniquely named directory created by this run. Only these locations support deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        fs, path = self._resolve()
        fs.mkdirs(path)

    def publish(self, destination: Location, subdir: str = "") -> None:
        """Rename this directory, or its `subdir`, to a destination that must not exist yet."""
        fs, source = (self / subdir)._resolve()
        _, target = destination._resolve()
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"Could not rename {self / subdir} to {destination}")

    def discard(self) -> None:
        """Delete the directory, success marker first so that leftover data never looks complete."""
        for location in (self / SUCCESS_MARKER, self):
            fs, path = location._resolve()
            fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)
