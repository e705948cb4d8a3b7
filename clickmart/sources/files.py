"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Lightweight file and folder operations. Data files are only read and written by Spark."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def resolve(self, location: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self.resolve(location)
        return fs.exists(path)

    def names_in(self, folder: str) -> set[str]:
        """Return the entry names directly inside ``folder``, or an empty set if it does not exist."""
        fs, path = self.resolve(folder)
        return (
            {status.getPath().getName() for status in fs.listStatus(path)}
            if fs.exists(path)
            else set()
        )

    def data_entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield (name, is_file) for each entry in ``folder`` that is not hidden from Spark's readers.

        Entries are fetched lazily from the JVM, so getting the first is cheap even for a large folder.
        """
        fs, path = self.resolve(folder)
        for status in fs.listStatus(path) if fs.exists(path) else ():
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name, status.isFile()

    def first_data_entry(self, folder: str) -> str | None:
        """Return the first name from ``data_entries``, or None if there are no entries."""
        return next((name for name, _ in self.data_entries(folder)), None)

    def make_folder(self, folder: str) -> None:
        fs, path = self.resolve(folder)
        fs.mkdirs(path)

    def move(self, source: str, target: str) -> None:
        fs, path = self.resolve(source)
        if not fs.rename(path, self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_note(self, location: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        fs, path = self.resolve(location)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, location: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{location}.{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        self.move(temp_path, location)

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a small file in place. An interrupted write may leave it empty."""
        fs, path = self.resolve(location)
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
