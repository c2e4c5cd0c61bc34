"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory of reports or commit files, created on the first write if it does not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = path
        self._files = self._child().getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, *segments: str) -> Any:
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self._path, *segments]))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones."""
        if not self._files.exists(self._child()):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._child())
        )
        return sorted(name for name in entries if not name.startswith("."))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a file, overwriting it if it exists."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write(temp_name, text)
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self._path}/{name} was written by another job")
