"""Helpers for small text files and directory listings on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system containing ``root``. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI that Spark resolves the path to."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path(f"{directory}/.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = f"{directory}/{name}"
        if self.exists(target_path) or not self._system.rename(
            temp_path, self._path(target_path)
        ):
            raise FileExistsError(target_path)
