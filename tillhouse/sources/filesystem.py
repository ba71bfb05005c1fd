"""Lightweight metadata operations on the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Safe as a delimiter because Hadoop collapses repeated slashes in paths.
_PATH_LIST_DELIMITER = "////"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as an absolute, percent-encoded URI, matching Spark's file_path metadata column."""
        return self._path(self.qualify(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match the glob ``pattern``, relative to the folder."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid a JVM round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_LIST_DELIMITER)
        )
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in listing.split(_PATH_LIST_DELIMITER)
        )

    def make_folder(self, path: str) -> None:
        """Create the folder ``path`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails if ``path`` exists."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder that this run created. Fails if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_tree(self, path: str) -> None:
        """Recursively delete a folder that this run created."""
        self._system.delete(self._path(path), True)
