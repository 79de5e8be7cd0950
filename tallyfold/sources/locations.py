"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._hadoop_path(str(path))
        self._fs = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._on_same_file_system(
            self._hadoop_path(str(self).rstrip("/") + f"/{name}")
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._on_same_file_system(self._path.getParent())

    @property
    def uri(self) -> str:
        """The percent-encoded URI, as expected by other file system libraries."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other}/".startswith(str(self).rstrip("/") + "/")

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def make_folder(self) -> Location:
        """Create this directory if it does not exist, and return it."""
        self._fs.mkdirs(self._path)
        return self

    def application_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _new_folder(self, prefix: str) -> Location:
        return (self / f"{prefix}-{uuid4().hex}").make_folder()

    def _on_same_file_system(self, path: JavaObject) -> Location:
        location = copy(self)
        location._path = path
        return location
