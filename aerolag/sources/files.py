"""File utilities that resolve each path's file system from the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the whole listing as one string to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return [
            uri.rpartition("/")[2]
            for uri in re.split(r",(?=[\w+.-]+:/)", listing)
            if uri
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode(errors="replace")

    def create_if_absent(self, content: str | bytes) -> None:
        """Create the file atomically. An existing file is left unchanged."""
        if self.exists():
            return
        temp_path = self._as_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self._move(temp_path, self._path)

    def rename(self, target: str) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._move(self._path, self._as_path(target))

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
