"""File operations needed by tables, on any file system that Spark can access."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [path.removeprefix(f"{self.path}/") for path in self.paths(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        entries = self._files.globStatus(self._resolve(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._resolve(name))) as stream:
            return self._io.toString(stream, "UTF-8")

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target exists."""
        target_path = self._resolve(name)
        if self._files.exists(target_path):
            return False
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        return self._files.rename(temp_path, target_path)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
