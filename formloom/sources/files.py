"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for listing, reading and writing small files on the file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._java_string = getattr(
            spark._jvm, "org.apache.commons.io.IOUtils"
        ).toString
        self.system = self.hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self.system.makeQualified(self.hadoop_path(root)).toString()

    def exists(self, path: str) -> bool:
        return self.system.exists(self.hadoop_path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self.system.listStatus(self.hadoop_path(folder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, folder: str) -> None:
        self.system.mkdirs(self.hadoop_path(folder))

    def size(self, folder: str) -> int:
        return self.system.getContentSummary(self.hadoop_path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self.system.open(self.hadoop_path(path))
        try:
            return self._java_string(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, content: str) -> bool:
        """Create a text file atomically. Return False if the file already exists."""
        target_path = self.hadoop_path(f"{folder}/{name}")
        temp_path = self.hadoop_path(f"{folder}/.{uuid4().hex}")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        return not self.system.exists(target_path) and self.system.rename(
            temp_path, target_path
        )
