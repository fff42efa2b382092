"""Lightweight file operations on any file system that the cluster is configured for.

This is the only module that accesses the JVM directly. It never handles table data: it only gets sizes,
lists folders, and reads or writes the small manifests that list a warehouse's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size, in bytes, of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame, times: int = 1) -> bool:
    """Return whether the input size of ``df`` is at most the broadcast threshold multiplied by ``times``."""
    return (
        input_bytes(df) <= times * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class StoragePath:
    """A file or folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Make the file appear with its whole text at once. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.exists() and self._fs.rename(temp_path, self._path):
            return True
        self._fs.delete(temp_path, False)
        return False


class ManagedFolder(StoragePath):
    """A folder with a unique random name. This is the only kind of path that tallyhouse deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
