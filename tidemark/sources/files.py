"""Removing folders that this process wrote."""

from __future__ import annotations

from pyspark.sql import SparkSession


class OwnFolders:
    """Folders written in this run, the only ones it may remove."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, set()

    def add(self, path: str) -> str:
        self.paths.add(path)
        return path

    def remove(self, path: str) -> bool:
        """Remove ``path`` if this run wrote it; tells whether it did."""
        if path not in self.paths:
            return False
        self.paths.remove(path)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
