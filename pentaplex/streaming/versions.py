"""Serving tables that a stream keeps current: every batch writes a whole new version.

A version is a folder named for its batch. It merges the version before with the rows that the batch
changed, so a table's size depends on its keys and not on the number of batches. Readers take the last
version that was written to its end, and a replayed batch writes its own version anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table of versions under ``root``, as parquet or JSON lines."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], kind: str = "parquet"):
        self.spark, self.root, self.schema, self.keys, self.kind = spark, root, schema, keys, kind
        self.written: list[int] = []

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"version={version:010d}")

    def _files(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def versions(self) -> list[int]:
        """The versions that were written to their end, oldest first."""
        files, pattern = self._files(os.path.join(self.root, "version=*", "_SUCCESS"))
        found = files.globStatus(pattern) or []
        return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the last one; -1 stands for none."""
        version = max(self.versions(), default=-1) if version is None else version
        if version < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).format(self.kind).load(self._path(version))

    def before(self, version: int) -> DataFrame:
        """The rows that a batch starts from: those of the last version before its own."""
        return self.read(max((v for v in self.versions() if v < version), default=-1))

    def matching(self, rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
        """The rows whose key is among ``keys``; with ``left_anti`` the others.

        A batch's keys grow with it, so they are never collected to be broadcast.
        """
        named = keys.select(*[F.col(k).alias(f"its_{k}") for k in self.keys]).distinct().hint("merge")
        return rows.join(named, [F.col(k).eqNullSafe(F.col(f"its_{k}")) for k in self.keys], how)

    def merge(self, version: int, changed: DataFrame, keys: DataFrame | None = None) -> None:
        """Write a version in which ``changed`` takes the place of all rows with the same keys.

        ``keys`` may name further keys whose rows go. Keys can be null.
        """
        rows = changed
        if any(v < version for v in self.versions()):
            rows = self.matching(self.before(version), changed if keys is None else keys, "left_anti").unionByName(changed)
        rows.write.format(self.kind).mode("overwrite").option("ignoreNullFields", "false").save(self._path(version))
        self.written.append(version)
        # Readers may still be busy with the version before. Older ones of this run are of no more use.
        while self.written[0] < version - 1:
            files, path = self._files(self._path(self.written.pop(0)))
            files.delete(path, True)
