"""A commit log for work applied in units (fetch runs, stream epochs).

Each attempt at a unit writes into a fresh folder; the unit counts as applied
only once an empty marker naming that folder exists under ``_commits``. The
marker is created last and never overwritten, so a stop at any moment leaves
either a committed unit or an attempt nobody reads. Markers go through the
Hadoop file system of the path, so the log works on any shared store Spark
can write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        commits = self._path(f"{self.root}/_commits")
        self._fs = commits.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(commits)

    def committed(self) -> dict:
        """Committed units, each mapped to the folder of its committed attempt."""
        out = {}
        for status in self._fs.listStatus(self._path(f"{self.root}/_commits")):
            unit, _, attempt = status.getPath().getName().partition("=")
            out.setdefault(unit, f"{self.root}/{unit}/{attempt}")
        return out

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def new_attempt(self, unit: str) -> str:
        return f"{self.root}/{unit}/attempt-{uuid.uuid4().hex}"

    def commit(self, unit: str, attempt_dir: str) -> None:
        attempt = attempt_dir.rstrip("/").rsplit("/", 1)[1]
        marker = self._path(f"{self.root}/_commits/{unit}={attempt}")
        self._fs.create(marker, False).close()
