"""Helpers for cluster file system paths and the shared folder for intermediate data."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self.qualified.rpartition("/")[0])

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries under this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small metadata file to this folder."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's configured checkpoint folder, which all executors can access.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="repo-pulse-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def resolve_work_folder(
    spark: SparkSession, prefix: str, target: str | None = None
) -> Location:
    """Return ``target`` if provided, otherwise a unique location under the shared folder."""
    if target:
        return Location(spark, target)
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, folder: Location) -> DataFrame:
    """Truncate lineage by writing ``df`` to a new folder and reading it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and gives the
    planner accurate size statistics for choosing the next join strategy.
    """
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def write_once(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` to ``folder``, skipping the write if the folder exists.

    Files are written to a temporary sibling folder that Spark readers ignore, then moved into place.
    """
    if folder.exists():
        return
    temp_folder = folder.parent / f"_pending-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(temp_folder.path)
    temp_folder.move_to(folder)
