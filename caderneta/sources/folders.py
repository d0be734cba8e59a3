"""Path and folder utilities for the cluster's file system (HDFS, an object store, or local disk in tests)."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created so far in the innermost `releasing_scratch` block.
_pending_cleanup: ContextVar[list[Location]] = ContextVar("to_release")


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rsplit("/", 1)[-1]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified, percent-encoded URI, including its scheme."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).isDirectory()

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of the folder including subfolders."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        filesystem, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not filesystem.rename(temp_path, path):
            raise OSError(f"could not create {self.uri}")


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="caderneta-")


def shared_folder(spark: SparkSession) -> Location:
    """Return a folder that is accessible to all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return Location(spark, _local_temp_folder())
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def unique_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new, unique path under the shared folder."""
    return shared_folder(spark) / "caderneta" / f"{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Location:
    """Create a temporary folder for intermediate results, deleted no later than application exit."""
    folder = unique_folder(spark, "scratch")
    filesystem, path = folder._resolve()
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. They must not be read afterwards."""
    token = _pending_cleanup.set(created_folders := [])
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            filesystem, path = folder._resolve()
            if filesystem.delete(path, True):
                filesystem.cancelDeleteOnExit(path)
