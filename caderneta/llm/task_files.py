"""Binary file writes and range reads from Spark tasks, on a file system shared by all executors."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from caderneta.sources.folders import Location


def full_path(folder: Location) -> str:
    """Return the folder's fully qualified path, formatted as in Spark's file listings."""
    return unquote(folder.qualified()).replace(":///", ":/", 1).rstrip("/")


def ensure_folder(folder: Location) -> str:
    """Create the folder and return its fully qualified path."""
    folder.make_folder()
    return full_path(folder)


def attempt_path(folder: str, file_index: int, suffix: str) -> str:
    """Return an output path for the current task attempt. Paths sort by partition, then by file index.

    Paths are unique per attempt, so retried and speculative tasks never overwrite each other's files. Only paths
    reported by successful attempts are part of the output.
    """
    return f"{folder}/{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


def open_for_writing(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def open_for_reading(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)
