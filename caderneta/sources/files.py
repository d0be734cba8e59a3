"""List, read and write binary files on the executors."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from caderneta.operators.execution import register_pickle_by_value
from caderneta.sources.folders import Location

register_pickle_by_value(__name__)

_MAX_NAME_LENGTH = 255


def read_files(
    spark: SparkSession, folder: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Read files recursively, returning path, file_name, size_bytes, modified_at and file_bytes.

    Marker and checksum files (names starting with '_' or '.') are skipped. A file is opened only if
    file_bytes is used.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    raw_name = substring_index("path", "/", -1)
    return files_df.select(
        "path",
        coalesce(
            try_url_decode(replace(raw_name, lit("+"), lit("%2B"))), raw_name
        ).alias("file_name"),
        col("length").alias("size_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def write_files(files_df: DataFrame, target: Location) -> None:
    """Write each row's file_bytes to `target`/folder/file_name.

    Each file is written atomically and skipped if its content is unchanged, so task retries and reruns
    are idempotent.
    """
    target.make_folder()
    # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
    uri = re.sub(r"\As3[an]:", "s3:", target.qualified())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder, name, content in zip(*batch.columns):
                segments = map(safe_name, [*folder.as_py().split("/"), name.as_py()])
                _write_atomically(
                    filesystem, posixpath.join(root, *segments), content.as_py()
                )
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = files_df.select("folder", "file_name", "file_bytes").mapInArrow(
        write_batches, "written bigint"
    )
    counts_df.write.format("noop").mode("append").save()


def safe_name(name: str) -> str:
    """Percent-encode characters that could allow path traversal or hide a file; `read_files` decodes them.

    A name over the file system's length limit is truncated and suffixed with a hash of the full name.
    """
    escaped = "".join(
        quote(char, safe="") if char in "/\\:%" or char < " " else char for char in name
    )
    if escaped.startswith((".", "_")):
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    if 0 < len(escaped.encode()) <= _MAX_NAME_LENGTH:
        return escaped
    digest = hashlib.sha256(name.encode()).hexdigest()
    return (
        escaped.encode()[: _MAX_NAME_LENGTH - len(digest)].decode(errors="ignore")
        + digest
    )


def _write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    if filesystem.get_file_info(path).size == len(content):
        with filesystem.open_input_file(path) as existing:
            if existing.read() == content:
                return
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
