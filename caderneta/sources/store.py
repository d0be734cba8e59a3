"""Store job outputs as timestamped snapshots.

Each write creates a new folder `<root>/<table>/snapshot=<number>_<time>_<id>/` of plain Parquet or CSV
files, which is committed once it contains `_commit.json`. Readers use the latest committed snapshot, so a rerun
replaces a table atomically and an interrupted run leaves the previous snapshot readable. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caderneta.operators.execution import (
    map_concurrently,
    rebalance_for_write,
    create_local_table,
)
from caderneta.sources.folders import Location, unique_folder

log = logging.getLogger(__name__)

_SNAPSHOT_PREFIX = "snapshot="
_COMMIT_FILE = "_commit.json"

# A partition is compacted once it has more than MOST_SMALL_FOLDERS folders smaller than SMALL_FOLDER_BYTES.
MOST_SMALL_FOLDERS = 16
SMALL_FOLDER_BYTES = 128 * 2**20

# CSV options that round-trip quotes, line breaks, surrounding whitespace, empty strings and microseconds.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "multiLine": "true", "nullValue": "\0"}}


class Snapshots:
    """The snapshot history of a table, report set or model."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _names(self) -> list[str]:
        return [
            name for name in self.folder.children() if name.startswith(_SNAPSHOT_PREFIX)
        ]

    def begin(self) -> Location:
        """Return the location for a new snapshot, named to sort after all existing ones."""
        names = self._names()
        version = (
            int(names[-1].removeprefix(_SNAPSHOT_PREFIX).split("_")[0]) + 1
            if names
            else 1
        )
        now = datetime.now(timezone.utc)
        return (
            self.folder
            / f"{_SNAPSHOT_PREFIX}{version:08d}_{now:%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:6]}"
        )

    def commit(self, snapshot: Location, **metadata) -> dict:
        """Write a commit record with `metadata`, making the completed snapshot visible to readers."""
        record = {"snapshot": snapshot.name, **metadata}
        (snapshot / _COMMIT_FILE).create_text(json.dumps(record, default=str))
        return record

    def history(self) -> Iterator[dict]:
        """Yield the commit records, newest first."""
        for name in reversed(self._names()):
            commit_file = self.folder / name / _COMMIT_FILE
            if commit_file.exists():
                yield json.loads(commit_file.read_text())

    def newest(self) -> dict | None:
        return next(self.history(), None)


class Store:
    """Versioned tables stored under `root`, which defaults to a new path in the cluster's shared folder.

    A write can include a `tag` identifying its input, such as a micro-batch. Restarted jobs check `is_done`
    to skip writes that were already committed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, str(root)) if root else unique_folder(spark, "output")
        )

    def snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.root / name)

    def exists(self, name: str) -> bool:
        return self.snapshots(name).newest() is not None

    def is_done(self, name: str, tag: str) -> bool:
        record = self.snapshots(name).newest()
        return record is not None and record["tag"] == tag

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest committed snapshot, pruning the file listing to `partitions` if given."""
        record = self._newest(name)
        if partitions is not None:
            record["folders"] = _get_partition_folders(record, partitions)
        return self._load(name, record)

    def read_tagged(self, name: str, tag: str) -> DataFrame | None:
        """Read the table as of the latest commit with `tag`, or return None if there is no such commit."""
        record = next(
            (
                commit
                for commit in self.snapshots(name).history()
                if commit["tag"] == tag
            ),
            None,
        )
        return self._load(name, record) if record else None

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders, for tools that read the files directly."""
        return self._paths(name, self._newest(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        tag: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        return self._commit(name, df, partition_by, file_format, tag, inherited=[])

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        as_csv: Container[str] = (),
        tag: str | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. `partition_by` and `as_csv` refer to tables by name."""

        def write_table(name: str) -> DataFrame:
            file_format = "csv" if name in as_csv else "parquet"
            return self.write(
                name, tables[name], (partition_by or {}).get(name), file_format, tag
            )

        return dict(zip(tables, map_concurrently(write_table, tables)))

    def write_once(
        self,
        name: str,
        tag: str,
        build: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Build and write the table, unless its latest commit already has this `tag`."""
        if self.is_done(name, tag):
            return self.read(name)
        return self.write(name, build(), partition_by, tag=tag)

    def amend(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Iterable = (),
        tag: str | None = None,
    ) -> DataFrame:
        """Append `df`, overwriting the partitions in `replacing`, and return only the added rows.

        Files in other partitions remain part of the table without being rewritten. A retry with the same
        `tag` as the latest commit writes nothing and returns the rows that commit added.
        """
        previous = self.snapshots(name).newest()
        inherited = []
        if previous and tag and previous["tag"] == tag:
            added_folders = [
                folder
                for folder in previous["folders"]
                if folder.startswith(previous["snapshot"])
            ]
            return self._load(name, {**previous, "folders": added_folders})
        if previous:
            if previous["partition_by"] != partition_by:
                raise ValueError(
                    f"'{name}' is stored with other partitions; start over in a new folder"
                )
            replaced_folders = set(_get_partition_folders(previous, replacing))
            inherited = [
                folder
                for folder in previous["folders"]
                if folder not in replaced_folders
            ]
        return self._commit(name, df, partition_by, "parquet", tag, inherited)

    def compact(self, name: str, partitions: Iterable, sort_by: str) -> None:
        """Compact any of `partitions` that have accumulated too many small folders, sorting rows by `sort_by`.

        The data is unchanged. Large folders are never rewritten, so the cost does not grow with the table.
        """
        record, to_compact = self._newest(name), []
        for folders in (
            _get_partition_folders(record, [value]) for value in partitions
        ):
            if len(folders) > MOST_SMALL_FOLDERS:
                small_folders = [
                    f
                    for f in folders
                    if (self.root / name / f).size_bytes() < SMALL_FOLDER_BYTES
                ]
                to_compact += (
                    small_folders if len(small_folders) > MOST_SMALL_FOLDERS else []
                )
        if to_compact:
            partition_by = record["partition_by"]
            inherited = [f for f in record["folders"] if f not in to_compact]
            df = rebalance_for_write(
                self._load(name, {**record, "folders": to_compact}), partition_by
            )
            self._commit(
                name,
                df.sortWithinPartitions(partition_by, sort_by),
                partition_by,
                "parquet",
                None,
                inherited,
            )

    def _commit(self, name, df, partition_by, file_format, tag, inherited) -> DataFrame:
        snapshots = self.snapshots(name)
        target = snapshots.begin()
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
            target.uri
        )
        written_folders = [target.name]
        if partition_by:
            written_folders = [
                f"{target.name}/{child}" for child in target.children() if "=" in child
            ]
        record = snapshots.commit(
            target,
            tag=tag,
            format=file_format,
            partition_by=partition_by,
            schema=df.schema.jsonValue(),
            folders=inherited + written_folders,
        )
        log.info("wrote %s", target.uri)
        return self._load(name, {**record, "folders": written_folders})

    def _load(self, name: str, record: dict) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        if not record["folders"]:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.format(record["format"]).options(
            **_READ_OPTIONS[record["format"]]
        )
        if not record["partition_by"]:
            return reader.load(self._paths(name, record), schema=schema)
        df = reader.load(
            self._paths(name, record), schema=schema, basePath=(self.root / name).uri
        )
        return df.select(schema.names)

    def _paths(self, name: str, record: dict) -> list[str]:
        return [(self.root / name / folder).uri for folder in record["folders"]]

    def _newest(self, name: str) -> dict:
        record = self.snapshots(name).newest()
        if record is None:
            raise FileNotFoundError(
                f"no finished snapshot of '{name}' under {self.root.uri}"
            )
        return record


def _get_partition_folders(record: dict, partitions: Iterable) -> list[str]:
    partition_names = {f"{record['partition_by']}={value}" for value in partitions}
    return [
        folder
        for folder in record["folders"]
        if folder.rsplit("/", 1)[-1] in partition_names
    ]
