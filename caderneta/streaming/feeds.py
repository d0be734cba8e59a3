"""Read input tables as streams and process all available data in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from caderneta.operators.execution import shuffle_partitions, create_local_table
from caderneta.sources.files import read_files
from caderneta.sources.folders import Location, releasing_scratch
from caderneta.sources.store import Store
from caderneta.sources.tables import SCHEMAS, read_table, resolve_table_location

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 5000
MIN_BYTES_PER_DELIVERY = 2**20

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "price_quotes": "received_at",
    "model_scores": "received_at",
    "fuel_downloads": "fetched_at",
}


class TableStream:
    """A job's stream over an input table, checkpointed in the store alongside the job's output tables."""

    def __init__(self, store: Store, job_name: str):
        self.spark = store.spark
        self.folder = store.root / "streams" / job_name

    def read(
        self, data_dir: str, table: str, batches: int = DEFAULT_BATCHES
    ) -> DataFrame:
        """Stream the table with its declared schema, splitting the backlog into about `batches` micro-batches.

        A folder is monitored for new files. A single exported file cannot be read incrementally, so it is
        first range-partitioned by arrival time into staging files.
        """
        source = resolve_table_location(self.spark, data_dir, table)
        df = read_table(self.spark, data_dir, table)
        if source.is_folder():
            num_files = read_files(self.spark, source.uri).count()
            files_per_batch = min(
                max(math.ceil(num_files / batches), 1), MAX_FILES_PER_BATCH
            )
        else:
            max_files_by_size = math.ceil(
                source.size_bytes() / batches / MIN_BYTES_PER_DELIVERY
            )
            files_per_batch = min(max_files_by_size, shuffle_partitions(df))
            source = self._deliver(
                df, ARRIVAL_TIME_COLUMNS[table], batches * files_per_batch
            )
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(source.uri)

    def _deliver(
        self, export_df: DataFrame, arrival_col: str, num_files: int
    ) -> Location:
        """Stage only the rows not staged by an earlier run, so a newer export continues the same stream."""
        staging_dir = self.folder / "deliveries"
        if staging_dir.exists():
            export_df = export_df.exceptAll(
                self.spark.read.schema(export_df.schema).parquet(staging_dir.uri)
            )
            if export_df.isEmpty():
                return staging_dir
        export_df.repartitionByRange(num_files, arrival_col).write.mode(
            "append"
        ).parquet(staging_dir.uri)
        return staging_dir

    def catch_up(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> None:
        """Pass each unprocessed micro-batch to `handler`, with a tag that is stable across retries.

        Scratch folders created by `handler` are deleted after each batch, so they do not accumulate over the backlog.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with releasing_scratch():
                handler(batch_df, f"batch-{batch_id}")

        query = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not (self.folder / "checkpoint" / "commits").children():
            # No data has ever arrived; process an empty batch so the job's output tables are still created.
            handler(create_local_table(self.spark, [], stream_df.schema), "no-batch")
