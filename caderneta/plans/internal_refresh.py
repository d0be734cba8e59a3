"""Incremental load of internal data: upsert the latest records into the stored current-state tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit, when

from caderneta.operators.execution import map_concurrently
from caderneta.operators.versions import latest_versions
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table

# Primary key and version column of each internal table.
TABLES = {
    "instalments": ("instalment_id", "recorded_at"),
    "borrowers": ("borrower_id", "updated_at"),
    "loans": ("loan_id", "purchased_on"),
}

ROWS_PER_PARTITION = 20_000_000
KEY_RANGE = "key_range"


def upsert(
    existing: DataFrame | None, updates: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the latest version of each record across both inputs, with its first_version timestamp.

    The newer row replaces every column, including with nulls, so a reversal clears a payment. Rows are
    range-partitioned by key, so the result can be written with few files per key range and no extra shuffle.
    """
    combined = updates.withColumn("_first", col(version_col))
    if existing is not None:
        combined = combined.union(existing.select(*updates.columns, "first_version"))
    partitioned = combined.repartitionByRange(key)
    return latest_versions(
        partitioned, key, version_col, F.min("_first").alias("first_version")
    ).drop("_first")


def _key_range(
    store: Store, table: str, source: DataFrame, key: str, rows_per_partition: int
) -> Column:
    """Return the key-range partition expression. The range width is fixed on the initial load, based on key density."""
    layouts = store.snapshots(f"{table}_layout")
    if not (layout := layouts.newest()):
        row_count, min_key, max_key = source.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        key_spacing = (max_key - min_key) // row_count + 1 if row_count else 1
        layout = layouts.commit(
            layouts.begin(), width=min(key_spacing * rows_per_partition, 2**62)
        )
    return expr(f"{key} div {layout['width']}")


def refresh_table(
    store: Store,
    name: str,
    source: DataFrame,
    as_of: date,
    window_days: int,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Refresh the current-state table through the end of `as_of` and return it with each record's merge_action.

    The table is partitioned by key range, and only the partitions affected by the extract are read and
    rewritten. The first run backfills everything before the lookback window. If runs were missed, the extract
    starts at the table's high-water mark, so no records are skipped between windows. Each snapshot is tagged
    with the last date it covers.
    """
    key, version_col = TABLES[name]
    table = f"{name}_current"
    key_range = _key_range(store, table, source, key, rows_per_partition)

    def is_recorded_by(day: date, column: str = version_col) -> Column:
        return col(column) < lit(day + timedelta(days=1)).cast(
            source.schema[version_col].dataType
        )

    def prepare_for_write(df: DataFrame) -> DataFrame:
        return df.withColumn(KEY_RANGE, key_range).sortWithinPartitions(KEY_RANGE, key)

    window_cutoff = as_of - timedelta(days=window_days)
    if not store.exists(table):
        initial_load = upsert(
            None, source.filter(is_recorded_by(window_cutoff)), key, version_col
        )
        store.write(
            table, prepare_for_write(initial_load), KEY_RANGE, tag=str(window_cutoff)
        )
    watermarks = [
        date.fromisoformat(snapshot["tag"])
        for snapshot in islice(store.snapshots(table).history(), 2)
    ]
    if watermarks[0] > as_of:
        raise ValueError(
            f"'{table}' already reaches {watermarks[0]} and cannot be taken back to {as_of}"
        )
    cutoff = min(
        watermarks[-1] if watermarks[0] == as_of else watermarks[0], window_cutoff
    )
    if watermarks[0] < as_of:
        updates = source.filter(is_recorded_by(as_of) & ~is_recorded_by(cutoff))
        affected_partitions = updates.agg(collect_set(key_range)).first()[0]
        merged = upsert(
            store.read(table, affected_partitions), updates, key, version_col
        )
        store.amend(
            table,
            prepare_for_write(merged),
            KEY_RANGE,
            replacing=affected_partitions,
            tag=str(as_of),
        )
    action = (
        when(is_recorded_by(cutoff), "kept")
        .when(is_recorded_by(cutoff, "first_version"), "updated")
        .otherwise("inserted")
    )
    return store.read(table).select(*source.columns, action.alias("merge_action"))


def table_as_of(store: Store, name: str, source: DataFrame, day: date) -> DataFrame:
    """Return the table's snapshot for the end of `day`, falling back to the latest records in `source`."""
    snapshot = store.read_tagged(f"{name}_current", str(day))
    return (
        latest_versions(source, *TABLES[name]) if snapshot is None else snapshot
    ).select(*source.columns)


def internal_refresh_45_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = date(2025, 7, 31),
    window_days: int = 45,
) -> DataFrame:
    """Upsert recent instalments, borrowers and loans into the stored tables and return the instalments.

    Tables already refreshed through `as_of` are skipped, so reruns are idempotent.
    """
    store = Store(spark, out_dir)
    refreshed = map_concurrently(
        lambda name: refresh_table(
            store, name, read_table(spark, data_dir, name), as_of, window_days
        ),
        TABLES,
    )
    tables = dict(zip(TABLES, refreshed))
    actions = [
        df.select(lit(name).alias("table_name"), "merge_action")
        for name, df in tables.items()
    ]
    counts = [
        count_if(col("merge_action") == action).alias(action)
        for action in ("inserted", "updated", "kept")
    ]
    store.write(
        "refresh_report",
        reduce(DataFrame.union, actions).groupBy("table_name").agg(*counts),
    )
    return tables["instalments"]
