"""Append-only tables deduplicated by key, no matter how late duplicates arrive.

A watermark would let duplicates through or drop late records past its threshold, and without one the
state store would grow without bound. Instead, each batch is anti-joined against the stored table, which is
partitioned by month and sorted by time. Only the batch's time range within each month is checked and the
scan skips the rest, so a single late row is compared only with rows that have the same timestamp or date.
The small folders that batches add to each partition are compacted periodically.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from caderneta.operators.execution import rebalance_for_write
from caderneta.sources.store import Store

MONTH_COLUMN = "month_start"


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the distinct partition values in `df`. The result size is bounded by the table's partition count."""
    return df.agg(collect_set(partition_col)).first()[0]


def append_new_rows(
    store: Store,
    table: str,
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tag: str,
    lookup_tables: Sequence[str] = (),
) -> DataFrame:
    """Append and return the rows whose key is not already stored. Rows that share a key must be identical.

    `time_col` is the column that MONTH_COLUMN is derived from. Keys are checked against `lookup_tables`, which
    defaults to just the target table.
    """
    new_df = df.distinct()
    if existing_tables := [
        name for name in lookup_tables or [table] if store.exists(name)
    ]:
        bounds = (
            df.groupBy(MONTH_COLUMN)
            .agg(F.min(time_col).cast("string"), F.max(time_col).cast("string"))
            .collect()
        )
        months = [row[MONTH_COLUMN] for row in bounds]
        # Skip compaction on a retry: the batch finds its rows by the latest commit's tag, which compaction would hide.
        if table in existing_tables and not store.is_done(table, tag):
            store.compact(table, months, time_col)
        dtype = df.schema[time_col].dataType.simpleString()
        predicates = [
            f"({time_col} >= {dtype} '{start}' AND {time_col} <= {dtype} '{end}')"
            for _, start, end in bounds
        ]
        stored_df = reduce(
            DataFrame.unionByName,
            [store.read(name, months) for name in existing_tables],
        )
        stored_keys_df = stored_df.filter(" OR ".join(["false", *predicates])).select(
            [col(c).alias(f"_{c}") for c in key_cols]
        )
        new_df = new_df.join(
            stored_keys_df, [col(c).eqNullSafe(col(f"_{c}")) for c in key_cols], "anti"
        )
    return store.amend(
        table,
        rebalance_for_write(new_df, MONTH_COLUMN).sortWithinPartitions(
            MONTH_COLUMN, time_col
        ),
        MONTH_COLUMN,
        tag=tag,
    )
