"""Materialization, partitioning and concurrency helpers that control execution without changing results."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from caderneta.sources.folders import Location, releasing_scratch, scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum uncompressed size at which a result may be broadcast or sorted in a single task.
SMALL_BYTES = 32 * 2**20


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared scratch folder and return a plain Parquet scan of the result.

    Use this when several branches read the same expensive result. Unlike a cache, it survives executor loss,
    and the planner sees its actual size when choosing a join strategy.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and clean up any intermediate results it materialized."""
    folder = scratch_folder(spark)
    with releasing_scratch():
        return _write_and_reload(build(), folder)


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").uri
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with a flag indicating whether its estimated size is at most SMALL_BYTES."""

    rows: DataFrame
    is_small: bool

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> SizedTable:
        """Apply a filter or projection, keeping `is_small` on the assumption that the size stays similar."""
        return SizedTable(transform(self.rows), self.is_small)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate the size of a value in a Spark row: eight bytes plus any variable-length content."""
    if isinstance(kind, StructType):
        return sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_size_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        content_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return 8 + coalesce(content_bytes, lit(0))
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    return 8


def materialize_with_size(rows: DataFrame) -> SizedTable:
    """Materialize an aggregated result and estimate its size so that the next step can choose a plan.

    The size is measured during the write, since compressed file size is a poor proxy for memory usage.
    """
    row_bytes = sum(
        _estimate_size_bytes(col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in rows.schema
    )
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.sum(lit(row_bytes)).alias("bytes"))
    )
    return SizedTable(materialized, (observation.get["bytes"] or 0) <= SMALL_BYTES)


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed text, without re-evaluating them in downstream filters.

    With `withColumns`, the optimizer would inline their expressions into every predicate that references them.
    Emitting them from a single-row generator limits pushdown to predicates on the other columns.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files to one partition per core before expensive per-row work.

    An input that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a step that fans out rows or does expensive per-row work.

    Adaptive query execution sizes partitions by input bytes and would give such a step too few.
    This has no effect directly after a shuffle on exactly the same keys.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def rebalance_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files while splitting skewed partitions across tasks."""
    return rows.hint("rebalance", partition_col)


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs share the cluster."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as parameters or metrics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
