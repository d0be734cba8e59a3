"""Storage statistics per table: file counts, sizes and row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from caderneta.operators.execution import create_local_table
from caderneta.sources.files import read_files
from caderneta.sources.store import Store
from caderneta.sources.tables import resolve_table_location


def stored_files(store: Store, names: Sequence[str]) -> DataFrame:
    """Return table_name, path and size_bytes for every data file in each table's latest snapshot."""
    listing_dfs = [
        read_files(store.spark, folders).select(
            lit(name).alias("table_name"), "path", "size_bytes"
        )
        for name in names
        if (folders := store.folders(name))
    ]
    empty_df = create_local_table(
        store.spark, [], "table_name string, path string, size_bytes bigint"
    )
    return reduce(DataFrame.unionByName, listing_dfs, empty_df)


def table_sizes(store: Store, names: Sequence[str]) -> DataFrame:
    """Return table_name, row_count, files and total_bytes for each table, without reading any data columns."""
    row_marker_dfs = [
        store.read(name).selectExpr(f"'{name}' AS table_name", "true AS is_row")
        for name in names
    ]
    tables_df = create_local_table(
        store.spark, [(name,) for name in names], "table_name string"
    )
    dfs = [stored_files(store, names), *row_marker_dfs]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            dfs,
            tables_df,
        )
        .groupBy("table_name")
        .agg(
            count("is_row").alias("row_count"),
            count("path").alias("files"),
            zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
        )
    )


def input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when a file in these input tables is added, removed or rewritten."""
    files_df = read_files(
        spark, [resolve_table_location(spark, data_dir, name).uri for name in names]
    )
    fingerprint_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, size_bytes, modified_at))))"
    return files_df.selectExpr(fingerprint_expr).first()[0]
