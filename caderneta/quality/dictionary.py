"""Build the data dictionary by joining column statistics to the curated descriptions in variables.toml."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampNTZType

from caderneta.operators.execution import create_local_table, ensure_parallelism
from caderneta.quality.profile import NESTED, as_text, column, column_kind


def curated_entries(spark: SparkSession) -> DataFrame:
    """Load each variable's description, source and expected effect on credit risk."""
    tables = tomllib.loads(
        resources.files(__package__)
        .joinpath("variables.toml")
        .read_text(encoding="utf-8")
    )
    entries = [
        (
            name,
            variable,
            entry["name"],
            table["origin"],
            table["grain"],
            entry["description"],
            entry.get("hypothesis"),
        )
        for name, table in tables.items()
        for variable, entry in table["columns"].items()
    ]
    schema = """table_name string, column_name string, logical_name string, origin string, grain string,
                description string, hypothesis string"""
    return create_local_table(spark, entries, schema)


def _to_typed_cell(field: StructField) -> Column:
    """Wrap a value in a struct, choosing `number`, `moment` or `text` by type to avoid costly string formatting."""
    value = column(field.name)
    if column_kind(field) == NESTED:
        field_values = {"number": when(value.isNotNull(), 0)}
    elif isinstance(field.dataType, IntegralType):
        field_values = {"number": value}
    elif isinstance(field.dataType, DateType):
        field_values = {"number": unix_date(value)}
    elif isinstance(field.dataType, TimestampNTZType):
        field_values = {"moment": value}
    else:
        field_values = {"text": as_text(field)}
    null_value = lit(None)
    cell = struct(
        *[field_values.get(name, null_value) for name in ("number", "moment", "text")]
    )
    return cell.cast("struct<number: bigint, moment: timestamp_ntz, text: string>")


def data_dictionary(
    tables: Mapping[str, DataFrame], descriptions: DataFrame
) -> DataFrame:
    """Return one row per column of the given tables. Undocumented columns have null descriptions.

    Values from all tables are aggregated together, so exact distinct counts cost a single shuffle.
    """
    columns, cell_dfs = [], []
    for name, df in tables.items():
        exploded = ensure_parallelism(df).select(
            posexplode(array(*map(_to_typed_cell, df.schema)))
        )
        cell_dfs.append(
            exploded.selectExpr(f"pos + {len(columns)} AS column_id", "col.*")
        )
        columns += [
            (name, field.name, position, column_kind(field))
            for position, field in enumerate(df.schema, 1)
        ]
    counts = (
        reduce(DataFrame.union, cell_dfs)
        .groupBy("column_id", "number", "moment", "text")
        .count()
        .withColumn(
            "is_null", expr("number IS NULL AND moment IS NULL AND text IS NULL")
        )
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(is_null, count, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
        )
    )
    column_metadata = create_local_table(
        descriptions.sparkSession,
        [(column_id, *metadata) for column_id, metadata in enumerate(columns)],
        "column_id int, table_name string, column_name string, column_no int, kind string",
    )
    return (
        column_metadata.join(broadcast(counts), "column_id", "left")
        .fillna(0)
        .withColumn(
            "distinct_count", when(col("kind") != NESTED, col("distinct_count"))
        )
        .drop("column_id")
        .join(descriptions, ["table_name", "column_name"], "left")
    )
