"""Run NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")
Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Vectorized code needs about 30 times the size of its input text in working memory.
CHUNK_BYTES = 2**20


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the columns it yields to the types in `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def cast_column(column, dtype: pa.DataType) -> pa.Array:
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(cast_column, columns, arrow_schema.types)), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def chunks(batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches on row boundaries so that `column` holds at most `chunk_bytes` plus one value per chunk."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(lengths)]
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    passthrough_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `passthrough_cols` followed by the columns that `func` computes from each row's text.

    No shuffle is required. `func` receives complete texts one chunk at a time, with nulls as empty strings.
    A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    retained_cols = [
        name for name in passthrough_cols if name.lower() not in computed_schema.names
    ]
    aliased_cols = [named(name).alias(f"_{i}") for i, name in enumerate(retained_cols)]
    input_df = df.select(*aliased_cols, sanitize_text(text_col).alias("text"))

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, "text", chunk_bytes):
            yield [*chunk.columns[:-1], *func(chunk["text"])]

    result_df = map_batches(
        input_df,
        process_batches,
        StructType(input_df.schema.fields[:-1] + computed_schema.fields),
    )
    return result_df.toDF(*retained_cols, *computed_schema.names)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches; yield each batch with its group offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


class WorkerSingleton(Generic[Value]):
    """An expensive object, lazily built once per Python worker from broadcast arguments."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        worker_cache = self._shared.value
        if "built" not in worker_cache:
            worker_cache["built"] = self._build(*worker_cache["arguments"])
        return worker_cache["built"]
