"""Helpers for document join keys, salting and bounded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from caderneta.llm.batches import named
from caderneta.operators.execution import SizedTable, shuffle_partitions

_SAMPLE_HASH_RANGE = 2**62


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ID but different text."""
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("text_hash")
    )


def salt_by(df: DataFrame, *columns: Column | str) -> Column:
    """Hash `columns` into a salt that can spread a skewed key across all shuffle partitions."""
    return pmod(xxhash64(*columns), lit(shuffle_partitions(df)))


def join_document_results(
    docs: DataFrame, key: Column, results: SizedTable, how: str
) -> DataFrame:
    """Join `results` (one row per `key`) to the documents, nesting the document columns in a `doc` struct.

    Results measured as small are broadcast to avoid shuffling the document text.
    """
    nested_df = docs.select(struct("*").alias("doc"), key.alias("key"))
    return nested_df.join(
        results.rows.hint("broadcast" if results.is_small else "shuffle_hash"),
        "key",
        how,
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows with distinct keys, selected by key hash.

    Rows are deduplicated by key, so a heavily duplicated key cannot dominate the sample.
    """
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    if (row_count := df.count()) > max_rows:
        candidates_df = df.select(key_hash.alias("draw")).filter(
            col("draw")
            < min(
                _SAMPLE_HASH_RANGE,
                _SAMPLE_HASH_RANGE * (2 * max_rows + 30) // row_count,
            )
        )
        lowest_hashes_df = candidates_df.distinct().orderBy("draw").limit(max_rows)
        df = df.filter(key_hash <= lit(lowest_hashes_df.agg(F.max("draw")).first()[0]))
    return df.groupBy(key).agg(F.min(struct("*")).alias("row")).select("row.*")
