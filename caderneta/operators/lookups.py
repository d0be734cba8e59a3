"""Skew-tolerant joins to lookup tables of any size that have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from caderneta.operators.execution import SizedTable


def join_lookup(
    df: DataFrame,
    lookup: SizedTable,
    join_keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup` on `join_keys`, handling key skew.

    A small lookup is broadcast to avoid shuffling `df`. A larger one uses a salted join: each lookup row is
    replicated once per `salt` value that occurs for its key, so hot keys are spread across tasks without
    needlessly replicating rare ones.
    """
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    salted = df.withColumn("_salt", salt)
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup.rows, list(join_keys))
    )
    return salted.join(
        salted_lookup.hint("shuffle_hash"), [*join_keys, "_salt"], how
    ).drop("_salt")
