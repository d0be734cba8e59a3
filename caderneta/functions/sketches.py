"""Approximate aggregations with bounded state size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, when, xxhash64

_REGISTER_BITS = 14


def estimate_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values of any type, with a standard error under 1%.

    The HyperLogLog sketch starts as a short list and grows to at most 16 KB, so many small groups stay cheap.
    """
    return hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
    )
