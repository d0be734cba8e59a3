"""Exact descriptive and rank statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from caderneta.operators.execution import materialize_with_size, shuffle_partitions
from caderneta.operators.ordering import SLICE_COLUMN, with_range_slices, running_totals


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, distinct: str | None = None
) -> DataFrame:
    """Compute row_count, value_count, mean, median, minimum, maximum and sample std of `value_col` per group.

    Null values count only towards row_count. If `distinct` names a column, its number of distinct values is
    added as distinct_count. Groups with a null key are dropped.
    """
    extra_cols = [distinct] if distinct else []
    frequencies = df.groupBy(*keys, value_col, *extra_cols).agg(
        count("*").alias("frequency")
    )
    return describe_frequencies(frequencies, keys, value_col, distinct)


def describe_frequencies(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    distinct: str | None = None,
) -> DataFrame:
    """Compute the `describe` statistics from pre-aggregated counts in a `frequency` column.

    The built-in exact median holds all distinct values of a group in one task's memory. This function finds the
    middle positions from running totals instead, so a group can span as many tasks as it needs.
    """
    weights = {
        "n": expr(f"if({value_col} IS NULL, 0, frequency)"),
        "amount": expr(f"double({value_col}) * frequency"),
    }
    projected = frequencies.select(
        *keys, value_col, "frequency", *([distinct] if distinct else [])
    )
    weighted = materialize_with_size(projected).apply(
        lambda df: df.withColumns(weights)
    )

    def value_at(position: str) -> str:
        return f"max(if({position} BETWEEN n_through - n + 1 AND n_through, double({value_col}), NULL))"

    sum_of_squares = f"if(min({value_col}) = max({value_col}), 0, sum(n * pow({value_col} - try_divide(amount_total, n_total), 2)))"
    agg_exprs = {
        "row_count": "sum(frequency)",
        "value_count": "sum(n)",
        "mean": "try_divide(sum(amount), sum(n))",
        "median": f"({value_at('(n_total + 1) div 2')} + {value_at('n_total div 2 + 1')}) / 2",
        "minimum": f"min({value_col})",
        "maximum": f"max({value_col})",
        "std": f"if(sum(n) > 1, sqrt({sum_of_squares} / (sum(n) - 1)), NULL)",
    }
    if distinct:
        agg_exprs["distinct_count"] = f"count(DISTINCT {distinct})"
    return (
        running_totals(weighted, keys, [value_col], ["n", "amount"])
        .groupBy(*keys)
        .agg(*[expr(sql).alias(name) for name, sql in agg_exprs.items()])
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of `value_col` per group as `output_col`, averaging the middle two for even counts."""
    return describe(df, keys, value_col).select(*keys, col("median").alias(output_col))


def area_under_roc(
    counts: DataFrame, keys: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `auc` of the `score` column and the sums of bads, goods and `extra_sum_cols` per group.

    Each row of `counts` holds a score with its `bads` and `goods` counts; apply `partition_by_score` first.
    AUC is the fraction of bad-good pairs in which the bad scores higher, with ties counting half. It is null
    unless both classes are present. Pairs are counted within each slice, then across slices, without a cross join.
    """
    sums = [F.sum(name).alias(name) for name in ("bads", "goods", *extra_sum_cols)]

    def sum_preceding_goods(partition_cols: Sequence[str], order_col: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("goods").over(window)).cast("double")

    return (
        counts.groupBy(*keys, SLICE_COLUMN, "score")
        .agg(*sums)
        .withColumn("_below", sum_preceding_goods([*keys, SLICE_COLUMN], "score"))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*sums, expr("sum(bads * (_below + goods / 2))").alias("_won_inside"))
        .withColumn("_below", sum_preceding_goods(keys, SLICE_COLUMN))
        .groupBy(*keys)
        .agg(
            *sums,
            expr(
                "try_divide(sum(_won_inside + bads * _below), double(sum(bads)) * sum(goods))"
            ).alias("auc"),
        )
    )


def partition_by_score(counts: DataFrame) -> DataFrame:
    """Range-partition by score, with one slice per task.

    Rows may then be replicated into several groups, such as overlapping periods. `area_under_roc` aggregates
    the copies locally and shuffles only one subtotal per group and slice.
    """
    return with_range_slices(counts, ["score"]).repartitionById(
        shuffle_partitions(counts), SLICE_COLUMN
    )
