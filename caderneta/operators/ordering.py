"""Order-dependent calculations that avoid sorting a large group in a single task.

A window function sends all rows of a group to one task. These operators split each group into range partitions
(slices), process the slices in parallel, and propagate only a summary of each slice to the following ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lead,
    row_number,
    spark_partition_id,
)

from caderneta.operators.execution import SizedTable, shuffle_partitions, materialize

SLICE_COLUMN = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as SLICE_COLUMN.

    IDs are non-decreasing in sort order, and tied rows share an ID. Spark samples the range boundaries, so slices
    are roughly equal in size regardless of the value distribution. Boundaries can differ between evaluations;
    `materialize` the result before reading it twice.
    """
    return df.repartitionByRange(shuffle_partitions(df), *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def running_totals(
    counts: SizedTable,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add the per-group cumulative sum (`w_through`) and total (`w_total`) of each weight column `w`.

    `counts` should be pre-aggregated by value. Ties in `order_by` are ordered nondeterministically, and rows
    with a null key are dropped. Range partitioning is skipped if the whole table fits in one task.
    """
    df = counts.rows.dropna(subset=list(keys))
    if counts.is_small:
        return _with_totals(df, keys, order_by, weights)
    sliced = materialize(with_range_slices(df, [*keys, *order_by]))
    subtotals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    offsets = _with_totals(subtotals, keys, [SLICE_COLUMN], weights).selectExpr(
        *keys,
        SLICE_COLUMN,
        *[f"{w}_through - {w} AS _{w}_offset" for w in weights],
        *[f"{w}_total" for w in weights],
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets.hint("shuffle_hash"), [*keys, SLICE_COLUMN])
        .withColumns(
            {
                f"{w}_through": col(f"_{w}_offset") + F.sum(w).over(slice_window)
                for w in weights
            }
        )
        .drop(SLICE_COLUMN, *[f"_{w}_offset" for w in weights])
    )


def _with_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "through": group_window.rowsBetween(Window.unboundedPreceding, 0),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{w}_{suffix}": F.sum(w).over(frame)
            for w in weights
            for suffix, frame in frames.items()
        }
    )


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row_no and row_total to a table of any size. `order_by` must define a total order."""
    sliced = materialize(with_range_slices(df, order_by))
    # One row per shuffle partition.
    slice_counts = sliced.groupBy(SLICE_COLUMN).count()
    offsets = _with_totals(slice_counts, [], [SLICE_COLUMN], ["count"]).selectExpr(
        SLICE_COLUMN, "count_through - count AS _before", "count_total AS row_total"
    )
    slice_row_no = row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    numbered = sliced.join(broadcast(offsets), SLICE_COLUMN).withColumn(
        "row_no", col("_before") + slice_row_no
    )
    return numbered.drop(SLICE_COLUMN, "_before")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Because the filter directly follows row_number, Spark keeps only `k` rows per group in each map task
    before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value: Column,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Collect `value` from up to `lookback` preceding rows of the group into the array `output_col`, oldest first.

    Only a group's first `lookback` rows in a slice depend on earlier slices, and only its last `lookback` rows
    are needed by later ones, so the cross-slice window processes at most 2 * `lookback` rows per slice.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        time_col, tiebreak_col
    )
    sliced = with_range_slices(
        materialize(df), [*keys, time_col, tiebreak_col]
    ).withColumns(
        {
            "_opens": row_number().over(slice_window) <= lookback,
            "_closes": lead(tiebreak_col, lookback).over(slice_window).isNull(),
            output_col: collect_list(value).over(
                slice_window.rowsBetween(-lookback, -1)
            ),
        }
    )
    sliced = materialize(sliced)
    group_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, tiebreak_col)
        .rowsBetween(-lookback, -1)
    )
    boundary_rows = sliced.filter("_opens OR _closes").withColumn(
        output_col, collect_list(value).over(group_window)
    )
    return (
        sliced.filter("NOT _opens")
        .unionByName(boundary_rows.filter("_opens"))
        .drop(SLICE_COLUMN, "_opens", "_closes")
    )
