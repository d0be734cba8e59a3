"""Sliding-window precision and recall, updated incrementally from a stream of labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from caderneta.functions.dates import truncate_to_month
from caderneta.monitoring.scores import (
    COUNTS,
    is_graded,
    outcome_counts,
    windows_holding,
    with_precision_and_recall,
)
from caderneta.sources.store import Store
from caderneta.streaming.ledgers import MONTH_COLUMN, append_new_rows

GRADED_CALLS_TABLE = "graded_calls"
DAILY_COUNTS_TABLE = "daily_score_counts"
METRICS_TABLE = "sliding_metrics"


def update_metrics(store: Store, batch: DataFrame, tag: str) -> None:
    """Merge the batch's new predictions into the daily counts per model and recompute the window metrics.

    Pre-aggregating by day avoids exploding each prediction into the 30 windows that overlap it.
    """
    day = to_date("scored_at").alias("day")
    month = truncate_to_month("scored_at").alias(MONTH_COLUMN)
    predictions_df = batch.filter(is_graded()).select(
        "score_id", "model_name", "score", "outcome", day, month
    )
    new_predictions_df = append_new_rows(
        store, GRADED_CALLS_TABLE, predictions_df, ["score_id"], "day", tag
    )
    sum_exprs = [F.sum(name).alias(name) for name in COUNTS]

    def merge_daily_counts() -> DataFrame:
        batch_counts_df = new_predictions_df.groupBy("model_name", "day").agg(
            *outcome_counts()
        )
        if not store.exists(DAILY_COUNTS_TABLE):
            return batch_counts_df
        return (
            batch_counts_df.unionByName(store.read(DAILY_COUNTS_TABLE))
            .groupBy("model_name", "day")
            .agg(*sum_exprs)
        )

    daily_counts_df = store.write_once(DAILY_COUNTS_TABLE, tag, merge_daily_counts)
    window_counts_df = (
        daily_counts_df.withColumn("window_start", windows_holding("day"))
        .groupBy("model_name", "window_start")
        .agg(*sum_exprs)
    )
    store.write(METRICS_TABLE, with_precision_and_recall(window_counts_df), tag=tag)
