"""Streaming jobs. Each processes all available data from its table in `data_dir` and returns the stored result.

Rerunning a job with the same `out_dir`, after an interruption or on a schedule, processes only new data.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caderneta.prices.quotes import OBSERVATION_KEY
from caderneta.sources.store import Store
from caderneta.streaming import quotes, scores, workbooks
from caderneta.streaming.feeds import DEFAULT_BATCHES, TableStream


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest fuel workbooks as they arrive, replacing earlier versions with revisions, and list the current files."""
    store = Store(spark, out_dir)
    stream = TableStream(store, "workbook_ingest")
    stream.catch_up(
        stream.read(data_dir, "fuel_downloads", batches),
        partial(workbooks.ingest_workbooks, store),
    )
    return store.read(workbooks.FILES_TABLE)


def stream_quote_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate price observations that were delivered or scraped more than once."""
    store = Store(spark, out_dir)
    stream = TableStream(store, "quote_dedupe")
    stream.catch_up(
        stream.read(data_dir, "price_quotes", batches),
        partial(quotes.store_observations, store),
    )
    return store.read(quotes.OBSERVATIONS_TABLE).select(OBSERVATION_KEY)


def stream_price_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the monthly price index per item and state as quotes arrive."""
    store = Store(spark, out_dir)
    stream = TableStream(store, "price_index")
    index_df = quotes.compute_running_index(
        stream.read(data_dir, "price_quotes", batches)
    )
    stream.catch_up(index_df, partial(quotes.update_index, store), mode="update")
    return store.read(quotes.PRICE_INDEX_TABLE)


def stream_sliding_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each model's precision and recall over 30-day sliding windows as scores arrive."""
    store = Store(spark, out_dir)
    stream = TableStream(store, "sliding_metrics")
    stream.catch_up(
        stream.read(data_dir, "model_scores", batches),
        partial(scores.update_metrics, store),
    )
    return store.read(scores.METRICS_TABLE)


def late_quote_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    closed_on: date = date(2025, 7, 1),
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Separate late-arriving quotes for months closed at the start of `closed_on`, then backfill those months."""
    store = Store(spark, out_dir)
    stream = TableStream(store, "late_quotes")
    stream.catch_up(
        stream.read(data_dir, "price_quotes", batches),
        partial(quotes.sort_by_lateness, store, closed_on=closed_on),
    )
    quotes.publish_on_time_months(store)
    quotes.backfill_late_months(store)
    return store.read(quotes.MONTHLY_PRICES_TABLE)
