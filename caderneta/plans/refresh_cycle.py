"""End-to-end refresh pipeline: ingest new data and restate the stored labels, training examples and indices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cache, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from caderneta.credit.examples import (
    CUTOFF_TOTALS,
    EXAMPLE_KEY,
    build_features_from_totals,
    build_labelled_examples,
    compute_quarter_totals,
)
from caderneta.credit.ledger import CLOSING_DATE
from caderneta.functions.dates import start_of_next_day
from caderneta.macro import series
from caderneta.operators.execution import map_concurrently, materialize
from caderneta.plans.internal_refresh import refresh_table, table_as_of
from caderneta.prices.living_cost import cost_of_living
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table

# Arrival timestamp column of each input table.
ARRIVAL = {
    "instalments": "recorded_at",
    "borrowers": "updated_at",
    "macro_payloads": "fetched_at",
    "price_quotes": "received_at",
}

# Datasets maintained by the refresh cycle, with their primary keys.
DATA_SETS = {
    "payment_states": EXAMPLE_KEY,
    "credit_training_set": EXAMPLE_KEY,
    "macro_revision_upsert": series.SERIES_KEY,
    "cost_of_living_index": ("municipality_id", "month_start"),
}


def count_row_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Return a one-row diff of two snapshots: both row counts and the inserted, updated, deleted and kept counts."""

    def build_equality_predicate(name: str, dtype: str) -> str:
        within_tolerance = (
            f"abs(old.{name} - new.{name}) <= {tolerance}D"
            if dtype == "double"
            else "false"
        )
        return f"(old.{name} <=> new.{name} OR {within_tolerance})"

    is_unchanged = " AND ".join(
        build_equality_predicate(name, dtype) for name, dtype in before.dtypes
    )
    old, new = (
        df.select(*key, struct("*").alias(name))
        for name, df in (("old", before), ("new", after))
    )
    return old.join(new, list(key), "full").selectExpr(
        "count(old) AS rows_before",
        "count(new) AS rows_after",
        "count_if(old IS NULL) AS inserted",
        f"count_if(old IS NOT NULL AND new IS NOT NULL AND ({is_unchanged}) IS NOT TRUE) AS updated",
        "count_if(new IS NULL) AS deleted",
        f"count_if(old IS NOT NULL AND new IS NOT NULL AND {is_unchanged}) AS kept",
    )


def refresh_cycle_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = date(2025, 7, 31),
    window_days: int = 45,
    closing_day: date = CLOSING_DATE,
) -> DataFrame:
    """Merge recent records, indicators and prices, refresh the stored datasets and count the changed rows.

    Late payments, reversals and late-arriving quotes restate earlier periods. Every table is tagged with its
    high-water mark, so a restarted run resumes where it stopped and produces the same counts.
    """
    store = Store(spark, out_dir)
    baseline_date = as_of - timedelta(days=window_days)
    totals_locks = {baseline_date: Lock(), as_of: Lock()}

    def read_as_of(table: str, day: date) -> DataFrame:
        return read_table(spark, data_dir, table).filter(
            col(ARRIVAL[table]) < start_of_next_day(day)
        )

    @cache
    def compute_totals(day: date) -> DataFrame:
        ledger = table_as_of(store, "instalments", read_as_of("instalments", day), day)
        return materialize(compute_quarter_totals(ledger, closing_day, is_current=True))

    def get_totals(day: date) -> DataFrame:
        """Return cached totals for `day`, locking so payment states and training examples share one ledger scan."""
        with totals_locks[day]:
            return compute_totals(day)

    def build_dataset(name: str, day: date, existing: DataFrame | None) -> DataFrame:
        if name == "payment_states":
            return get_totals(day).drop(*CUTOFF_TOTALS)
        if name == "credit_training_set":
            features = build_features_from_totals(
                get_totals(day), read_as_of("borrowers", day)
            )
            return build_labelled_examples(features, closing_day).drop(
                "municipality_id"
            )
        if name == "cost_of_living_index":
            return cost_of_living(
                read_as_of("price_quotes", day),
                read_table(spark, data_dir, "municipalities"),
            )
        payloads = read_as_of("macro_payloads", day)
        new_payloads = (
            payloads
            if existing is None
            else payloads.filter(col("fetched_at") >= start_of_next_day(baseline_date))
        )
        return series.upsert_observations(
            series.valid_observations(series.parse_series_entries(new_payloads)),
            existing,
        )

    def get_or_create_snapshot(
        name: str, day: date, existing: DataFrame | None = None
    ) -> DataFrame:
        tag = f"{day}/{closing_day}"
        snapshot = store.read_tagged(name, tag)
        return (
            store.write(name, build_dataset(name, day, existing), tag=tag)
            if snapshot is None
            else snapshot
        )

    map_concurrently(
        lambda table: refresh_table(
            store, table, read_table(spark, data_dir, table), as_of, window_days
        ),
        ["instalments", "borrowers"],
    )

    def refresh_dataset(name: str) -> DataFrame:
        before = get_or_create_snapshot(name, baseline_date)
        after = get_or_create_snapshot(name, as_of, before)
        return count_row_changes(before, after, DATA_SETS[name]).select(
            lit(name).alias("dataset"), "*"
        )

    return store.write(
        "refresh_cycle_report",
        reduce(DataFrame.union, map_concurrently(refresh_dataset, DATA_SETS)),
    )
