"""Streaming scraped prices: deduplicated observations, a running price index, and backfills of closed months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    stddev_samp,
)

from caderneta.functions.dates import truncate_to_month, start_of_day
from caderneta.functions.numbers import parse_quoted_price
from caderneta.functions.sketches import estimate_distinct
from caderneta.operators.execution import (
    compute_once,
    map_concurrently,
    repartition_for_compute,
    run_concurrently,
    materialize,
)
from caderneta.prices.places import normalize_state_code
from caderneta.prices.quotes import OBSERVATION_KEY
from caderneta.sources.store import Store
from caderneta.streaming.ledgers import (
    MONTH_COLUMN,
    append_new_rows,
    collect_partition_values,
)

OBSERVATIONS_TABLE = "quote_observations"
QUARANTINE_TABLE = "quote_observations_quarantine"
ON_TIME_TABLE = "on_time_quotes"
LATE_TABLE = "late_quotes"
MONTHLY_PRICES_TABLE = "monthly_prices"
PRICE_INDEX_TABLE = "running_price_index"

_INDEX_KEY = ("item_code", "uf", MONTH_COLUMN)


def store_observations(store: Store, batch: DataFrame, tag: str) -> None:
    """Append a batch's new observations and quarantine rows with a null `observed_at`."""
    valid_df = batch.filter("observed_at IS NOT NULL").select(
        *OBSERVATION_KEY, truncate_to_month("observed_at").alias(MONTH_COLUMN)
    )
    invalid_df = batch.filter("observed_at IS NULL").withColumn(
        "reason", lit("no_observation_time")
    )
    run_concurrently(
        lambda: append_new_rows(
            store, OBSERVATIONS_TABLE, valid_df, OBSERVATION_KEY, "observed_at", tag
        ),
        lambda: store.amend(QUARANTINE_TABLE, invalid_df, tag=tag),
    )


def _parse_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    parsed_df = compute_once(
        quotes_df,
        {
            "price": parse_quoted_price(col("price_text")),
            MONTH_COLUMN: truncate_to_month("observed_at"),
        },
    )
    return parsed_df.dropna(subset=["price", MONTH_COLUMN])


def compute_running_index(quotes_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute price statistics per item, state and month from a streaming or batch DataFrame.

    The median and distinct city count are approximated with sketches, so a group's aggregation state does
    not grow with its row count. No watermark is therefore needed, and late rows are still included.
    """
    return (
        _parse_valid_quotes(quotes_df)
        .withColumn("uf", normalize_state_code(col("uf")))
        .filter(col("uf").rlike(r"\A[A-Z]{2}\z"))
        .groupBy(*_INDEX_KEY)
        .agg(
            count("*").alias("num_registros"),
            avg("price").alias("preco_medio"),
            F.min("price").alias("preco_min"),
            F.max("price").alias("preco_max"),
            stddev_samp("price").alias("preco_std"),
            percentile_approx("price", 0.5, accuracy).alias("preco_mediano"),
            estimate_distinct(col("city_text")).alias("num_cidades"),
        )
    )


def update_index(store: Store, changed: DataFrame, tag: str) -> None:
    """Upsert the `compute_running_index` groups changed by a batch, rewriting only the affected month partitions."""
    merged_df = changed = materialize(changed)
    months = collect_partition_values(changed, MONTH_COLUMN)
    if store.exists(PRICE_INDEX_TABLE):
        existing_df = store.read(PRICE_INDEX_TABLE, months)
        join_condition = [
            existing_df[name].eqNullSafe(changed[name]) for name in _INDEX_KEY
        ]
        merged_df = changed.unionByName(
            existing_df.join(changed, join_condition, "anti")
        )
    store.amend(
        PRICE_INDEX_TABLE,
        repartition_for_compute(merged_df, MONTH_COLUMN),
        MONTH_COLUMN,
        replacing=months,
        tag=tag,
    )


def sort_by_lateness(store: Store, batch: DataFrame, tag: str, closed_on: date) -> None:
    """Route each new quote to the on-time table, or to the late table if it arrived after its month closed.

    Quotes are deduplicated across both tables, so a redelivered quote stays in its original table even if
    `closed_on` has since advanced.
    """
    is_late = (col("observed_at") < start_of_day(closed_on)) & (
        col("received_at") >= start_of_day(closed_on)
    )
    quotes_df = _parse_valid_quotes(batch).select(
        "quote_id", "item_code", "price", "observed_at", "received_at", MONTH_COLUMN
    )
    quotes_by_table = {
        ON_TIME_TABLE: quotes_df.filter(~is_late),
        LATE_TABLE: quotes_df.filter(is_late),
    }
    map_concurrently(
        lambda table: append_new_rows(
            store,
            table,
            quotes_by_table[table],
            ["quote_id"],
            "observed_at",
            tag,
            list(quotes_by_table),
        ),
        quotes_by_table,
    )


def _find_stale_months(store: Store, source_table: str) -> list[date]:
    """Return the months in which `source_table` has quotes not yet counted in the monthly prices table."""
    counts_df = store.read(source_table).groupBy(MONTH_COLUMN).count()
    if store.exists(MONTHLY_PRICES_TABLE):
        counts_df = counts_df.subtract(
            store.read(MONTHLY_PRICES_TABLE).groupBy(MONTH_COLUMN).sum(source_table)
        )
    return collect_partition_values(counts_df, MONTH_COLUMN)


def _rewrite_months(store: Store, months: list[date], with_late: bool) -> None:
    if not months and store.exists(MONTHLY_PRICES_TABLE):
        return
    on_time_df = store.read(ON_TIME_TABLE, months).withColumn("is_late", lit(False))
    late_df = store.read(LATE_TABLE, months if with_late else []).withColumn(
        "is_late", lit(True)
    )
    monthly_df = (
        on_time_df.unionByName(late_df)
        .groupBy("item_code", MONTH_COLUMN)
        .agg(
            expr("count_if(NOT is_late)").alias(ON_TIME_TABLE),
            expr("count_if(is_late)").alias(LATE_TABLE),
            expr("avg(price) FILTER (WHERE NOT is_late) AS mean_before"),
            avg("price").alias("mean_after"),
            lit(with_late).alias("month_rewritten"),
        )
    )
    store.amend(MONTHLY_PRICES_TABLE, monthly_df, MONTH_COLUMN, replacing=months)


def publish_on_time_months(store: Store) -> None:
    """Recompute the months that have new on-time quotes, excluding late quotes."""
    _rewrite_months(store, _find_stale_months(store, ON_TIME_TABLE), with_late=False)


def backfill_late_months(store: Store) -> None:
    """Recompute the months that have unprocessed late quotes, leaving all other partitions untouched."""
    _rewrite_months(store, _find_stale_months(store, LATE_TABLE), with_late=True)
