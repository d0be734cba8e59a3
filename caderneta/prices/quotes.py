"""Build a validated price history from raw scraped quotes and detect outliers in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from caderneta.functions.dates import truncate_to_month
from caderneta.functions.numbers import parse_quoted_price
from caderneta.operators.execution import (
    compute_once,
    materialize_with_size,
    shuffle_partitions,
    materialize,
)
from caderneta.operators.lookups import join_lookup
from caderneta.operators.ordering import with_preceding_values
from caderneta.operators.statistics import describe, exact_median
from caderneta.prices.places import SPELLING_KEY, match_spellings

# Deduplication key: quotes that match on these columns are the same observation, regardless of their ids.
OBSERVATION_KEY = ["site", "city_text", "uf", "item_code", "price_text", "observed_at"]
PLACE_ITEM_MONTH = ["municipality_id", "item_code", "month_start"]


def validate_observations(quotes: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Deduplicate quotes and add the parsed price, the municipality and a rejection `reason` for invalid rows.

    Places are matched once per distinct spelling rather than once per quote.
    """
    places = materialize_with_size(
        match_spellings(quotes, municipalities).select(
            *SPELLING_KEY, "match_kind", "municipality_id"
        )
    )
    salt = pmod(xxhash64(*OBSERVATION_KEY), lit(shuffle_partitions(quotes)))
    observations = quotes.groupBy(*OBSERVATION_KEY).agg(
        F.min("quote_id").alias("quote_id"), F.min("received_at").alias("received_at")
    )
    reason = """CASE WHEN price IS NULL THEN 'no_price'
                     WHEN observed_at IS NULL THEN 'no_observation_time'
                     WHEN match_kind = 'ambiguous' THEN 'ambiguous_place'
                     WHEN municipality_id IS NULL THEN 'unknown_place' END"""
    return (
        join_lookup(observations, places, SPELLING_KEY, salt, "left")
        .transform(compute_once, {"price": parse_quoted_price(col("price_text"))})
        .withColumn("reason", expr(reason))
    )


def price_history(observations: DataFrame) -> DataFrame:
    """Return the valid observations. Outliers are retained; the checks below detect them."""
    return observations.dropna(
        subset=["price", "observed_at", "municipality_id"]
    ).select(
        "quote_id",
        "site",
        "municipality_id",
        "item_code",
        "price",
        "observed_at",
        "received_at",
        truncate_to_month("observed_at").alias("month_start"),
    )


def clean_quotes(quotes: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Validate raw quotes and return their `price_history`."""
    return price_history(validate_observations(quotes, municipalities))


def cross_site_outliers(
    history: DataFrame, tolerance: float = 0.25, min_sites: int = 3
) -> DataFrame:
    """Return sites whose monthly price deviates from the cross-site median by more than `tolerance`.

    Each site contributes only its own median, so sites are weighted equally regardless of quote volume.
    """
    site_prices = materialize(
        exact_median(history, [*PLACE_ITEM_MONTH, "site"], "price", "site_price")
    )
    consensus = (
        describe(site_prices, PLACE_ITEM_MONTH, "site_price")
        .filter(col("value_count") >= min_sites)
        .selectExpr(
            *PLACE_ITEM_MONTH, "median AS consensus", "int(value_count) AS sites"
        )
    )
    return (
        site_prices.join(consensus, PLACE_ITEM_MONTH)
        .withColumn("deviation", expr("site_price / consensus - 1"))
        .filter(F.abs(F.round("deviation", 9)) > tolerance)
    )


def history_anomalies(
    history: DataFrame, window_size: int = 8, z_threshold: float = 3.0
) -> DataFrame:
    """Return quotes whose absolute z-score against the previous `window_size` in their series exceeds `z_threshold`."""
    columns = ["quote_id", "municipality_id", "item_code", "observed_at", "price"]
    series_key = ["municipality_id", "item_code"]
    sum_of_squares = (
        "aggregate(before, 0D, (total, it) -> total + pow(it - history_mean, 2))"
    )
    return (
        with_preceding_values(
            history.select(columns),
            series_key,
            "observed_at",
            "quote_id",
            col("price"),
            window_size,
            "before",
        )
        .filter(
            f"size(before) = {window_size} AND array_min(before) < array_max(before)"
        )
        .withColumn(
            "history_mean",
            expr(f"aggregate(before, 0D, (total, it) -> total + it) / {window_size}"),
        )
        .transform(
            compute_once,
            {"history_std": expr(f"sqrt({sum_of_squares} / {window_size - 1})")},
        )
        .selectExpr(
            *columns,
            "history_mean",
            "history_std",
            "try_divide(price - history_mean, history_std) AS z",
        )
        .filter(F.abs(F.round("z", 6)) > z_threshold)
    )
