"""Health checks for scraped sources: page layout changes and data freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    to_date,
    when,
)

from caderneta.functions.dates import start_of_next_day, truncate_to_month
from caderneta.functions.html import extract_opening_tag_names
from caderneta.functions.text import lookup
from caderneta.operators.ordering import with_preceding_values
from caderneta.sources.pages import get_successful_fetches

# Days between collections: fuels weekly, utilities monthly, everything else fortnightly.
CADENCE_DAYS = {
    "gasolina": 7,
    "gasolina_aditivada": 7,
    "etanol": 7,
    "diesel_s10": 7,
    "energia": 31,
    "agua": 31,
    "glp": 31,
}
DEFAULT_CADENCE_DAYS = 15
REQUIRED_MONTHS = 24


def detect_layout_changes(pages: DataFrame) -> DataFrame:
    """Return the layout of each successful fetch and whether it changed since the previous fetch of that URL.

    The layout is the sequence of distinct tag names, so new text and extra table rows do not count as changes.
    """
    layouts = get_successful_fetches(pages).select(
        "snapshot_id",
        "page_url",
        "fetched_at",
        array_join(extract_opening_tag_names(col("markup")), ">").alias("layout"),
    )
    snapshot = struct("snapshot_id", "layout")
    return with_preceding_values(
        layouts, ["page_url"], "fetched_at", "snapshot_id", snapshot, 1, "before"
    ).selectExpr(
        *layouts.columns,
        "get(before, 0).snapshot_id AS previous_snapshot_id",
        "(get(before, 0).layout != layout) IS TRUE AS changed",
    )


def check_freshness(quotes: DataFrame, as_of: date) -> DataFrame:
    """Return the age of the latest price on `as_of` and the number of months covered, per site and item."""
    is_available = (col("observed_at") < start_of_next_day(as_of)) & (
        col("received_at") < start_of_next_day(as_of)
    )
    month_count = count_distinct(truncate_to_month("day")).cast("int")
    return (
        quotes.withColumn("day", when(is_available, to_date("observed_at")))
        .groupBy("site", "item_code")
        .agg(
            F.max("day").alias("last_observed_on"), month_count.alias("months_covered")
        )
        .withColumn(
            "cadence_days",
            coalesce(lookup(col("item_code"), CADENCE_DAYS), lit(DEFAULT_CADENCE_DAYS)),
        )
        .selectExpr(
            "site",
            "item_code",
            "last_observed_on",
            f"datediff(DATE '{as_of}', last_observed_on) AS age_days",
            "cadence_days",
            "(age_days > cadence_days) IS NOT FALSE AS is_stale",
            "months_covered",
            f"months_covered >= {REQUIRED_MONTHS} AS has_history",
        )
    )
