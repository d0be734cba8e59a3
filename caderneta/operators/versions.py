"""Tables that keep every version of a record: the current one, and the one known at a past moment."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    xxhash64,
)

from caderneta.functions.dates import truncate_to_quarter, quarters_between
from caderneta.operators.execution import shuffle_partitions, materialize
from caderneta.operators.ordering import SLICE_COLUMN, with_range_slices


def latest_versions(
    rows: DataFrame, key: str, version: str, *aggregates: Column
) -> DataFrame:
    """One row per `key` with all columns of its greatest `version`, nulls included, plus any `aggregates`.

    Rows equal in key and version must be copies. As an aggregation this is combined inside each map task,
    however many versions one key has, and columns that nobody reads are pruned from the scan.
    """
    columns = [
        expr(
            f"max({name}) AS {name}"
            if name == version
            else f"max_by({name}, {version}) AS {name}"
        )
        for name in rows.columns
        if name != key
    ]
    return rows.groupBy(key).agg(*columns, *aggregates)


def join_as_of_day(
    facts: DataFrame,
    fact_id: str,
    day: Column,
    news: DataFrame,
    known_from: Column,
    key: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add to each fact the greatest of each value among its key's `news` with `known_from` <= `day`.

    Values are structs that lead with the fields deciding which is the latest. Both sides are reduced to one
    row per key and day before anything is sorted, so the calendar bounds the work per key, and facts are
    never multiplied by versions. A day's answer is copied once per salt, taken from `fact_id`, that asks for it,
    so the facts of one key and day spread over all tasks.
    """
    salt = pmod(xxhash64(fact_id), lit(shuffle_partitions(facts)))
    facts = facts.withColumns({"_day": day, "_salt": salt})
    news = news.select(
        key,
        known_from.alias("_day"),
        *[value.alias(name) for name, value in values.items()],
    )
    so_far = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    answers = (
        facts.select(key, "_day", "_salt")
        .unionByName(news, allowMissingColumns=True)
        .groupBy(key, "_day")
        .agg(
            collect_set("_salt").alias("_salt"),
            *[F.max(name).alias(name) for name in values],
        )
        .withColumns({name: F.max(name).over(so_far) for name in values})
        .withColumn("_salt", explode("_salt"))
    )
    return facts.join(answers, [key, "_day", "_salt"], "left").drop("_day", "_salt")


def join_as_of_quarter(
    quarters: DataFrame,
    news: DataFrame,
    known_at: str,
    key: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Like `as_of_day` at each quarter's end, for facts with one row per key and quarter_start.

    Such facts are few enough per key to be sorted along with the news, which spares the join.
    """
    latest = news.groupBy(
        key, truncate_to_quarter(known_at).alias("quarter_start")
    ).agg(F.max(value).alias(name))
    return (
        quarters.withColumn("_is_fact", lit(True))
        .unionByName(latest, allowMissingColumns=True)
        .withColumn(
            name, F.max(name).over(Window.partitionBy(key).orderBy("quarter_start"))
        )
        .filter("_is_fact")
        .drop("_is_fact")
    )


def forward_fill_quarters(changes: DataFrame, key: str, last_day: date) -> DataFrame:
    """Repeat each key's row of a quarter_start in the following quarters, until its next row or `last_day`."""
    next_change = lead("quarter_start").over(
        Window.partitionBy(key).orderBy("quarter_start")
    )
    return (
        changes.filter(col("quarter_start") <= last_day)
        .withColumn("_until", coalesce(date_sub(next_change, 1), lit(last_day)))
        .withColumn(
            "quarter_start",
            explode(quarters_between(col("quarter_start"), col("_until"))),
        )
        .drop("_until")
    )


def join_as_of_instant(
    facts: DataFrame,
    instant: str,
    news: DataFrame,
    known_at: str,
    key: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Like `as_of_day` for one value and any kind of time: news count if `known_at` <= `instant`.

    Facts and news are sliced together by key, time and a hash of the fact, so even the facts of one key and
    instant spread over many tasks. Only the greatest value of each slice is handed on to the later ones.
    """
    placed = facts.withColumns(
        {"_at": col(instant), "_is_fact": lit(True), "_tie": xxhash64(*facts.columns)}
    )
    known = news.dropna(subset=[key, known_at]).select(
        key, col(known_at).alias("_at"), value.alias(name)
    )
    latest = known.groupBy(key, "_at").agg(
        F.max(name).alias(name), lit(False).alias("_is_fact")
    )
    sliced = materialize(
        with_range_slices(
            placed.unionByName(latest, allowMissingColumns=True),
            [key, "_at", "_is_fact", "_tie"],
        )
    )
    earlier_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = sliced.groupBy(key, SLICE_COLUMN).agg(
        F.max(F.max(name)).over(earlier_slices).alias("_earlier")
    )
    so_far = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy("_at", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn(name, F.max(name).over(so_far))
        .filter("_is_fact")
        # Just one key can run on into each slice.
        .join(
            broadcast(carried.filter("_earlier IS NOT NULL")),
            [key, SLICE_COLUMN],
            "left",
        )
        .select(*facts.columns, greatest(name, "_earlier").alias(name))
    )
