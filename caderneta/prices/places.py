"""Municipality lookup joins and matching of scraped place names to the official municipality list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, upper

from caderneta.functions.text import fold_name, strip
from caderneta.operators.execution import compute_once

MAX_EDIT_DISTANCE = 2
SPELLING_KEY = ["city_text", "uf"]


def normalize_state_code(uf: Column) -> Column:
    """Trim and upper-case a state code."""
    return upper(strip(uf))


def join_by_municipality(
    df: DataFrame, lookup_df: DataFrame, *period_keys: str
) -> DataFrame:
    """Left-join a lookup table with at most one row per official municipality, or per municipality and period.

    The size of the municipality list is validated on read. Broadcasting avoids data skew from large cities
    and null join keys.
    """
    return df.join(broadcast(lookup_df), ["municipality_id", *period_keys], "left")


def match_places(
    df: DataFrame, municipalities: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Add match_kind, distance and municipality_id for each row's city_text and uf.

    Matching ignores case, accents and punctuation. Most rows are resolved by an equi-join on the normalized
    name. Only unmatched rows are joined to an array of their state's candidate names, and edit distances are
    computed within that array to avoid join fan-out. Both lookups are bounded by the municipality list's size.
    """
    reference = municipalities.select(
        normalize_state_code(col("uf")).alias("_state"),
        fold_name(col("city_name")).alias("_name"),
        "municipality_id",
    )
    exact_lookup = reference.groupBy("_state", "_name").agg(
        expr(
            "struct(0 AS distance, if(count(*) = 1, min(municipality_id), NULL) AS id) AS _exact"
        )
    )
    candidates_by_state = reference.groupBy(col("_state").alias("_searched_state")).agg(
        expr(
            "collect_list(struct(_name AS name, municipality_id AS id)) AS _candidates"
        )
    )
    # levenshtein exits early and returns -1 above the threshold. A tie sets the id to null.
    best_fuzzy_match = f"""aggregate(
        transform(_candidates, it -> struct(levenshtein(_name, it.name, {max_edits}) AS distance, it.id)),
        struct(int(NULL) AS distance, bigint(NULL) AS id),
        (best, it) -> CASE WHEN it.distance < 0 OR it.distance > best.distance THEN best
                           WHEN it.distance = best.distance THEN struct(it.distance, bigint(NULL) AS id)
                           ELSE it END)"""
    return (
        compute_once(
            df,
            {
                "_state": normalize_state_code(col("uf")),
                "_name": fold_name(col("city_text")),
            },
        )
        .join(broadcast(exact_lookup), ["_state", "_name"], "left")
        .withColumn(
            "_searched_state", expr("if(_exact IS NULL AND _name != '', _state, NULL)")
        )
        .join(broadcast(candidates_by_state), "_searched_state", "left")
        .withColumn("_match", expr(f"coalesce(_exact, {best_fuzzy_match})"))
        .selectExpr(
            *df.columns,
            """CASE WHEN _match.distance IS NULL THEN 'none'
                    WHEN _match.id IS NULL THEN 'ambiguous'
                    WHEN _match.distance = 0 THEN 'exact'
                    ELSE 'fuzzy' END AS match_kind""",
            "_match.distance",
            "_match.id AS municipality_id",
        )
    )


def match_spellings(quotes: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each distinct place spelling in the quotes with its row count and municipality match."""
    spellings = quotes.groupBy(*SPELLING_KEY).agg(count("*").alias("quote_rows"))
    return match_places(spellings, municipalities)
