"""Parse the municipal Human Development Index (HDI) from ranking pages with varying layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    exists,
    expr,
    flatten,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    row_number,
    size,
    struct,
    transform,
    when,
)

from caderneta.functions import html
from caderneta.functions.binding import let
from caderneta.functions.numbers import parse_decimal_comma
from caderneta.functions.text import strip, title_case
from caderneta.operators.execution import compute_once
from caderneta.sources.pages import get_successful_fetches

CENSUS_YEAR = 2010

# Maps each index column to the raw text column it is parsed from.
INDICES = {
    "idhm_2010": "overall_text",
    "idhm_renda_2010": "income_text",
    "idhm_longevidade_2010": "longevity_text",
    "idhm_educacao_2010": "education_text",
}
CELLS = ["rank_text", "place_text", *INDICES.values()]

# Maps each HDI category to its inclusive lower bound and the name of its count column.
CATEGORIES = {
    "Muito Alto": (0.8, "muito_alto"),
    "Alto": (0.7, "alto"),
    "Médio": (0.6, "medio"),
    "Baixo": (0.0, "baixo"),
}

# Regex patterns for a rank, a state code and an index value.
_RANK = r"(?U)[0-9]+\s*º"
_STATE = r"\(([A-Z]{2})\)"
_INDEX = r"[0-9]+,[0-9]{3}"


def _has_ranking_headings(table: Column) -> Column:
    def any_contains(headings: Column, keyword: str) -> Column:
        return exists(headings, lambda text: text.contains(keyword))

    def has_ranking_keywords(headings: Column) -> Column:
        has_title = exists(
            headings, lambda text: text.contains("ranking") & text.contains("idhm")
        )
        return has_title | (
            any_contains(headings, "município") & any_contains(headings, "idhm")
        )

    return let(
        transform(
            html.extract_header_cells(table), lambda cell: lower(html.plain_text(cell))
        ),
        has_ranking_keywords,
    )


def _has_ranking_row(rows: Column) -> Column:
    row_pattern = r"(?s)\A" + "".join(
        f"(?=.*?(?:{pattern}))" for pattern in (_RANK, "0,[0-9]{3}", _STATE)
    )
    return exists(
        rows,
        lambda cells: (size(cells) >= 3)
        & array_join(transform(cells, html.plain_text), " ").rlike(row_pattern),
    )


def _extract_fallback_rows(markup: Column) -> Column:
    """Extract consecutive plain cells that match the ranking row format, for pages without a well-formed table."""
    patterns = [_RANK, rf"(?s).+{_STATE}", *[_INDEX] * len(INDICES)]

    def extract_rows(cells: Column) -> Column:
        def find_matches(texts: Column) -> Column:
            def match_row_at(_: Column, start: Column) -> Column:
                is_match = lit(True)
                for offset, pattern in enumerate(patterns):
                    is_match &= get(texts, start + offset).rlike(rf"\A{pattern}\z")
                return when(
                    is_match,
                    array(
                        *[get(cells, start + offset) for offset in range(len(patterns))]
                    ),
                )

            return array_compact(transform(texts, match_row_at))

        return let(transform(cells, html.plain_text), find_matches)

    return flatten(transform(html.extract_plain_cell_runs(markup), extract_rows))


def extract_ranking_rows(pages: DataFrame) -> DataFrame:
    """Extract each page's ranking rows as text, numbered in page order.

    Use the first table with ranking headings. Fall back to the first table with a row in the ranking format,
    then to any consecutive plain cells in that format.
    """
    rows_by_headings = html.table_rows(
        get(F.filter("tables", _has_ranking_headings), 0)
    )
    rows_by_pattern = get(
        F.filter(transform("tables", html.table_rows), _has_ranking_row), 0
    )
    rows = coalesce(
        rows_by_headings, rows_by_pattern, _extract_fallback_rows(col("markup"))
    )
    cell_exprs = [f"texts[{position}] AS {name}" for position, name in enumerate(CELLS)]
    return (
        get_successful_fetches(pages)
        .withColumn("tables", html.tables(col("markup")))
        .select("*", posexplode(F.filter(rows, lambda row: size(row) >= len(CELLS))))
        .transform(
            compute_once,
            {"texts": transform(F.slice("col", 1, len(CELLS)), html.plain_text)},
        )
        .selectExpr(
            "snapshot_id", "pos + 1 AS row_no", *cell_exprs, "page_url", "fetched_at"
        )
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add typed columns to each ranking row, plus a rejection `reason` that is null for valid rows."""
    place_text = col("place_text")
    typed_columns = {
        "ranking_nacional": regexp_substr("rank_text", lit("[0-9]+")).try_cast("int"),
        "municipio": title_case(
            strip(regexp_replace(place_text, rf"(?U)\s*{_STATE}", ""))
        ),
        "uf": nullif(regexp_extract(place_text, _STATE, 1), lit("")),
        **{name: parse_decimal_comma(col(cell)) for name, cell in INDICES.items()},
    }
    return compute_once(rows, typed_columns).selectExpr(
        "*",
        f"""CASE WHEN zeroifnull(ranking_nacional) = 0 THEN 'no_rank'
                 WHEN ({" + ".join(INDICES)}) IS NULL THEN 'unreadable_index'
                 WHEN idhm_2010 NOT BETWEEN 0 AND 1 THEN 'index_out_of_range'
                 WHEN length(municipio) < 3 THEN 'name_too_short' END AS reason""",
    )


def build_hdi_table(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by municipality and state, keeping the first by snapshot and row number."""
    first_record = F.min(
        struct(
            "snapshot_id",
            "row_no",
            "ranking_nacional",
            *INDICES,
            "page_url",
            "fetched_at",
        )
    )
    category_exprs = [
        when(col("first.idhm_2010") >= min_hdi, name)
        for name, (min_hdi, _) in CATEGORIES.items()
    ]
    return (
        validated_df.filter("reason IS NULL")
        .groupBy("municipio", "uf")
        .agg(first_record.alias("first"))
        .select(
            "first.ranking_nacional",
            "municipio",
            "uf",
            *[f"first.{name}" for name in INDICES],
            coalesce(*category_exprs).alias("categoria_idh"),
            col("first.page_url").alias("url_fonte"),
            col("first.fetched_at").alias("timestamp_coleta"),
            lit(CENSUS_YEAR).alias("ano_censo"),
        )
    )


def development_from_pages(pages: DataFrame) -> DataFrame:
    """Extract and validate ranking rows from the stored pages, then build the HDI table."""
    return build_hdi_table(validate_rows(extract_ranking_rows(pages)))


def state_statistics(table: DataFrame) -> DataFrame:
    """Compute mean HDI, best and worst municipality and category counts per state, plus a 'TOTAL' row."""
    return (
        table.withColumn("uf", expr("explode(array_compact(array(uf, 'TOTAL')))"))
        .groupBy("uf")
        .agg(
            F.count("*").alias("municipios"),
            avg("idhm_2010").alias("idhm_medio"),
            F.max("idhm_2010").alias("idhm_max"),
            F.min("idhm_2010").alias("idhm_min"),
            expr(
                "min(struct(-idhm_2010, ranking_nacional, municipio)).municipio AS melhor_municipio"
            ),
            expr(
                "min(struct(idhm_2010, ranking_nacional, municipio)).municipio AS pior_municipio"
            ),
            *[
                count_if(col("categoria_idh") == name).alias(column)
                for name, (_, column) in CATEGORIES.items()
            ],
        )
    )


def top_ranked_municipalities(table: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` municipalities by national rank, breaking ties by name and state."""
    sort_keys = ["ranking_nacional", "municipio", asc_nulls_last("uf")]
    position = row_number().over(Window.orderBy(*sort_keys)).alias("posicao")
    top_df = table.orderBy(*sort_keys).limit(count)
    return top_df.select(
        position, "ranking_nacional", "municipio", "uf", *INDICES, "categoria_idh"
    )
