"""Consolidate raw sheet rows into tables, regardless of banner rows and column order."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    expr,
    lit,
    lower,
    month,
    octet_length,
    regexp_extract,
    regexp_replace,
    transform,
    weekofyear,
    when,
    year,
)

from caderneta.fuel.names import (
    CITY_LEVEL,
    STATION_LEVEL,
    UNKNOWN_KIND,
    file_kind,
    with_kind_and_period,
)
from caderneta.functions.numbers import parse_sheet_price, percent
from caderneta.operators.execution import materialize_with_size
from caderneta.operators.sheets import Sheets, find_headers

# Cell values that identify the header row, by sheet kind.
HEADER_KEYWORDS = {
    CITY_LEVEL: ("região", "estado", "uf"),
    STATION_LEVEL: ("região", "estado", "uf", "município", "revenda", "posto"),
}

# Mappings from output column name to cleaned source header name.
CITY_COLUMNS = {
    "regiao": "REGIÃO",
    "estado": "ESTADO",
    "municipio": "MUNICÍPIO",
    "produto": "PRODUTO",
    "preco_texto": "PREÇO MÉDIO REVENDA",
}
STATION_COLUMNS = {
    "codigo": "CÓDIGO",
    "revenda": "REVENDA",
    "municipio": "MUNICÍPIO",
    "estado": "ESTADO",
    "bandeira": "BANDEIRA",
    "produto": "PRODUTO",
    "preco_texto": "PREÇO DE REVENDA",
}
OTHER_COLUMNS = "outras_colunas"


def clean_column_name(cell: Column) -> Column:
    """Collapse whitespace and strip all but ASCII letters and digits from both ends; null becomes ''."""
    collapsed = regexp_replace(coalesce(cell, lit("")), r"(?U)\s+", " ")
    return regexp_extract(collapsed, "(?s)[a-zA-Z0-9](.*[a-zA-Z0-9])?", 0)


def _is_header() -> Column:
    def has_keyword(keywords: tuple[str, ...]) -> Column:
        # Check the byte length first to avoid lowercasing nearly every cell of every data row.
        byte_lengths = sorted({len(keyword.encode()) for keyword in keywords})
        return exists(
            "cells",
            lambda cell: octet_length(cell).isin(byte_lengths)
            & lower(cell).isin(*keywords),
        )

    kind = file_kind(col("file_name"))
    is_city_header = (kind == CITY_LEVEL) & has_keyword(HEADER_KEYWORDS[CITY_LEVEL])
    # Station keywords are a superset of city keywords, so ordinary data rows short-circuit on the first check.
    return when(
        has_keyword(HEADER_KEYWORDS[STATION_LEVEL]),
        (kind == STATION_LEVEL) | is_city_header,
    )


def locate_headers(rows_df: DataFrame) -> Sheets:
    """Find each file's header in one pass over the rows, and materialize it with the file's kind and period.

    `layout` holds all cleaned header cells. `names` is the same array with empty names and repeated occurrences
    replaced by null, so each name maps to exactly one column.
    """
    headers_df = with_kind_and_period(find_headers(rows_df, _is_header()))
    cleaned_df = headers_df.withColumn(
        "layout", transform("header", clean_column_name)
    ).drop("header")
    names_sql = "transform(layout, (name, i) -> if(name != '' AND array_position(layout, name) = i + 1, name, NULL))"
    return Sheets(rows_df, materialize_with_size(cleaned_df)).with_file_columns(
        {"names": expr(names_sql)}
    )


def filter_accepted(sheets: Sheets, kind: str | None = None) -> Sheets:
    """Keep the sheets that have the header and period needed for consolidation, optionally filtered by kind."""
    df, condition = sheets.rows, col("data_inicio").isNotNull()
    if kind:
        df, condition = df.filter(file_kind(col("file_name")) == kind), condition & (
            col("tipo_dados") == kind
        )
    return Sheets(
        df, sheets.headers.apply(lambda headers_df: headers_df.filter(condition))
    )


def data_rows(sheets: Sheets) -> DataFrame:
    """Return the non-empty rows below each header, along with that header's columns."""
    return sheets.below_header().filter("array_max(cells) IS NOT NULL")


def find_column_index(name: str) -> Column:
    """Return the zero-based index of `name` in a file's header, or -1 if it is missing."""
    return array_position("names", name).cast("int") - 1


def find_column_indices(predicate: Callable[[Column], Column]) -> Column:
    """Return the indices of the header names that satisfy `predicate`."""
    return array_compact(
        transform("names", lambda name, index: when(predicate(name), index))
    )


def cells_by_name(indices: str) -> Column:
    """Build a map from column name to cell value for the given indices of a data row."""
    names_sql, cells_sql = (
        f"transform({indices}, i -> get({array_col}, i))"
        for array_col in ("names", "cells")
    )
    return expr(f"map_from_arrays({names_sql}, {cells_sql})")


def validate_files(sheets: Sheets) -> DataFrame:
    """Return one row per file with its kind, period, header row and outcome ('accepted' or a rejection reason)."""
    outcome_sql = f"""CASE WHEN tipo_dados = '{UNKNOWN_KIND}' THEN 'unknown_type'
                       WHEN data_inicio IS NULL THEN 'no_period'
                       WHEN header_row IS NULL THEN 'no_header'
                       ELSE 'accepted' END AS outcome"""
    return with_kind_and_period(
        sheets.files().select("file_name", "header_row")
    ).selectExpr(
        "file_name", "tipo_dados", "data_inicio", "data_fim", "header_row", outcome_sql
    )


def find_rejected_files(sheets: Sheets) -> DataFrame:
    """Return the files that fail validation, with the rejection reason."""
    return (
        validate_files(sheets)
        .filter("outcome != 'accepted'")
        .selectExpr("file_name", "tipo_dados", "outcome AS reason")
    )


def audit_sheets(sheets: Sheets) -> DataFrame:
    """Return the `validate_files` results with the number of data rows each file contributes."""
    counts_df = (
        data_rows(filter_accepted(sheets))
        .groupBy("file_name")
        .agg(count("*").alias("data_rows"))
    )
    return (
        validate_files(sheets)
        .join(counts_df, "file_name", "left")
        .fillna({"data_rows": 0})
    )


def summarize_audit(audit_df: DataFrame) -> DataFrame:
    """Aggregate accepted and rejected file counts, success rate and data row count by kind."""
    accepted_count = count_if(col("outcome") == "accepted")
    return audit_df.groupBy("tipo_dados").agg(
        accepted_count.alias("aceitos"),
        (count("*") - accepted_count).alias("rejeitados"),
        percent(accepted_count, count("*")).alias("taxa_sucesso"),
        F.sum("data_rows").alias("registros"),
    )


def _consolidate(
    sheets: Sheets, column_mapping: Mapping[str, str], *derived_cols: Column
) -> DataFrame:
    calendar_cols = {
        "ano": year("data_inicio"),
        "mes": month("data_inicio"),
        "semana_ano": weekofyear("data_inicio"),
        "periodo_string": concat_ws(" a ", "data_inicio", "data_fim"),
    }
    index_cols = {
        f"{column}_at": find_column_index(header)
        for column, header in column_mapping.items()
    }
    other_indices = find_column_indices(
        lambda name: ~name.isin(*column_mapping.values())
    )
    return data_rows(
        sheets.with_file_columns(
            {**calendar_cols, **index_cols, "others_at": other_indices}
        )
    ).select(
        col("file_name").alias("arquivo_origem"),
        "row_idx",
        *[expr(f"get(cells, {column}_at) AS {column}") for column in column_mapping],
        *derived_cols,
        "data_inicio",
        "data_fim",
        *calendar_cols,
        "tipo_dados",
        cells_by_name("others_at").alias(OTHER_COLUMNS),
    )


def consolidate_cities(sheets: Sheets) -> DataFrame:
    """Combine the accepted city-level sheets into one table, collecting unmapped columns in a map column."""
    return _consolidate(filter_accepted(sheets, CITY_LEVEL), CITY_COLUMNS)


def consolidate_stations(sheets: Sheets) -> DataFrame:
    """Combine the accepted station-level sheets like `consolidate_cities`, adding a numeric price column."""
    price = parse_sheet_price(col("preco_texto")).alias("preco")
    return _consolidate(filter_accepted(sheets, STATION_LEVEL), STATION_COLUMNS, price)
