"""Unpivot wide basket sheets (a label column, then one column per city) into long-format tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)

from caderneta.functions.numbers import UNSIGNED, parse_number
from caderneta.functions.text import strip
from caderneta.operators.execution import compute_once, materialize_with_size
from caderneta.operators.sheets import Sheets, find_headers, first_row_where

# Minimum number of names in a header row, and of valid costs in a yearly value row.
DENSE_ROW_THRESHOLD = 10
# Values at or above this bound are placeholders, not prices.
COST_UPPER_BOUND = 10000
# From this year on, exports end in July.
PARTIAL_YEARS_FROM = 2025

_FILE_NAME_PATTERN = r"\Acesta_basica_([^_]+)_([0-9]{4})_"


def is_survey_file() -> Column:
    return col("file_name").rlike(_FILE_NAME_PATTERN)


def with_survey_and_year(files: DataFrame) -> DataFrame:
    """Keep rows whose file_name starts with cesta_basica_SURVEY_YYYY_ and add the survey and ano columns."""
    return files.filter(is_survey_file()).withColumns(
        {
            "survey": regexp_extract("file_name", _FILE_NAME_PATTERN, 1),
            "ano": regexp_extract("file_name", _FILE_NAME_PATTERN, 2).try_cast("int"),
        }
    )


def _parse_cell_number(cell: Column) -> Column:
    return parse_number(cell, UNSIGNED)


def _is_valid_cost(number: Column) -> Column:
    return (number > 0) & (number < COST_UPPER_BOUND)


def _slice_city_cells(column: str = "cells") -> Column:
    return F.slice(column, 2, size(column))


def _parse_city_name(cell: Column) -> Column:
    name = strip(cell)
    return when((length(name) >= 3) & ~name.contains("Unnamed"), name)


def locate_headers(rows: DataFrame, default_cities: Sequence[str] = ()) -> Sheets:
    """Find each survey file's header and materialize it with survey, ano and `cities` (null for invalid names).

    If `default_cities` is given, these names are assigned by position to headerless files with exactly that
    many city columns. Any other column count would misalign the names.
    """
    name_count = size(F.filter(_slice_city_cells(), lambda cell: cell.rlike(r"\p{L}")))
    headers = find_headers(
        compute_once(rows, {"named": name_count}), col("named") >= DENSE_ROW_THRESHOLD
    )
    if default_cities:
        column_counts = rows.groupBy("file_name").agg(
            F.max(size("cells")).alias("width")
        )
        eligible_files = column_counts.filter(
            col("width") == len(default_cities) + 1
        ).join(headers, "file_name", "anti")
        headers = headers.union(
            eligible_files.select("file_name", lit(-1), lit(["", *default_cities]))
        )
    cities = transform(_slice_city_cells("header"), _parse_city_name)
    return Sheets(
        rows,
        materialize_with_size(
            with_survey_and_year(headers).withColumn("cities", cities).drop("header")
        ),
    )


def _explode_by_city(rows: DataFrame) -> DataFrame:
    """Explode each sheet row into one row per city column, with col_idx, cidade, cell and the parsed `number`."""
    exploded_rows = rows.selectExpr(
        "*", "explode(sequence(1, greatest(size(cities), size(cells) - 1))) AS col_idx"
    )
    city_cells = exploded_rows.withColumns(
        {"cidade": expr("get(cities, col_idx - 1)"), "cell": get("cells", "col_idx")}
    )
    return compute_once(city_cells, {"number": _parse_cell_number(col("cell"))})


def extract_yearly_cells(
    sheets: Sheets, least_costs: int = DENSE_ROW_THRESHOLD
) -> DataFrame:
    """Return the cells of each file's yearly value row, with a rejection `reason` for invalid cells.

    The value row is the first row below the header with at least `least_costs` valid costs.
    Pass 0 to always use the first row.
    """
    return validate_cells(
        find_first_value_rows(sheets.below_header(), least_costs, "ano", "cities")
    )


def find_first_value_rows(
    rows: DataFrame, least_costs: int, *passthrough_columns: str
) -> DataFrame:
    """Return each file's first row with at least `least_costs` valid costs."""
    valid_cost_count = size(
        F.filter(transform(_slice_city_cells(), _parse_cell_number), _is_valid_cost)
    )
    return first_row_where(
        compute_once(rows, {"costs": valid_cost_count}),
        col("costs") >= least_costs,
        *passthrough_columns,
    )


def validate_cells(rows: DataFrame) -> DataFrame:
    """Explode rows into cells and add a rejection `reason` to invalid ones. Requires the ano and `cities` columns."""
    reason = (
        when(col("cidade").isNull(), "no_city_name")
        .when(col("cell").isNull(), "empty")
        .when(col("number").isNull(), "not_a_number")
        .when(~_is_valid_cost(col("number")), "out_of_range")
    )
    return _explode_by_city(rows).select(
        "file_name",
        "ano",
        "row_idx",
        "col_idx",
        "cidade",
        "cell",
        "number",
        reason.alias("reason"),
    )


def consolidate(
    cells: DataFrame, partial_years_from: int = PARTIAL_YEARS_FROM
) -> DataFrame:
    """Convert valid cells from `extract_yearly_cells` to rows of year, city and cost, with source cell lineage."""
    return cells.filter("reason IS NULL").selectExpr(
        "ano",
        "cidade",
        "round(number, 2) AS valor_cesta_basica",
        f"concat(if(ano < {partial_years_from}, 'Jan-Dez ', 'Jan-Jul '), lpad(ano, 4, '0')) AS periodo",
        "file_name AS arquivo_origem",
        "row_idx - 1 AS linha_origem",
        "col_idx",
    )


def find_rejected_files(sheets: Sheets, cells: DataFrame) -> DataFrame:
    """Return the files for which `extract_yearly_cells` produced no cells, with a rejection reason."""
    rejected_files = sheets.files().join(
        cells.select("file_name").distinct(), "file_name", "anti"
    )
    reason = when(~is_survey_file(), "bad_name").when(
        col("header_row").isNull(), "no_header"
    )
    return rejected_files.select(
        "file_name", reason.otherwise("no_value_row").alias("reason")
    )


def aggregate_monthly_costs(sheets: Sheets) -> DataFrame:
    """Compute the mean, min, max and count of valid costs per city and month across all files."""
    month_rows = (
        compute_once(sheets.below_header(), {"label": strip(get("cells", 0))})
        .filter(
            r"label RLIKE r'\A(0[1-9]|1[0-2])-[0-9]{4}\z' AND try_cast(right(label, 4) AS int) = ano"
        )
        .withColumn("mes", expr("int(left(label, 2))"))
    )
    return (
        _explode_by_city(month_rows)
        .filter(col("cidade").isNotNull() & _is_valid_cost(col("number")))
        .groupBy("cidade", "ano", "mes")
        .agg(
            avg("number").alias("valor"),
            F.min("number").alias("valor_min"),
            F.max("number").alias("valor_max"),
            count("*").alias("leituras"),
        )
    )


def get_first_values(sheets: Sheets) -> DataFrame:
    """Return the first non-null cell of each city column, classified as numeric, text or missing."""
    first_values = (
        sheets.below_header()
        .select(
            "file_name", "row_idx", posexplode("cells").alias("col_idx", "valor_texto")
        )
        .filter("valor_texto IS NOT NULL")
        .groupBy("file_name", "col_idx")
        .agg(
            F.min("row_idx").alias("row_idx"),
            min_by("valor_texto", "row_idx").alias("valor_texto"),
        )
    )
    city_columns = sheets.headers.rows.select(
        "file_name", "ano", posexplode("cities").alias("position", "cidade")
    )
    return (
        city_columns.filter("cidade IS NOT NULL")
        .withColumn("col_idx", col("position") + 1)
        .join(first_values, ["file_name", "col_idx"], "left")
        .withColumn("valor", parse_number(col("valor_texto")))
        .selectExpr(
            "file_name AS arquivo",
            "col_idx",
            "ano",
            "cidade",
            "row_idx",
            "valor_texto",
            "CASE WHEN valor_texto IS NULL THEN 'nulo' WHEN valor IS NULL THEN 'texto' ELSE 'numerico' END AS tipo",
            "valor",
        )
    )


def count_column_types_per_file(first_values: DataFrame) -> DataFrame:
    """Count each file's city columns by the type of their first value: numeric, text or missing."""
    type_counts = [
        count_if(col("tipo") == value_type).alias(value_type)
        for value_type in ("numerico", "texto", "nulo")
    ]
    return first_values.groupBy("arquivo").agg(*type_counts)
