"""Recover headerless basket sheets by inferring column names from an export with the same column count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from caderneta.basket.sheets import (
    DENSE_ROW_THRESHOLD,
    consolidate,
    validate_cells,
    find_first_value_rows,
    with_survey_and_year,
)
from caderneta.operators.lookups import join_lookup
from caderneta.operators.sheets import ROWS_PER_BLOCK, Sheets

# Brazil's capitals in alphabetical order, matching the column order of a complete export.
CAPITALS = (
    "Aracaju, Belém, Belo Horizonte, Boa Vista, Brasília, Campo Grande, Cuiabá, Curitiba, Florianópolis, Fortaleza, "
    "Goiânia, João Pessoa, Macapá, Maceió, Manaus, Natal, Palmas, Porto Alegre, Porto Velho, Recife, Rio Branco, "
    "Rio de Janeiro, Salvador, São Luís, São Paulo, Teresina, Vitória"
).split(", ")


def infer_missing_headers(sheets: Sheets) -> DataFrame:
    """Return each headerless survey file with its value row and inferred `cities`, or a rejection `reason`.

    Names come from a reference file (arquivo_referencia): the file nearest in year with the same survey and
    column count. If there is none, a row with one cell per capital falls back to `CAPITALS`. Reference files
    are deduplicated to one per survey, column count and year before the join.
    """
    row_block = expr(f"row_idx div {ROWS_PER_BLOCK}")
    headerless_rows = with_survey_and_year(
        join_lookup(sheets.rows, sheets.headers, ["file_name"], row_block, "anti")
    )
    value_rows = find_first_value_rows(
        headerless_rows, DENSE_ROW_THRESHOLD, "survey", "ano"
    ).withColumn("width", size("cells") - 1)
    reference_headers = sheets.headers.rows.groupBy(
        "survey", size("cities").alias("width"), col("ano").alias("year")
    ).agg(expr("min(struct(file_name, cities)) AS donor"))
    rows_with_cities = (
        value_rows.join(reference_headers, ["survey", "width"], "left")
        .groupBy(*value_rows.columns)
        .agg(expr("min(struct(abs(year - ano), donor)).donor AS donor"))
        .withColumn(
            "cities",
            coalesce(
                "donor.cities", when(col("width") == len(CAPITALS), lit(CAPITALS))
            ),
        )
    )
    reason = "CASE WHEN row_idx IS NULL THEN 'no_value_row' WHEN cities IS NULL THEN 'no_names' END AS reason"
    files = (
        headerless_rows.select("file_name")
        .distinct()
        .join(rows_with_cities, "file_name", "left")
    )
    return files.selectExpr(
        *value_rows.columns, "cities", "donor.file_name AS arquivo_referencia", reason
    )


def extract_recovered_costs(files: DataFrame) -> DataFrame:
    """Return year, city and cost in long format for the files recovered by `infer_missing_headers`."""
    reference_files = files.selectExpr(
        "file_name AS arquivo_origem", "arquivo_referencia"
    )
    costs = consolidate(validate_cells(files.filter("reason IS NULL").drop("reason")))
    return costs.join(reference_files, "arquivo_origem").select(
        *costs.columns, "arquivo_referencia"
    )
