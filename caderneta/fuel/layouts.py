"""How the fuel sheets are laid out, how layouts drift, and how far the data reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    size,
    zeroifnull,
)

from caderneta.fuel.indices import PRICE_WORDS
from caderneta.fuel.sheets import (
    CITY_COLUMNS,
    filter_accepted,
    data_rows,
    find_column_index,
)
from caderneta.functions.numbers import percent
from caderneta.functions.text import contains_any
from caderneta.operators.execution import materialize
from caderneta.operators.sheets import Sheets

# Roles of a column, with the words in its name that give it that role.
ROLE_KEYWORDS = {
    "geografica": ("estado", "uf", "município", "regiao", "cidade"),
    "preco": PRICE_WORDS,
    "combustivel": ("gasolina", "etanol", "diesel", "gnv"),
}


def build_column_catalog(sheets: Sheets) -> DataFrame:
    """Every column name of the accepted sheets: how many files have it, how well it is filled, its roles."""
    sheets = filter_accepted(sheets)
    in_headers = sheets.headers.rows.selectExpr(
        "tipo_dados", "explode(names) AS coluna", "true AS is_header"
    )
    # Every data row also fills a leading column named '', which thereby counts all rows of its kind.
    in_rows = (
        data_rows(sheets.with_file_columns({"names": array_prepend("names", "")}))
        .selectExpr(
            "tipo_dados",
            "cells",
            "posexplode(names) AS (position, coluna)",
            "false AS is_header",
        )
        .filter("position = 0 OR get(cells, position - 1) IS NOT NULL")
        .select(in_headers.columns)
    )
    counts = materialize(
        in_headers.unionByName(in_rows)
        .groupBy("tipo_dados", "coluna")
        .agg(
            expr("count_if(is_header) AS arquivos"),
            expr("count_if(NOT is_header) AS valores"),
        )
    )
    # One row per kind of sheet.
    totals = counts.filter("coluna = ''").selectExpr(
        "tipo_dados", "valores AS all_rows"
    )
    return (
        counts.filter("coluna != ''")
        .join(broadcast(totals), "tipo_dados", "left")
        .withColumn("pct_preenchido", percent("valores", "all_rows"))
        .withColumns(
            {
                role: contains_any(col("coluna"), words)
                for role, words in ROLE_KEYWORDS.items()
            }
        )
        .drop("all_rows")
    )


def detect_schema_drift(sheets: Sheets) -> DataFrame:
    """The sheets grouped by their sequence of column names, each layout compared with the commonest one."""
    sheets = filter_accepted(sheets)
    sizes = data_rows(sheets).groupBy("file_name").count()
    layouts = materialize(
        sheets.headers.rows.join(sizes, "file_name", "left")
        .groupBy("tipo_dados", array_join("layout", "|").alias("layout"))
        .agg(
            F.max(size("layout")).alias("colunas"),
            count("*").alias("arquivos"),
            zeroifnull(F.sum("count")).alias("registros"),
            F.min("data_inicio").alias("primeira_semana"),
            F.max("data_inicio").alias("ultima_semana"),
            F.min(array_compact("names")).alias("names"),
        )
    )
    # One row per kind of sheet.
    commonest = layouts.groupBy("tipo_dados").agg(
        expr("min(struct(-arquivos, layout, names)) AS commonest")
    )
    return layouts.join(broadcast(commonest), "tipo_dados").selectExpr(
        "* EXCEPT (names, commonest)",
        "layout = commonest.layout AS usual",
        "size(array_except(commonest.names, names)) AS faltantes",
        "size(array_except(names, commonest.names)) AS extras",
    )


def summarize_coverage(sheets: Sheets) -> DataFrame:
    """Rows, files, time span, states and municipalities of each kind of accepted sheet."""
    located = filter_accepted(sheets).with_file_columns(
        {
            "estado_at": find_column_index(CITY_COLUMNS["estado"]),
            "municipio_at": find_column_index(CITY_COLUMNS["municipio"]),
        }
    )
    rows = data_rows(located).selectExpr(
        "*", "get(cells, estado_at) AS estado", "get(cells, municipio_at) AS city"
    )
    # One pass reduces the rows to a list of files and a list of places; only those are counted distinctly.
    file = ["tipo_dados", "file_name", "data_inicio", "data_fim"]
    place = ["tipo_dados", "estado", "city"]
    files_and_places = rows.groupingSets([file, place], *file, *place[1:]).count()
    return files_and_places.groupBy("tipo_dados").agg(
        expr("sum(if(file_name IS NULL, 0, count)) AS registros"),
        count("file_name").alias("arquivos"),
        F.min("data_inicio").alias("data_inicio"),
        F.max("data_fim").alias("data_fim"),
        expr("bigint(size(collect_set(data_inicio))) AS semanas"),
        expr("concat_ws(',', sort_array(collect_set(year(data_inicio)))) AS anos"),
        count_distinct("estado").alias("estados"),
        count_distinct("city").alias("municipios"),
    )
