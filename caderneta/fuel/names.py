"""Parse the kind and survey week from fuel workbook file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_substr, substring, when, year

from caderneta.functions.text import label_by_keyword
from caderneta.operators.execution import compute_once

CITY_LEVEL = "resumo"
STATION_LEVEL = "revendas"
UNKNOWN_KIND = "outro"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def file_kind(file_name: Column) -> Column:
    """Classify a file by name as a city-level summary, station-level prices or unknown."""
    return label_by_keyword(
        file_name, {CITY_LEVEL: ["resumo"], STATION_LEVEL: ["revenda"]}, UNKNOWN_KIND
    )


def extract_period(text: Column) -> Column:
    """Extract the first 'YYYY-MM-DD_YYYY-MM-DD' from a file name or URL, without validating the dates."""
    return regexp_substr(text, lit(f"{_DATE_PATTERN}_{_DATE_PATTERN}"))


def extract_period_year(period: Column) -> Column:
    return substring(period, 1, 4).cast("int")


def with_kind_and_period(files: DataFrame) -> DataFrame:
    """Add tipo_dados, data_inicio and data_fim from file_name; the dates are both valid or both null."""
    file_name = col("file_name")
    start_date, end_date = (
        substring("_period", position, 10).try_cast("date") for position in (1, 12)
    )
    is_valid_period = (year(start_date) > 0) & (year(end_date) > 0)
    return (
        compute_once(
            files,
            {"tipo_dados": file_kind(file_name), "_period": extract_period(file_name)},
        )
        .withColumns(
            {
                "data_inicio": when(is_valid_period, start_date),
                "data_fim": when(is_valid_period, end_date),
            }
        )
        .drop("_period")
    )
