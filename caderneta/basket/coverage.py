"""Coverage checks for basket files: missing years, the collection backlog and sample-based validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, lit, size, xxhash64

from caderneta.basket.sheets import (
    locate_headers,
    with_survey_and_year,
    extract_yearly_cells,
)
from caderneta.operators.execution import ensure_parallelism, materialize
from caderneta.operators.ordering import top_k


def _list_survey_files(rows: DataFrame) -> DataFrame:
    return with_survey_and_year(rows.select("file_name").distinct())


def missing_years(rows: DataFrame) -> DataFrame:
    """Return the years with no file between each survey's first and last year."""
    return (
        _list_survey_files(rows)
        .groupBy("survey")
        .agg(
            collect_set("ano").alias("held"),
            F.min("ano").alias("primeiro_ano"),
            F.max("ano").alias("ultimo_ano"),
        )
        .selectExpr(
            "survey",
            "explode(array_except(sequence(primeiro_ano, ultimo_ano), held)) AS ano",
            "primeiro_ano",
            "ultimo_ano",
        )
    )


def get_expected_periods(
    first_year: int, last_year: int, as_of: date, monthly: bool = False
) -> list[tuple[str, str]]:
    """Return the start and end month ('MMYYYY') of every period that should have been collected by `as_of`.

    The current year ends at the month before `as_of`, except in December, when the full year is included.
    """
    periods = []
    for year in range(first_year, min(last_year, as_of.year) + 1):
        month_count = 12 if year < as_of.year or as_of.month == 12 else as_of.month - 1
        labels = [f"{month:02d}{year:04d}" for month in range(1, month_count + 1)]
        if monthly:
            periods.extend((label, label) for label in labels)
        elif labels:
            periods.append((labels[0], labels[-1]))
    return periods


def build_collection_backlog(
    rows: DataFrame, periods: list[tuple[str, str]]
) -> DataFrame:
    """Return one row per survey and expected period, with its matching file or the status 'pendente'."""
    expected_periods = lit([[start, end] for start, end in periods]).cast(
        "array<array<string>>"
    )
    matches_period = "file_name LIKE concat('%', data_inicial, '%', data_final, '%')"
    return (
        _list_survey_files(rows)
        .select("survey", "file_name", explode(expected_periods).alias("period"))
        .selectExpr(
            "survey",
            "file_name",
            "period[0] AS data_inicial",
            "period[1] AS data_final",
        )
        .groupBy("survey", "data_inicial", "data_final")
        .agg(expr(f"min(if({matches_period}, file_name, NULL)) AS arquivo"))
        .selectExpr(
            "survey",
            "int(right(data_inicial, 4)) AS ano",
            "data_inicial",
            "data_final",
            "if(arquivo IS NULL, 'pendente', 'existente') AS status",
            "arquivo",
        )
    )


def spot_check_files(
    rows: DataFrame, files_per_survey: int = 3, seed: int = 42
) -> DataFrame:
    """Sample each survey's files and report their dimensions and whether they yield a valid cost.

    Sampling orders files by a hash of the seed and file name, so it is deterministic and independent of
    file length. Only the sampled files are parsed.
    """
    file_dimensions = rows.groupBy("file_name").agg(
        count("*").alias("sheet_rows"), F.max(size("cells")).alias("sheet_columns")
    )
    sample_order = [xxhash64(lit(seed), "file_name"), "file_name"]
    sampled_files = materialize(
        top_k(
            with_survey_and_year(file_dimensions),
            ["survey"],
            sample_order,
            files_per_survey,
        )
    )
    file_validity = (
        extract_yearly_cells(
            locate_headers(
                ensure_parallelism(rows).join(sampled_files, "file_name", "semi")
            )
        )
        .groupBy("file_name")
        .agg(expr("bool_or(reason IS NULL) AS is_usable"))
    )
    return sampled_files.join(file_validity, "file_name", "left").selectExpr(
        "file_name",
        "survey",
        "sheet_rows",
        "sheet_columns",
        "is_usable IS TRUE AS is_usable",
    )
