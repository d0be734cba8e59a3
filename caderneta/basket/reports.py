"""Report tables built from the consolidated basket costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    stddev_samp,
    when,
)

from caderneta.functions.numbers import percent
from caderneta.operators.ordering import number_rows
from caderneta.operators.statistics import describe

COST_COLUMN = "valor_cesta_basica"
MATRIX_YEARS = range(2018, 2026)


def _mean_cents() -> Column:
    """Return the mean cost in cents. Integer sums are exact, so rounding and ties do not depend on row order."""
    return expr(
        f"try_divide(sum(bigint(round({COST_COLUMN} * 100))), count({COST_COLUMN}))"
    )


def _cents_to_rounded_reais(cents: Column | str) -> Column:
    return F.round(cents) / 100


def year_statistics(basket: DataFrame) -> DataFrame:
    """Compute yearly cost statistics and the change in the mean from the previous calendar year."""
    yearly_stats = basket.groupBy("ano").agg(
        _mean_cents().alias("cents"),
        F.min(COST_COLUMN).alias("minimo"),
        F.max(COST_COLUMN).alias("maximo"),
        F.round(stddev_samp(COST_COLUMN), 2).alias("desvio_padrao"),
        count("*").alias("registros"),
        count_distinct("cidade").alias("cidades"),
    )
    # An unpartitioned window is safe here: there is at most one row per four-digit year.
    previous_mean = F.max("cents").over(Window.orderBy("ano").rangeBetween(-1, -1))
    return yearly_stats.select(
        "ano",
        _cents_to_rounded_reais("cents").alias("media"),
        "minimo",
        "maximo",
        "desvio_padrao",
        "registros",
        "cidades",
        percent(col("cents") - previous_mean, previous_mean).alias("variacao_pct"),
    )


def city_ranking(basket: DataFrame, extremes: int = 5) -> DataFrame:
    """Rank cities by descending mean cost across all years and flag the top and bottom `extremes` cities."""
    city_stats = basket.groupBy("cidade").agg(
        _mean_cents().alias("cents"),
        F.min(COST_COLUMN).alias("valor_min"),
        F.max(COST_COLUMN).alias("valor_max"),
        count("*").alias("registros"),
        count_distinct("ano").alias("anos_dados"),
    )
    return number_rows(city_stats, [desc("cents"), asc("cidade")]).select(
        "cidade",
        col("row_no").cast("int").alias("posicao"),
        _cents_to_rounded_reais("cents").alias("media_historica"),
        "valor_min",
        "valor_max",
        "registros",
        "anos_dados",
        (col("row_no") <= extremes).alias("entre_mais_caras"),
        (col("row_no") > col("row_total") - extremes).alias("entre_mais_baratas"),
    )


def city_year_matrix(
    basket: DataFrame, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Pivot costs by city and year. Years with multiple records are averaged and counted in anos_repetidos."""
    city_year_costs = basket.groupBy("cidade", "ano").agg(
        (_mean_cents() / 100).alias("cost"), count("*").alias("copies")
    )
    return city_year_costs.groupBy("cidade").agg(
        *[
            F.max(when(col("ano") == year, col("cost"))).alias(f"ano_{year}")
            for year in years
        ],
        count_if(col("ano").isin(*years) & (col("copies") > 1))
        .cast("int")
        .alias("anos_repetidos"),
    )


def overall_summary(basket: DataFrame) -> DataFrame:
    """Return exactly one row of summary statistics for the whole table, even if it is empty."""
    median = describe(basket, [], COST_COLUMN).select("median").scalar()
    return basket.agg(
        count("*").alias("total_registros"),
        F.min("ano").alias("periodo_inicial"),
        F.max("ano").alias("periodo_final"),
        count_distinct("ano").alias("total_anos"),
        count_distinct("cidade").alias("total_cidades"),
        _cents_to_rounded_reais(_mean_cents()).alias("valor_medio_geral"),
        F.min(COST_COLUMN).alias("valor_minimo"),
        F.max(COST_COLUMN).alias("valor_maximo"),
        median.alias("mediana"),
        stddev_samp(COST_COLUMN).alias("desvio_padrao"),
    )


def city_list(basket: DataFrame) -> DataFrame:
    """Return the distinct cities sorted by name."""
    return basket.select("cidade").distinct().orderBy("cidade")
