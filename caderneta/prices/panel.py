"""Join the regional sources into a monthly panel by state.

Each source has a different location key: upper-case state name for fuel, city for the basket, state name for
the indicators and state code for human development.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    month,
    sequence,
    upper,
    when,
    year,
)

from caderneta.basket import sheets as basket_sheets
from caderneta.fuel import sheets as fuel_sheets
from caderneta.fuel.indices import index_by_month_and_state
from caderneta.macro.development import development_from_pages
from caderneta.macro.series import INFLATION, UNEMPLOYMENT, current_values
from caderneta.operators.execution import (
    map_concurrently,
    ensure_parallelism,
    materialize,
)

FUELS = ("gasolina", "etanol", "diesel_s10")
INDICATORS = {INFLATION: "inflacao", UNEMPLOYMENT: "desemprego"}

_MONTH = ["ano", "mes"]


@dataclass(frozen=True)
class RegionalSources:
    """Processed source tables for the regional panel."""

    municipalities: DataFrame
    fuel_index: DataFrame
    basket_months: DataFrame
    indicators: DataFrame
    development: DataFrame

    @classmethod
    def from_raw(cls, read: Callable[[str], DataFrame]) -> RegionalSources:
        """Build the sources concurrently, using `read` to load each raw table by name."""

        def build_fuel_index(df: DataFrame) -> DataFrame:
            return index_by_month_and_state(
                fuel_sheets.consolidate_cities(fuel_sheets.locate_headers(df))
            )

        builders = {
            "fuel_sheet_rows": build_fuel_index,
            "basket_sheet_rows": lambda df: basket_sheets.aggregate_monthly_costs(
                basket_sheets.locate_headers(ensure_parallelism(df))
            ),
            "macro_payloads": current_values,
            "source_pages": development_from_pages,
        }
        return cls(
            read("municipalities"),
            *map_concurrently(
                lambda name: materialize(builders[name](read(name))), builders
            ),
        )

    def states(self) -> DataFrame:
        return self.municipalities.select(
            "uf", "state_name", upper("state_name").alias("estado")
        ).distinct()

    def unambiguous_cities(self) -> DataFrame:
        """Return cidade and uf for municipalities whose name is unique nationwide."""
        by_name = self.municipalities.groupBy(col("city_name").alias("cidade"))
        return (
            by_name.agg(F.min("uf").alias("uf"), count("*").alias("bearers"))
            .filter("bearers = 1")
            .drop("bearers")
        )


def regional_panel(
    sources: RegionalSources, first_month: date, last_month: date
) -> DataFrame:
    """Return one row per state and month. Missing values stay null and are not forward-filled."""
    fuel = sources.fuel_index.groupBy("estado", *_MONTH).agg(
        *[
            F.max(when(col("combustivel") == name, col("preco_medio"))).alias(name)
            for name in FUELS
        ]
    )
    basket = (
        sources.basket_months.join(sources.unambiguous_cities(), "cidade")
        .groupBy("uf", *_MONTH)
        .agg(avg("valor").alias("cesta_basica"))
    )
    indicators = sources.indicators.groupBy(
        col("localidade").alias("state_name"),
        year("data").alias("ano"),
        month("data").alias("mes"),
    ).agg(
        *[
            F.max(when(col("variavel") == key, col("valor"))).alias(name)
            for key, name in INDICATORS.items()
        ]
    )
    development = sources.development.groupBy("uf").agg(avg("idhm_2010").alias("idhm"))
    months = sequence(lit(first_month), lit(last_month), expr("INTERVAL 1 MONTH"))
    return (
        sources.states()
        .withColumn("month_start", explode(months))
        .withColumns({"ano": year("month_start"), "mes": month("month_start")})
        .join(fuel, ["estado", *_MONTH], "left")
        .join(basket, ["uf", *_MONTH], "left")
        .join(indicators, ["state_name", *_MONTH], "left")
        .join(development, "uf", "left")
        .select(
            "uf",
            "state_name",
            *_MONTH,
            *FUELS,
            "cesta_basica",
            *INDICATORS.values(),
            "idhm",
        )
    )


def unmatched_places(sources: RegionalSources) -> DataFrame:
    """Return each source's place names that match no state, with the number of rows dropped for each."""
    join_key_pairs = {
        "fuel": (
            sources.fuel_index.select("estado"),
            sources.states().select("estado"),
        ),
        "basket": (
            sources.basket_months.select("cidade"),
            sources.unambiguous_cities().select("cidade"),
        ),
        "indicators": (
            sources.indicators.select("localidade"),
            sources.states().select("state_name"),
        ),
        "development": (
            sources.development.select("uf"),
            sources.states().select("uf"),
        ),
    }

    def union_join_keys(side: int) -> DataFrame:
        key_dfs = [
            pair[side].toDF("place").withColumn("source", lit(name))
            for name, pair in join_key_pairs.items()
        ]
        return reduce(DataFrame.unionByName, key_dfs)

    place_counts = (
        union_join_keys(0).groupBy("source", "place").agg(count("*").alias("row_count"))
    )
    return place_counts.join(union_join_keys(1), ["source", "place"], "anti")
