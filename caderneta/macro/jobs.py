"""Macroeconomic jobs. Each reads its input tables from `data_dir` and writes any output under `out_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caderneta.macro import development, forecasts, regimes, revenue, series
from caderneta.operators.execution import materialize
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table

SERIES_TABLE = "series"
REVENUE_TABLE = "revenue"
DEVELOPMENT_TABLE = "hdi"
CURRENT_VALUES_TABLE = "series_current"


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_payloads")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_pages")


def macro_series_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested monthly indicator payloads into a time series table and write a CSV snapshot."""
    entries = materialize(series.parse_series_entries(_read_payloads(spark, data_dir)))
    observations = series.valid_observations(entries)
    tables = {
        SERIES_TABLE: observations.orderBy("data", "payload_id"),
        "series_quarantine": entries.filter("reason IS NOT NULL").drop("valor"),
        "series_report": series.series_summary(observations),
    }
    Store(spark, out_dir).write_all(tables, as_csv=[SERIES_TABLE])
    return observations


def macro_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, date range and location count per monthly indicator and overall."""
    return series.series_summary(
        series.valid_observations(
            series.parse_series_entries(_read_payloads(spark, data_dir))
        )
    )


def state_revenue_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union and deduplicate state tax revenue from both feeds and write a CSV snapshot."""
    parsed_df = materialize(revenue.parse_revenue(_read_payloads(spark, data_dir)))
    revenue_df = revenue.state_revenue(parsed_df)
    tables = {
        REVENUE_TABLE: revenue_df,
        "revenue_quarantine": revenue.malformed_revenue(parsed_df),
        "revenue_report": revenue.count_rows_per_source(revenue_df),
    }
    Store(spark, out_dir).write_all(tables, as_csv=[REVENUE_TABLE])
    return revenue_df


def state_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct row count and year range for each revenue source."""
    return revenue.count_rows_per_source(
        revenue.state_revenue(revenue.parse_revenue(_read_payloads(spark, data_dir)))
    )


def hdi_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the HDI ranking on each stored page and extract its rows as text."""
    return development.extract_ranking_rows(_read_pages(spark, data_dir)).drop(
        "page_url", "fetched_at"
    )


def hdi_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the validated municipal HDI table and write a CSV snapshot."""
    validated_df = materialize(
        development.validate_rows(
            development.extract_ranking_rows(_read_pages(spark, data_dir))
        )
    )
    hdi_df = development.build_hdi_table(validated_df)
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "snapshot_id", "row_no", *development.CELLS, "reason"
    )
    tables = {
        DEVELOPMENT_TABLE: hdi_df.orderBy("ranking_nacional", "municipio", "uf"),
        "hdi_quarantine": rejected_df,
    }
    Store(spark, out_dir).write_all(tables, as_csv=[DEVELOPMENT_TABLE])
    return hdi_df


def hdi_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HDI statistics per state and nationwide."""
    return development.state_statistics(
        development.development_from_pages(_read_pages(spark, data_dir))
    )


def hdi_top_municipalities(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the top `count` municipalities by HDI rank."""
    return development.top_ranked_municipalities(
        development.development_from_pages(_read_pages(spark, data_dir)), count
    )


def upsert_payloads(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert a batch of payloads into the current values table and return the updated table."""
    existing_df = (
        store.read(CURRENT_VALUES_TABLE) if store.exists(CURRENT_VALUES_TABLE) else None
    )
    observations = series.valid_observations(series.parse_series_entries(payloads))
    return store.write(
        CURRENT_VALUES_TABLE, series.upsert_observations(observations, existing_df)
    )


def macro_revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert payload batches in `payload_id` order, keeping the latest value per indicator, location and month."""
    store = Store(spark, out_dir)
    remaining_df = _read_payloads(spark, data_dir)
    for boundary in remaining_df.approxQuantile(
        "payload_id", [k / batches for k in range(1, batches)], 0.01
    ):
        in_batch = col("payload_id") <= int(boundary)
        upsert_payloads(store, remaining_df.filter(in_batch))
        remaining_df = remaining_df.filter(~in_batch)
    return upsert_payloads(store, remaining_df)


def inflation_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the national inflation series into periods of high and low inflation."""
    return regimes.regime_periods(
        regimes.monthly_regimes(series.current_values(_read_payloads(spark, data_dir)))
    )


def macro_ar2_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = forecasts.HORIZON_MONTHS
) -> DataFrame:
    """Forecast every regional indicator with a second-order autoregression."""
    return forecasts.ar2_forecast(
        series.current_values(_read_payloads(spark, data_dir)), horizon=horizon
    )


def macro_var_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = forecasts.HORIZON_MONTHS
) -> DataFrame:
    """Forecast inflation and unemployment jointly per location with a first-order vector autoregression."""
    return forecasts.var_forecast(
        series.current_values(_read_payloads(spark, data_dir)), horizon
    )
