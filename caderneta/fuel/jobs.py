"""Fuel jobs. Each reads its input tables from `data_dir` and writes any output tables under `out_dir`.

Jobs given a `reuse_dir` read the table cached there by `fuel_summary_consolidate`, unless it is stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from caderneta.fuel import downloads, indices, layouts, links, sheets
from caderneta.fuel.indices import FUEL_FOLDER
from caderneta.fuel.names import CITY_LEVEL, STATION_LEVEL, UNKNOWN_KIND, file_kind
from caderneta.operators.execution import materialize
from caderneta.operators.sheets import Sheets
from caderneta.sources.inventory import input_fingerprint
from caderneta.sources.reuse import CachedTable
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table

_LANDINGS_TABLE = "fuel_landings"
_CITIES_TABLE = CachedTable(f"fuel_{CITY_LEVEL}", ("fuel_sheet_rows",))


def _load_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return sheets.locate_headers(read_table(spark, data_dir, "fuel_sheet_rows"))


def _load_sheets_by_kind(spark: SparkSession, data_dir: str, kind: str) -> Sheets:
    sheet_rows = read_table(spark, data_dir, "fuel_sheet_rows")
    return sheets.locate_headers(sheet_rows.filter(file_kind(col("file_name")) == kind))


def _load_city_prices(
    spark: SparkSession, data_dir: str, reuse_dir: str | None
) -> DataFrame:
    return _CITIES_TABLE.stored_or(
        spark,
        data_dir,
        reuse_dir,
        lambda: sheets.consolidate_cities(
            _load_sheets_by_kind(spark, data_dir, CITY_LEVEL)
        ),
    )


def fuel_link_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract links to weekly fuel workbooks from the stored listing pages."""
    workbook_links = materialize(
        links.harvest_links(read_table(spark, data_dir, "source_pages"))
    )
    Store(spark, out_dir).write_all(
        {
            "fuel_links": workbook_links.orderBy(
                desc("periodo"), "snapshot_id", "link_no"
            ),
            "fuel_links_report": links.count_links_per_kind(workbook_links),
        }
    )
    return workbook_links


def _validate_and_land(store: Store, data_dir: str) -> DataFrame:
    fingerprint = input_fingerprint(store.spark, data_dir, "fuel_downloads")
    attempts = read_table(store.spark, data_dir, "fuel_downloads")
    parsed = materialize(downloads.open_downloads(attempts, with_rows=False))
    status = store.write(
        "fuel_download_status", downloads.build_download_status(parsed)
    )
    downloads.land_workbooks(attempts, status, store.root)
    landing_snapshots = store.snapshots(_LANDINGS_TABLE)
    landing_snapshots.commit(landing_snapshots.begin(), origin=fingerprint)
    return status


def fuel_download_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate downloaded workbooks and land the current copy of each in one folder per kind."""
    store = Store(spark, out_dir)
    status = _validate_and_land(store, data_dir)
    store.write_all(
        {
            "fuel_download_quarantine": downloads.get_failed_downloads(status),
            "fuel_download_report": downloads.summarize_downloads(status),
        }
    )
    return status.drop("problem")


def fuel_download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize workbook download successes, failures, success rate and bytes, per kind and in total."""
    parsed = downloads.open_downloads(
        read_table(spark, data_dir, "fuel_downloads"), with_rows=False
    )
    return downloads.summarize_downloads(downloads.classify_downloads(parsed))


def landed_file_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count landed files and bytes per kind and year. Workbooks are parsed only if the landing is missing or stale."""
    store = Store(spark, out_dir)
    latest_snapshot = store.snapshots(_LANDINGS_TABLE).newest()
    if not latest_snapshot or latest_snapshot["origin"] != input_fingerprint(
        spark, data_dir, "fuel_downloads"
    ):
        _validate_and_land(store, data_dir)
    return downloads.build_landing_inventory(store.root)


def workbook_cell_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Extract a table of cells from the first sheet of each download, or of each file in `workbook_folder`."""
    parsed = materialize(
        downloads.open_downloads(
            downloads.read_downloads(spark, data_dir, workbook_folder)
        )
    )
    written_tables = Store(spark, out_dir).write_all(
        {
            "workbook_cells": downloads.workbook_cells(parsed),
            "workbook_quarantine": downloads.get_failed_downloads(
                downloads.classify_downloads(parsed)
            ),
        }
    )
    return written_tables["workbook_cells"]


def fuel_sheet_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each fuel sheet's kind, survey week and header row, and whether it can be consolidated."""
    store = Store(spark, out_dir)
    audit = store.write(
        "fuel_sheet_audit", sheets.audit_sheets(_load_sheets(spark, data_dir))
    )
    store.write("fuel_sheet_audit_report", sheets.summarize_audit(audit))
    return audit


def _write_consolidated(
    store: Store,
    source_sheets: Sheets,
    kind: str,
    table: DataFrame,
    tag: str | None = None,
) -> DataFrame:
    rejected_files = sheets.find_rejected_files(source_sheets).filter(
        col("tipo_dados").isin(kind, UNKNOWN_KIND)
    )
    written_tables = store.write_all(
        {f"fuel_{kind}": table, f"fuel_{kind}_quarantine": rejected_files}, tag=tag
    )
    return written_tables[f"fuel_{kind}"].drop(sheets.OTHER_COLUMNS)


def fuel_summary_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate all weekly city-level sheets into one table with period and source."""
    tag = _CITIES_TABLE.tag(spark, data_dir, out_dir)
    source_sheets = _load_sheets(spark, data_dir)
    return _write_consolidated(
        Store(spark, out_dir),
        source_sheets,
        CITY_LEVEL,
        sheets.consolidate_cities(source_sheets),
        tag,
    )


def fuel_reseller_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate all weekly station-level sheets into one table with period, source and numeric price."""
    source_sheets = _load_sheets(spark, data_dir)
    return _write_consolidated(
        Store(spark, out_dir),
        source_sheets,
        STATION_LEVEL,
        sheets.consolidate_stations(source_sheets),
    )


def fuel_product_catalog(
    spark: SparkSession, data_dir: str, *, reuse_dir: str | None = None
) -> DataFrame:
    """List the product names in the city-level sheets, to find spellings not mapped to their standard category."""
    return indices.product_catalog(_load_city_prices(spark, data_dir, reuse_dir))


def fuel_split_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Write the city-level rows partitioned by fuel category and return a summary of each category."""
    categorised = indices.categorise(_load_city_prices(spark, data_dir, reuse_dir))
    prices_by_fuel = indices.with_fuel_folder(categorised, "combustivel_categoria")
    return indices.category_summary(
        Store(spark, out_dir).write("fuel_by_category", prices_by_fuel, FUEL_FOLDER)
    )


def fuel_index_month_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Compute the monthly price index per fuel and state, and write it partitioned by fuel."""
    index = indices.index_by_month_and_state(
        _load_city_prices(spark, data_dir, reuse_dir)
    )
    index_by_fuel = indices.with_fuel_folder(index, "combustivel")
    return (
        Store(spark, out_dir)
        .write("fuel_index", index_by_fuel, FUEL_FOLDER)
        .drop(FUEL_FOLDER)
    )


def fuel_regional_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly statistics for each price column by each geographic column of the city-level sheets."""
    index = indices.regional_index(_load_sheets_by_kind(spark, data_dir, CITY_LEVEL))
    return Store(spark, out_dir).write("fuel_regional_index", index)


def fuel_family_regional_index(
    spark: SparkSession, data_dir: str, *, reuse_dir: str | None = None
) -> DataFrame:
    """Compute monthly price statistics per fuel family, by state and by region."""
    return indices.family_regional_index(_load_city_prices(spark, data_dir, reuse_dir))


def station_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pump price quantiles and station counts per product, state and year."""
    return indices.station_price_spread(
        sheets.consolidate_stations(
            _load_sheets_by_kind(spark, data_dir, STATION_LEVEL)
        )
    )


def fuel_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the column names in the fuel sheets, with their roles and fill rates."""
    return layouts.build_column_catalog(_load_sheets(spark, data_dir))


def fuel_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column layouts of the fuel sheets and how each differs from the most common one."""
    return layouts.detect_schema_drift(_load_sheets(spark, data_dir))


def fuel_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range and geographic coverage of the city-level and station-level data."""
    return layouts.summarize_coverage(_load_sheets(spark, data_dir))
