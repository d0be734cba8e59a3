"""End-to-end fuel pipeline: from raw workbook downloads to consolidated tables and indices."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from caderneta import __version__
from caderneta.fuel import downloads, indices, sheets
from caderneta.fuel.indices import FUEL_FOLDER
from caderneta.operators.execution import map_concurrently
from caderneta.sources.folders import Location
from caderneta.sources.inventory import table_sizes
from caderneta.sources.store import Store
from caderneta.sources.tables import resolve_table_location

_BY_FUEL = ("fuel_by_category", "fuel_index")


def fuel_workbooks_to_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Validate, land, decode and consolidate the workbooks, write all indices and return the monthly index.

    Each table is tagged with a fingerprint of the downloads and the package version. Tables with a matching
    fingerprint are skipped, so a restart resumes where the last run stopped, while new downloads trigger a full
    rebuild. If `workbook_folder` is set, the .xlsx files in it are read instead of the downloads.
    """
    store = Store(spark, out_dir)
    attempts = downloads.read_downloads(spark, data_dir, workbook_folder)
    source = (
        Location(spark, workbook_folder)
        if workbook_folder
        else resolve_table_location(spark, data_dir, "fuel_downloads")
    )
    fingerprint = f"{__version__}/{source.size_bytes()}/{_fingerprint(attempts)}"
    if store.is_done("fuel_run_report", fingerprint):
        return store.read("fuel_index").drop(FUEL_FOLDER)
    outputs: dict[str, DataFrame] = {}

    def run_stage(builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        def write_table(name: str) -> DataFrame:
            return store.write_once(
                name,
                fingerprint,
                builders[name],
                FUEL_FOLDER if name in _BY_FUEL else None,
            )

        outputs.update(zip(builders, map_concurrently(write_table, builders)))

    run_stage({"fuel_workbook_rows": lambda: downloads.open_downloads(attempts)})
    run_stage(
        {
            "fuel_download_status": lambda: downloads.build_download_status(
                outputs["fuel_workbook_rows"]
            )
        }
    )
    status = outputs["fuel_download_status"]
    fuel_sheets = sheets.locate_headers(
        downloads.extract_sheet_rows(
            outputs["fuel_workbook_rows"], status.filter("is_current")
        )
    )

    def land_and_summarize() -> DataFrame:
        downloads.land_workbooks(attempts, status, store.root)
        return downloads.summarize_downloads(status)

    run_stage(
        {
            "fuel_download_report": land_and_summarize,
            "fuel_download_quarantine": lambda: downloads.get_failed_downloads(status),
            "fuel_sheet_quarantine": lambda: sheets.find_rejected_files(fuel_sheets),
            "fuel_resumo": lambda: sheets.consolidate_cities(fuel_sheets),
            "fuel_revendas": lambda: sheets.consolidate_stations(fuel_sheets),
        }
    )
    city_prices = outputs["fuel_resumo"]
    run_stage(
        {
            "fuel_by_category": lambda: indices.with_fuel_folder(
                indices.categorise(city_prices), "combustivel_categoria"
            ),
            "fuel_index": lambda: indices.with_fuel_folder(
                indices.index_by_month_and_state(city_prices), "combustivel"
            ),
            "fuel_regional_index": lambda: indices.regional_index(fuel_sheets),
        }
    )
    run_stage({"fuel_run_report": lambda: table_sizes(store, list(outputs))})
    return outputs["fuel_index"].drop(FUEL_FOLDER)


def _fingerprint(attempts: DataFrame) -> str:
    """Fingerprint download attempts from their metadata. Attempts are immutable, so payloads need not be read."""
    digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(download_id, file_name, fetched_at, http_status))))"
    return attempts.selectExpr(digest_expr).first()[0]
