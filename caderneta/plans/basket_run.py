"""End-to-end food basket pipeline: consolidate the sheets and publish the report tables atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caderneta.basket import reports, sheets
from caderneta.operators.execution import map_concurrently, ensure_parallelism
from caderneta.sources.spreadsheets import read_sheet_rows
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table

REPORT_SET = "basket_report"

REPORTS = {
    "summary": reports.overall_summary,
    "city_ranking": reports.city_ranking,
    "city_year_matrix": reports.city_year_matrix,
    "year_statistics": reports.year_statistics,
    "cities": reports.city_list,
}


def basket_report_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Publish the consolidated basket with all its reports, and return the overall summary.

    Reports are computed from the stored consolidated table and committed as one snapshot, so readers never
    see a mix of tables from different runs, and an interrupted run leaves the previous snapshot in place.
    If `workbook_folder` is set, the sheets are read from the .xlsx files in it.
    """
    if workbook_folder:
        sheet_rows = read_sheet_rows(spark, workbook_folder)
    else:
        sheet_rows = read_table(spark, data_dir, "basket_sheet_rows")
    snapshots = Store(spark, out_dir).snapshots(REPORT_SET)
    snapshot_folder = snapshots.begin()
    run_store = Store(spark, snapshot_folder.uri)
    basket_sheets = sheets.locate_headers(ensure_parallelism(sheet_rows))
    basket = run_store.write(
        "basket", sheets.consolidate(sheets.extract_yearly_cells(basket_sheets))
    )
    map_concurrently(lambda name: run_store.write(name, REPORTS[name](basket)), REPORTS)
    snapshots.commit(snapshot_folder, tables=["basket", *REPORTS])
    return run_store.read("summary")


def published_reports(spark: SparkSession, out_dir: str) -> Store:
    """Return the table store for the latest committed report snapshot."""
    snapshots = Store(spark, out_dir).snapshots(REPORT_SET)
    latest = snapshots.newest()
    if latest is None:
        raise FileNotFoundError(f"no basket report has been published under {out_dir}")
    return Store(spark, (snapshots.folder / latest["snapshot"]).uri)
