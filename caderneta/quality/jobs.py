"""Data quality jobs. Each reads its tables from `data_dir`; any persisted results are written under `out_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.operators.execution import run_concurrently, ensure_parallelism
from caderneta.quality import dictionary, profile, scraping
from caderneta.sources.spreadsheets import read_spreadsheet_table
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table, read_raw_table

BORROWER_ORDER = ("borrower_id", "updated_at")
DICTIONARY_TABLES = (
    "borrowers",
    "loans",
    "instalments",
    "model_scores",
    "price_quotes",
    "municipalities",
)


def borrower_profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "borrowers",
    order: Sequence[str] = BORROWER_ORDER,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Profile a table (borrowers by default): column types, missing values, distinct counts and statistics.

    Also writes reports on column types, missing values, duplicate rows and the first and last rows.
    If `workbook_folder` is set, the table is read from the .xlsx files in that folder.
    """
    if workbook_folder:
        df = read_spreadsheet_table(spark, workbook_folder)
    else:
        df = read_raw_table(spark, data_dir, table)
    order = [name for name in order if name in df.columns] or df.columns[:1]
    store = Store(spark, out_dir)

    def write_column_reports() -> DataFrame:
        column_stats = store.write(f"{table}_profile", profile.column_profile(df))
        store.write_all(
            {
                f"{table}_types": profile.type_summary(column_stats),
                f"{table}_missing": profile.missing_values(column_stats),
            }
        )
        return column_stats

    def write_row_reports() -> None:
        duplicate_stats = profile.duplicate_summary(
            df, {"whole_row": profile.find_duplicates(df, df.columns)}
        )
        head_and_tail = profile.first_and_last_rows(df, order)
        store.write_all(
            {
                f"{table}_repeats": duplicate_stats,
                f"{table}_first_and_last": head_and_tail,
            }
        )

    return run_concurrently(write_column_reports, write_row_reports)[0]


def borrower_missing_values(
    spark: SparkSession, data_dir: str, *, table: str = "borrowers"
) -> DataFrame:
    """Return borrower columns with nulls, by descending null count, with the table's total and null cell counts."""
    return profile.missing_values(
        profile.completeness(read_raw_table(spark, data_dir, table))
    )


def borrower_column_types(
    spark: SparkSession, data_dir: str, *, table: str = "borrowers"
) -> DataFrame:
    """Count the numeric, text and date borrower columns and report the completeness of each type."""
    return profile.type_summary(
        profile.completeness(read_raw_table(spark, data_dir, table))
    )


def borrower_duplicate_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicate rows and keys in the borrowers table and write the duplicate rows for review."""
    borrowers = read_raw_table(spark, data_dir, "borrowers")
    duplicate_rows = Store(spark, out_dir).write(
        "borrowers_repeated_rows", profile.find_duplicates(borrowers, borrowers.columns)
    )
    duplicates_by_scope = {
        "whole_row": duplicate_rows,
        "borrower_id": profile.find_duplicates(borrowers, ["borrower_id"]),
    }
    return profile.duplicate_summary(borrowers, duplicates_by_scope)


def borrower_top_values(
    spark: SparkSession, data_dir: str, *, table: str = "borrowers", count: int = 3
) -> DataFrame:
    """Return the most frequent values of each non-numeric borrower column, with their percentage of rows."""
    return profile.top_values(read_raw_table(spark, data_dir, table), count)


def ledger_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate payment ledger profile, for volumes where exact counts and medians are too expensive."""
    ledger = ensure_parallelism(read_raw_table(spark, data_dir, "instalments"))
    return profile.approximate_profile(
        ledger, ["instalment_no", "due_cents", "paid_cents"]
    )


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = DICTIONARY_TABLES,
) -> DataFrame:
    """Write a new version of the data dictionary, with statistics and curated descriptions for all input columns."""
    inputs = {name: read_raw_table(spark, data_dir, name) for name in tables}
    entries = dictionary.data_dictionary(inputs, dictionary.curated_entries(spark))
    return Store(spark, out_dir).write("data_dictionary", entries)


def page_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect layout changes between consecutive fetches of each source page."""
    return scraping.detect_layout_changes(read_table(spark, data_dir, "source_pages"))


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2025, 7, 31)
) -> DataFrame:
    """Check every price source against its collection schedule and the required months of history."""
    return scraping.check_freshness(read_table(spark, data_dir, "price_quotes"), as_of)
