"""Streaming ingestion of fuel workbooks. Each is decoded once, and a revised file replaces its previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, regexp_substr

from caderneta.fuel import downloads, sheets
from caderneta.fuel.names import extract_period
from caderneta.operators.execution import (
    rebalance_for_write,
    run_concurrently,
    materialize,
)
from caderneta.operators.sheets import Sheets
from caderneta.sources.store import Store
from caderneta.streaming.ledgers import collect_partition_values

FILES_TABLE = "workbook_files"
ROWS = "workbook_data_rows"
QUARANTINE = "workbook_stream_quarantine"

# The data rows and file manifest are partitioned by the month in the file name, which all versions of a file share.
# Replacing a file therefore rewrites a single partition, regardless of table size.
SURVEY_MONTH_COLUMN = "survey_month"


def _with_survey_month(df: DataFrame) -> DataFrame:
    month = regexp_substr(
        extract_period(col("file_name")), lit(r"\A[0-9]{4}-(0[1-9]|1[0-2])")
    )
    return df.withColumn(SURVEY_MONTH_COLUMN, coalesce(month, lit("none")))


def _select_newer_downloads(store: Store, classified_df: DataFrame) -> DataFrame:
    """Return the latest valid download of each new or updated file, with the `replaced_month` of any stored version."""
    latest_df = downloads.get_latest_downloads(classified_df.filter("outcome = 'ok'"))
    if not store.exists(FILES_TABLE):
        return latest_df.selectExpr("*", "string(NULL) AS replaced_month")
    existing_df = store.read(
        FILES_TABLE,
        collect_partition_values(
            _with_survey_month(classified_df), SURVEY_MONTH_COLUMN
        ),
    ).selectExpr(
        "file_name",
        "struct(fetched_at, download_id) AS held",
        f"{SURVEY_MONTH_COLUMN} AS replaced_month",
    )
    newer_df = latest_df.join(existing_df, "file_name", "left").filter(
        "held IS NULL OR struct(fetched_at, download_id) > held"
    )
    return newer_df.drop("held")


def _upsert_file_rows(
    store: Store, table: str, df: DataFrame, new_files_df: DataFrame, tag: str
) -> None:
    """Upsert the rows for the files in `new_files_df`, rewriting the partitions that contain superseded versions."""
    output_df = _with_survey_month(df)
    if affected_months := collect_partition_values(new_files_df, "replaced_month"):
        output_df = output_df.unionByName(
            store.read(table, affected_months).join(new_files_df, "file_name", "anti")
        )
    store.amend(
        table,
        rebalance_for_write(output_df, SURVEY_MONTH_COLUMN),
        SURVEY_MONTH_COLUMN,
        replacing=affected_months,
        tag=tag,
    )


def _extract_data_rows(new_sheets: Sheets) -> DataFrame:
    accepted_sheets = sheets.filter_accepted(new_sheets).with_file_columns(
        {"named_at": sheets.find_column_indices(isnotnull)}
    )
    cells = sheets.cells_by_name("named_at").alias("cells")
    return sheets.data_rows(accepted_sheets).select(
        "file_name", "row_idx", "tipo_dados", "data_inicio", "data_fim", cells
    )


def ingest_workbooks(store: Store, batch: DataFrame, tag: str) -> None:
    """Decode a batch of downloads and update the data rows, quarantine table and file manifest.

    The manifest determines which file versions are new and is committed last, so a retried batch selects
    the same files.
    """
    if store.is_done(FILES_TABLE, tag):
        return
    decoded_df = materialize(downloads.open_downloads(batch))
    classified_df = downloads.classify_downloads(decoded_df)
    new_files_df = materialize(_select_newer_downloads(store, classified_df))
    new_sheets = sheets.locate_headers(
        downloads.extract_sheet_rows(decoded_df, new_files_df)
    )

    def audit_and_quarantine() -> DataFrame:
        audited_df = materialize(
            new_files_df.join(sheets.audit_sheets(new_sheets), "file_name")
        )
        rejected_df = audited_df.filter("outcome != 'accepted'").selectExpr(
            "download_id", "file_name", "outcome AS reason"
        )
        quarantine_df = downloads.get_failed_downloads(classified_df).unionByName(
            rejected_df, allowMissingColumns=True
        )
        store.amend(QUARANTINE, quarantine_df, tag=tag)
        return audited_df

    audited_files_df, _ = run_concurrently(
        audit_and_quarantine,
        lambda: _upsert_file_rows(
            store, ROWS, _extract_data_rows(new_sheets), new_files_df, tag
        ),
    )
    manifest_df = audited_files_df.select(
        "file_name", "download_id", "fetched_at", "tipo_dados", "outcome", "data_rows"
    )
    _upsert_file_rows(store, FILES_TABLE, manifest_df, new_files_df, tag)
