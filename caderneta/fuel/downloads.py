"""Validate workbook downloads, select the latest copy of each file and write it to the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from caderneta.functions.numbers import percent
from caderneta.fuel.names import file_kind, extract_period, extract_period_year
from caderneta.operators.execution import ensure_parallelism
from caderneta.sources.files import read_files, write_files
from caderneta.sources.folders import Location
from caderneta.sources.pages import HTTP_OK
from caderneta.sources.tables import read_table
from caderneta.sources.workbooks import WORKBOOK_PATTERN, parse_workbooks

# Responses of this size or smaller are error pages or stubs, never workbooks.
STUB_THRESHOLD_BYTES = 1000

LANDING_FOLDER = "landing"
UNREADABLE_FOLDER = "unreadable_workbooks"


def read_downloads_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's .xlsx files as successful downloads, keyed by a hash of the path."""
    return read_files(spark, folder, WORKBOOK_PATTERN).select(
        xxhash64("path").alias("download_id"),
        "file_name",
        col("modified_at").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        "file_bytes",
    )


def read_downloads(
    spark: SparkSession, data_dir: str, workbook_folder: str | None = None
) -> DataFrame:
    """Read downloads from `workbook_folder` if given, otherwise from the table of download attempts."""
    if workbook_folder:
        return read_downloads_from_folder(spark, workbook_folder)
    return read_table(spark, data_dir, "fuel_downloads")


def open_downloads(downloads: DataFrame, with_rows: bool = True) -> DataFrame:
    """Validate each download and, if `with_rows`, parse the rows of valid workbooks in the same pass.

    Each download yields a status record with a null row_idx and its outcome, followed by its sheet rows.
    """
    prechecked = downloads.selectExpr(
        "download_id",
        "file_name",
        "fetched_at",
        "bigint(zeroifnull(length(file_bytes))) AS size_bytes",
        f"""CASE WHEN http_status IS DISTINCT FROM {HTTP_OK} THEN 'bad_status'
                 WHEN size_bytes <= {STUB_THRESHOLD_BYTES} THEN 'too_small' END AS outcome""",
        "if(outcome IS NULL, file_bytes, NULL) AS file_bytes",
    )
    return parse_workbooks(ensure_parallelism(prechecked), with_rows).withColumns(
        {
            "outcome": expr(
                "coalesce(outcome, if(problem IS NULL, 'ok', 'unreadable'))"
            ),
            "problem": expr("if(outcome IS NULL, problem, NULL)"),
        }
    )


def classify_downloads(parsed: DataFrame) -> DataFrame:
    """Return one row per download from `open_downloads`, with its outcome, landing folder and any parse error."""
    outcomes = parsed.filter("row_idx IS NULL").drop("sheet_name", "row_idx", "cells")
    return outcomes.withColumn("folder", file_kind(col("file_name")))


def get_latest_downloads(valid_downloads: DataFrame) -> DataFrame:
    """Return fetched_at and download_id of the latest download per file_name, breaking ties by highest id."""
    latest = F.max(struct("fetched_at", "download_id")).alias("newest")
    return (
        valid_downloads.groupBy("file_name").agg(latest).select("file_name", "newest.*")
    )


def build_download_status(parsed: DataFrame) -> DataFrame:
    """Return each download's outcome, landing folder and whether it is the latest valid copy of its file."""
    outcomes = classify_downloads(parsed)
    latest_downloads = get_latest_downloads(
        outcomes.filter("outcome = 'ok'")
    ).selectExpr("download_id", "true AS is_current")
    return outcomes.join(latest_downloads, "download_id", "left").select(
        "download_id",
        "file_name",
        "outcome",
        "size_bytes",
        "folder",
        col("is_current").isNotNull().alias("is_current"),
        "problem",
    )


def get_failed_downloads(status: DataFrame) -> DataFrame:
    """Return failed downloads with the failure reason and, for unreadable workbooks, the parse error."""
    return status.filter("outcome != 'ok'").selectExpr(
        "download_id", "file_name", "outcome AS reason", "problem"
    )


def summarize_downloads(status: DataFrame) -> DataFrame:
    """Summarize successes, failures, success rate and valid bytes per folder, with a 'total' rollup row."""
    is_success = col("outcome") == "ok"
    return (
        status.rollup("folder")
        .agg(
            count_if(is_success).alias("sucessos"),
            count_if(~is_success).alias("falhas"),
            percent(count_if(is_success), count("*")).alias("taxa_sucesso"),
            F.sum(when(is_success, col("size_bytes")).otherwise(0)).alias(
                "total_bytes"
            ),
        )
        .fillna({"folder": "total"})
    )


def land_workbooks(downloads: DataFrame, status: DataFrame, root: Location) -> None:
    """Write the current workbooks to one folder per kind and quarantine the unreadable ones."""
    destinations = status.filter("is_current OR outcome = 'unreadable'").selectExpr(
        "download_id",
        f"concat(if(is_current, '{LANDING_FOLDER}', '{UNREADABLE_FOLDER}'), '/', folder) AS folder",
        "if(is_current, file_name, concat(download_id, '_', file_name)) AS file_name",
    )
    (root / LANDING_FOLDER).make_folder()
    write_files(
        ensure_parallelism(downloads.select("download_id", "file_bytes")).join(
            destinations, "download_id"
        ),
        root,
    )


def build_landing_inventory(root: Location) -> DataFrame:
    """Count files, bytes and survey weeks per kind and year from a listing of the landing folder."""
    landing_dir = root / LANDING_FOLDER
    landing_depth = landing_dir.qualified().split("://", 1)[-1].rstrip("/").count("/")
    path_segments = split(regexp_replace("path", r"\A[^:/]+:(//[^/]*)?/", ""), "/")
    period = extract_period(col("file_name"))
    return (
        read_files(root.spark, landing_dir.uri)
        .groupBy(
            get(path_segments, landing_depth).alias("folder"),
            extract_period_year(period).alias("ano"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            avg("size_bytes").alias("mean_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            count_distinct(period).alias("periods"),
        )
    )


def workbook_cells(parsed: DataFrame) -> DataFrame:
    """Explode the parsed workbooks into one row per non-null cell."""
    cells = posexplode("cells").alias("col_idx", "cell_text")
    return parsed.select(
        "download_id", "file_name", "sheet_name", "row_idx", cells
    ).filter("cell_text IS NOT NULL")


def extract_sheet_rows(parsed: DataFrame, selected_downloads: DataFrame) -> DataFrame:
    """Return the sheet rows of `selected_downloads`. Each starts with an empty row to preserve blank sheets."""
    return parsed.join(selected_downloads, "download_id", "semi").selectExpr(
        "file_name",
        "coalesce(row_idx, -1) AS row_idx",
        "coalesce(cells, array()) AS cells",
    )
