"""Content-based header detection for spreadsheets stored as (file_name, row_idx, cells) rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from caderneta.operators.execution import SizedTable
from caderneta.operators.lookups import join_lookup

# Rows per salt bucket, used to split long files across tasks when the headers are too large to broadcast.
ROWS_PER_BLOCK = 2048


def first_row_where(df: DataFrame, condition: Column, *extra_cols: str) -> DataFrame:
    """Return row_idx, cells and `extra_cols` of the first row matching `condition` in each file."""
    first_row = F.min(struct("row_idx", "cells", *extra_cols)).alias("first")
    return (
        df.filter(condition)
        .groupBy("file_name")
        .agg(first_row)
        .select("file_name", "first.*")
    )


def find_headers(df: DataFrame, is_header: Column) -> DataFrame:
    """Return file_name, header_row and header (the cells) for the first row matching `is_header` in each file."""
    return first_row_where(df, is_header).toDF("file_name", "header_row", "header")


@dataclass(frozen=True)
class Sheets:
    """Spreadsheet rows from multiple files, plus a lookup of file_name and header_row for files with a header."""

    rows: DataFrame
    headers: SizedTable

    def with_file_columns(self, columns: Mapping[str, Column]) -> Sheets:
        """Add columns to the headers, where they are computed once per file rather than once per row."""
        return Sheets(
            self.rows,
            self.headers.apply(lambda headers: headers.withColumns(dict(columns))),
        )

    def files(self) -> DataFrame:
        """Return one row per file with its header columns, which are null if no header was found."""
        return (
            self.rows.select("file_name")
            .distinct()
            .join(self.headers.rows, "file_name", "left")
        )

    def below_header(self) -> DataFrame:
        """Return the rows below each file's header, joined with the header columns."""
        salt = expr(f"row_idx div {ROWS_PER_BLOCK}")
        return join_lookup(self.rows, self.headers, ["file_name"], salt).filter(
            "row_idx > header_row"
        )
