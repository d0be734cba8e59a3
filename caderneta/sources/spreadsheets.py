"""Read folders of .xlsx files, for input data maintained in spreadsheets rather than tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    transform,
)

from caderneta.functions.numbers import SCIENTIFIC, parse_number
from caderneta.operators.execution import materialize_with_size, materialize
from caderneta.operators.sheets import Sheets, find_headers
from caderneta.sources.files import read_files
from caderneta.sources.workbooks import WORKBOOK_PATTERN, parse_workbooks

MAX_COLUMNS = 1000


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return file_name, row_idx and cells for the non-empty rows on the first sheet of each workbook in a folder.

    To avoid partial results, raise ValueError if a workbook is unreadable or a file name is duplicated.
    """
    parsed_df = materialize(
        parse_workbooks(
            read_files(spark, folder, WORKBOOK_PATTERN).select(
                "file_name", "file_bytes"
            )
        )
    )
    error_col = expr(
        "if(count(*) > 1, 'the name occurs in several subfolders', max(problem)) AS problem"
    )
    invalid_file = (
        parsed_df.filter("row_idx IS NULL")
        .groupBy("file_name")
        .agg(error_col)
        .dropna()
        .first()
    )
    if invalid_file:
        raise ValueError(
            f"cannot use {invalid_file.file_name} in {folder}: {invalid_file.problem}"
        )
    return parsed_df.filter("row_idx IS NOT NULL").select(
        "file_name", "row_idx", "cells"
    )


def read_spreadsheet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Union the workbooks by column name, using the first non-empty row of each as its header.

    Columns with only numeric values are cast to double; the rest remain strings. Spreadsheets store dates as
    serial day numbers, so date columns are also read as numeric.
    """
    rows_df = read_sheet_rows(spark, folder)
    sheets = Sheets(rows_df, materialize_with_size(find_headers(rows_df, lit(True))))
    names_df = (
        sheets.headers.rows.select(posexplode("header"))
        .dropna()
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    names = [row.col for row in names_df.orderBy("pos", "col").take(MAX_COLUMNS + 1)]
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ValueError(
            f"the workbooks in {folder} must name between 1 and {MAX_COLUMNS} columns"
        )
    positions = transform(
        lit(names), lambda name: array_position("header", name).cast("int") - 1
    )
    data_df = sheets.with_file_columns({"positions": positions}).below_header()
    text_cols = [get("cells", col("positions")[i]) for i in range(len(names))]
    numeric_cols = [parse_number(text, SCIENTIFIC) for text in text_cols]
    is_numeric = data_df.agg(
        *[count(text) == count(number) for text, number in zip(text_cols, numeric_cols)]
    ).first()
    return data_df.select(
        [
            numeric_cols[i] if numeric else text_cols[i]
            for i, numeric in enumerate(is_numeric)
        ]
    ).toDF(*names)
