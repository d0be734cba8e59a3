"""Parse .xlsx workbooks on the executors, one workbook at a time.

Unzipping is the only step of the fuel job with no built-in Spark expression. This module emits raw sheet rows;
header detection, cleaning and aggregation use the DataFrame API.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caderneta.operators.execution import register_pickle_by_value

register_pickle_by_value(__name__)

WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"

SheetRow = tuple[int, list[str | None]]

_ADDED_COLUMNS_DDL = (
    "problem string, sheet_name string, row_idx int, cells array<string>"
)
_ADDED_ARROW_TYPES = (pa.string(), pa.string(), pa.int32(), pa.list_(pa.string()))
_RECORDS_PER_BATCH = 20_000

# Worksheet size limits of the .xlsx format.
_MAX_SHEET_ROWS = 1_048_576
_MAX_SHEET_COLUMNS = 16_384

_CELL_ADDRESS_PATTERN = re.compile(r"([A-Za-z]+)([0-9]+)")
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def parse_workbooks(files_df: DataFrame, include_rows: bool = True) -> DataFrame:
    """Parse the first sheet of each workbook in `file_bytes`, passing through all other columns of `files_df`.

    Each file produces a status record with a null row_idx, whose `problem` is the parse error or null on success.
    If `include_rows` is set, it is followed by one record (sheet_name, row_idx, cells) per non-empty row.
    A corrupt file never fails the task or produces partial results.
    """
    passthrough_schema = files_df.drop("file_bytes").schema
    passthrough_cols = passthrough_schema.names

    def build_batch(
        input_batch: pa.RecordBatch, records: list[tuple]
    ) -> pa.RecordBatch:
        file_indices, *added_columns = zip(*records)
        columns = (
            input_batch.select(passthrough_cols).take(pa.array(file_indices)).columns
        )
        columns += [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(added_columns, _ADDED_ARROW_TYPES)
        ]
        return pa.record_batch(
            columns, [*passthrough_cols, "problem", "sheet_name", "row_idx", "cells"]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for file_idx, content in enumerate(batch["file_bytes"]):
                error, sheet_name, rows = _try_read_first_sheet(content.as_py())
                records.append((file_idx, error, sheet_name, None, None))
                if include_rows:
                    records.extend((file_idx, None, sheet_name, *row) for row in rows)
                if len(records) >= _RECORDS_PER_BATCH or file_idx == batch.num_rows - 1:
                    yield build_batch(batch, records)
                    records = []

    return files_df.mapInArrow(
        parse_batches,
        StructType(
            passthrough_schema.fields + StructType.fromDDL(_ADDED_COLUMNS_DDL).fields
        ),
    )


def _try_read_first_sheet(
    content: bytes | None,
) -> tuple[str | None, str | None, list[SheetRow]]:
    try:
        return None, *read_first_sheet(content or b"")
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise many exception types, including decompression errors; treat all as parse failures.
        return f"{type(error).__name__}: {error}", None, []


def read_first_sheet(content: bytes) -> tuple[str, list[SheetRow]]:
    """Return the name and non-empty rows of the first sheet in workbook order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        parts = _read_relationships(archive, workbook_part)
        sheet = ElementTree.fromstring(archive.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        if sheet is None:
            raise ValueError("the workbook has no sheet")
        rel_id = next(
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        )
        strings_part = parts.get("sharedStrings", "xl/sharedStrings.xml")
        shared_strings = []
        if strings_part in archive.namelist():
            shared_strings = [
                _parse_string_item(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
        return sheet.get("name"), _parse_non_empty_rows(
            _iter_elements(archive, parts[rel_id], "row"), shared_strings
        )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts referenced by `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    parts = {}
    if rels_path in archive.namelist():
        for relationship in ElementTree.fromstring(archive.read(rels_path)):
            path = posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/")
            parts[relationship.get("Id")] = parts[
                posixpath.basename(relationship.get("Type", ""))
            ] = path
    return parts


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with local name `name`, clearing each after use to free memory."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(name) and _local_name(element) == name:
                yield element
                element.clear()


def _parse_non_empty_rows(
    rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> list[SheetRow]:
    cells_by_row: dict[int, list[str | None]] = {}
    row_idx = -1
    for row in rows:
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row:
            address = cell.get("r")
            row_idx, col_idx = (
                _parse_cell_address(address) if address else (row_idx, col_idx + 1)
            )
            if not (0 <= row_idx < _MAX_SHEET_ROWS and col_idx < _MAX_SHEET_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            if text := _parse_cell_text(cell, shared_strings):
                cells = cells_by_row.setdefault(row_idx, [])
                cells.extend([None] * (col_idx + 1 - len(cells)))
                cells[col_idx] = text
    return list(cells_by_row.items())


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters, digits = _CELL_ADDRESS_PATTERN.fullmatch(address).groups()
    column = 0
    for letter in letters.upper():
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(digits) - 1, column - 1


def _parse_cell_text(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    """Return the cell's text, or its number exactly as stored. Boolean and formula error cells return None."""
    cell_type = cell.get("t")
    for child in cell:
        name = _local_name(child)
        if name == "is":
            return _parse_string_item(child)
        if name == "v" and child.text and cell_type not in ("b", "e"):
            return (
                shared_strings[int(child.text)]
                if cell_type == "s"
                else _unescape(child.text)
            )
    return None


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if _local_name(child) in ("t", "r")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if _local_name(node) == "t")
    )


def _unescape(text: str) -> str:
    """Decode escaped UTF-16 code units such as _x000D_."""
    if "_x" not in text:
        return text
    return _ESCAPE_PATTERN.sub(
        lambda m: bytes.fromhex(re.sub("[_x]", "", m[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )
