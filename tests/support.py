"""Shared test helpers for running SQL, comparing tables and building small inputs."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caderneta.credit.examples import EXAMPLE_KEY
from caderneta.models.classifiers import PROBABILITIES
from caderneta.operators import execution
from caderneta.sources.tables import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a killed run."""


def force_plan_size(size: str):
    """Return a context manager that treats measured results as 'small' (the default for test data) or 'large'."""
    return mock.patch.object(
        execution, "SMALL_BYTES", {"small": execution.SMALL_BYTES, "large": -1}[size]
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point error cannot change the order."""
    float_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as connection:
        connection.register("unsorted", table)
        return connection.sql(
            f"FROM unsorted ORDER BY {', '.join(exact_keys + float_keys)}"
        ).fetchall()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_near_quantile(
    estimate: float, values: Sequence[float], quantile: float, tolerance: float
) -> None:
    """Assert that `estimate` is in `values` and its relative rank is within `tolerance` of `quantile`."""
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


def compute_baseline_log_loss(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the log loss on `test` of a baseline that always predicts the class priors of `train`."""
    return (
        -test.label.map(train.label.value_counts(normalize=True)).map(math.log).mean()
    )


def validate_and_compute_relative_loss(
    predictions: pd.DataFrame, examples: pd.DataFrame
) -> float:
    """Validate the predictions and return the ratio of their log loss to that of the class-prior baseline."""
    train = examples[examples.split == "train"]
    test = examples[examples.split == "test"]
    assert (
        len(predictions)
        == len(test)
        == len(predictions.merge(test, on=[*EXAMPLE_KEY, "label"]))
    )
    probs = predictions[list(PROBABILITIES)].to_numpy()
    assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1)
    assert (predictions.predicted_state == probs.argmax(axis=1) + 1).all()
    assert np.allclose(predictions.risk_score, probs @ [0.1, 0.3, 0.5, 0.7, 0.9])
    true_label_probs = probs[np.arange(len(probs)), predictions.label - 1]
    return -np.log(true_label_probs.clip(1e-6)).mean() / compute_baseline_log_loss(
        train, test
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def make_input_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build the named input table from tuples or dicts; omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write input tables to `folder` as Parquet and return its path for use as a `data_dir`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_sheet_rows(file_name: str, *rows: Sequence[str | None]) -> list[tuple]:
    """Build the sheet rows for one file, indexed from 0."""
    return [(file_name, row_idx, list(cells)) for row_idx, cells in enumerate(rows)]


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an .xlsx file whose first tab, 'Dados', is stored second in the archive, after a notes sheet."""
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Dados" sheetId="7" r:id="b"/><sheet name="Notas" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="texts.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f"""<worksheet {_MAIN_XMLNS}><sheetData>
            <row r="1"><c r="A1"><v>999</v></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/texts.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def make_workbook(*rows: Sequence[str | None]) -> bytes:
    """Build an .xlsx file with the given rows (at most 26 cells each) on its first tab."""
    xml_rows = []
    for row_number, cells in enumerate(rows, 1):
        non_null_cells = [
            (f"{chr(ord('A') + i)}{row_number}", escape(text))
            for i, text in enumerate(cells)
            if text is not None
        ]
        cells_xml = "".join(
            f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
            for address, text in non_null_cells
        )
        xml_rows.append(f'<row r="{row_number}">{cells_xml}</row>')
    return make_workbook_from_xml("".join(xml_rows))
