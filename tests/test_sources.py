from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from caderneta.operators.execution import create_local_table
from caderneta.sources.files import read_files, write_files
from caderneta.sources.folders import Location, shared_folder
from caderneta.sources.inventory import table_sizes
from caderneta.sources.tables import MAX_TABLE_BYTES, read_table
from caderneta.sources.workbooks import parse_workbooks, read_first_sheet
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    make_workbook,
    make_workbook_from_xml,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input table 'borrowers' is missing"):
        read_table(spark, str(tmp_path), "borrowers")


def test_oversized_municipalities_table_is_rejected(spark, awkward_dir, monkeypatch):
    monkeypatch.setitem(MAX_TABLE_BYTES, "municipalities", 100)
    with pytest.raises(ValueError, match="must not exceed 100 bytes"):
        read_table(spark, awkward_dir, "municipalities")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_overwrites_table_and_retains_previous_snapshots(spark, store):
    first_snapshot = store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(5, 6))
    assert collect_sorted_rows(store.read("numbers")) == [(5,)]
    assert collect_sorted_rows(first_snapshot) == [(0,), (1,)]


def test_uncommitted_snapshot_is_never_read(spark, store, stop_at_commit):
    store.write("numbers", spark.range(1))
    stop_at_commit("numbers")
    with pytest.raises(Stopped):
        store.write("numbers", spark.range(9))
    assert store.read("numbers").count() == 1
    assert store.amend("numbers", spark.range(2)).count() == 2
    assert store.read("numbers").count() == 3


def test_amend_overwrites_only_specified_partitions_and_is_idempotent_per_tag(
    spark, store
):
    def make_df(*rows):
        return create_local_table(spark, rows, "month date, value int")

    store.write("prices", make_df((JANUARY, 1), (FEBRUARY, 2)), "month")
    january_files = store.read("prices", [JANUARY]).inputFiles()
    for _ in range(2):
        added_df = store.amend(
            "prices",
            make_df((FEBRUARY, 3), (JANUARY, 4)),
            "month",
            replacing=[FEBRUARY],
            tag="fix",
        )
        assert added_df.count() == 2
    assert collect_sorted_rows(store.read("prices")) == [
        (JANUARY, 1),
        (JANUARY, 4),
        (FEBRUARY, 3),
    ]
    assert set(january_files) < set(store.read("prices").inputFiles())
    store.amend("prices", make_df(), "month", replacing=[JANUARY, FEBRUARY])
    assert store.read("prices").dtypes == [("month", "date"), ("value", "int")]
    assert store.read("prices").isEmpty()


def test_csv_snapshot_round_trips(spark, store):
    texts = [
        "",
        None,
        " padded ",
        'a "quoted", São\nline',
        "back\\slash",
        "#hash",
        "cr\r\nlf",
    ]
    rows = [(text, datetime(2024, 3, 10, 2, 30, 0, 1), 0.1 + 0.2) for text in texts] + [
        (None, None, None)
    ]
    original = create_local_table(
        spark, rows, "text string, at timestamp_ntz, value double"
    )
    store.write("snapshot", original, file_format="csv")
    assert_same_rows(store.read("snapshot"), original)


def test_table_sizes_count_rows_and_bytes(spark, store):
    store.write("full", spark.range(4).coalesce(1))
    store.write("empty", spark.range(0).selectExpr("id", "id AS part"), "part")
    size_bytes = sum(
        path.stat().st_size for path in Path(store.folders("full")[0]).glob("*.parquet")
    )
    assert collect_sorted_rows(table_sizes(store, ["full", "empty"])) == [
        ("empty", 0, 0, 0),
        ("full", 4, 1, size_bytes),
    ]


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "plain.xlsx",
        "../escape.xlsx",
        "_hidden.xlsx",
        "preço 100% a+b:c.xlsx",
        "a%2Fb",
        "packed.gz",
    ]
    files = [("kind", name, name.encode()) for name in names]
    target = tmp_path / "a folder"
    schema = "folder string, file_name string, file_bytes binary"
    write_files(create_local_table(spark, files, schema), Location(spark, str(target)))
    assert {path.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        target / "kind"
    }
    assert collect_sorted_rows(
        read_files(spark, str(target)), "file_name", "file_bytes"
    ) == sorted(row[1:] for row in files)


def test_read_first_sheet_parses_cell_types_and_positions():
    shared_strings_xml = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="AA2"><v>5.50</v></c></row>
        <row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="B3" s="1"/></row>
        <row><c t="inlineStr"><is><t> a&amp;b_x000D_\n_x005F_x0041_</t></is></c>
             <c t="str"><f>A1</f><v>sum</v></c></row>"""
    title, rows = read_first_sheet(make_workbook_from_xml(rows_xml, shared_strings_xml))
    assert title == "Dados"
    assert rows == [
        (1, [None, "rich text", *[None] * 24, "5.50"]),
        (3, [" a&b\r\n_x0041_", "sum"]),
    ]


def test_corrupt_workbook_reports_error_and_yields_no_rows(spark):
    # The corruption in these workbooks is synthetic.
    valid_workbook = make_workbook(["a"], ["b"])
    valid_row_xml = '<row r="1"><c r="A1"><v>1</v></c></row>'
    partially_corrupt = make_workbook_from_xml(
        valid_row_xml + '<row r="2"><c r="A2" t="s"><v>9</v></c></row>'
    )
    contents = [
        valid_workbook,
        valid_workbook[:-30],
        b"<html>",
        None,
        partially_corrupt,
        valid_workbook.replace(b"<t>b", b"<t>c"),
    ]
    parsed = parse_workbooks(
        create_local_table(spark, enumerate(contents), "id int, file_bytes binary")
    )
    assert collect_sorted_rows(
        parsed.filter("row_idx IS NOT NULL"), "id", "row_idx", "cells"
    ) == [(0, 0, ["a"]), (0, 1, ["b"])]
    assert collect_sorted_rows(parsed.filter("problem IS NOT NULL"), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
