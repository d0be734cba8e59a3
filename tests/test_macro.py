import csv
import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from caderneta.functions.dates import shift_months
from caderneta.macro import development, jobs
from caderneta.plans.jobs import macro_collection_run
from tests.support import Stopped, collect_sorted_rows, write_inputs

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


def make_payload_row(payload_id: int, fetched_at: datetime, values: dict) -> tuple:
    return (
        payload_id,
        "series",
        fetched_at,
        json.dumps([{"resultados": [{"series": [{"serie": values}]}]}]),
    )


def make_ranking_row(rank: int, municipality: str, hdi: str = "0,700") -> str:
    return (
        "<tr>"
        + "".join(
            f"<td>{cell}</td>"
            for cell in (f"{rank} º", municipality, hdi, *["0,500"] * 3)
        )
        + "</tr>"
    )


def test_series_ingest_writes_dated_csv_and_quarantines_invalid_records(
    spark, tmp_path, out_dir, store
):
    values_by_period = {"202302": "0,5", "202301": "0", "202313": "1", "202303": "..."}
    payloads = [make_payload_row(1, EARLY, values_by_period), (2, "series", LATE, "[")]
    jobs.macro_series_ingest(
        spark, write_inputs(tmp_path, macro_payloads=payloads), out_dir
    )
    files = sorted(Path(store.folders("series")[0]).glob("*.csv"))
    rows = [
        row
        for path in files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert [(row["data"], row["localidade"], row["valor"]) for row in rows] == [
        ("2023-01-01", "Brasil", "0.0"),
        ("2023-02-01", "Brasil", "0.5"),
    ]
    assert collect_sorted_rows(
        store.read("series_quarantine"), "payload_id", "reason"
    ) == [
        (1, "bad_period"),
        (1, "no_value"),
        (2, "malformed_payload"),
    ]


def test_upserts_are_order_independent_idempotent_and_atomic(
    table, store, stop_at_commit
):
    newer_df = table(
        "macro_payloads", [make_payload_row(1, LATE, {"202301": "2", "202302": "..."})]
    )
    older_df = table(
        "macro_payloads", [make_payload_row(2, EARLY, {"202301": "1", "202302": "1"})]
    )
    jobs.upsert_payloads(store, newer_df)
    stop_at_commit(jobs.CURRENT_VALUES_TABLE)
    with pytest.raises(Stopped):
        jobs.upsert_payloads(store, older_df)
    assert collect_sorted_rows(store.read(jobs.CURRENT_VALUES_TABLE), "valor") == [
        (2.0,)
    ]
    for batch_df in (older_df, newer_df):
        current_df = jobs.upsert_payloads(store, batch_df)
        assert collect_sorted_rows(
            current_df, "month(data)", "valor", "first_fetched_at"
        ) == [(1, 2.0, EARLY), (2, 1.0, EARLY)]


def test_failing_collector_does_not_stop_other_collectors(
    spark, tmp_path, out_dir, store
):
    data_dir_without_pages = write_inputs(
        tmp_path, macro_payloads=[make_payload_row(1, EARLY, {"202301": "1"})]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            macro_collection_run(spark, data_dir_without_pages, out_dir)
        ) == [
            ("hdi", "erro", 0, 0, 100 / 3),
            ("revenue", "erro", 0, 0, 100 / 3),
            ("series", "coletado", 1, 10, 100 / 3),
        ]
    assert len(list(store.snapshots("series").history())) == 2
    assert collect_sorted_rows(
        store.read("macro_run_files"), "table_name", "size_bytes > 0"
    ) == [("series", True)]


def test_ranking_extraction_tries_headers_then_table_shape_then_standalone_cells(table):
    first_row = make_ranking_row(1, "Um (AA)")
    second_row = make_ranking_row(2, "Dois (BB)")
    pages = [
        f"<table>{first_row}</table><table><tr><TH>Munic&iacute;pio<th><b>IDHM</b>{second_row}</table>",
        f"<table><tr><td>menu<table>{first_row.replace('</td>', '')}</table></td></tr></table>{second_row}",
        f"<table><tr><td>menu</td></tr></table>{first_row.replace('<td>', '<td class=x>')}{second_row}<!-- {first_row} -->",
        f"<table><tr><th>Ranking IDHM</th></tr></table>{first_row}",
    ]
    ranking_df = development.extract_ranking_rows(
        table(
            "source_pages", [(n, "u", EARLY, 200, page) for n, page in enumerate(pages)]
        )
    )
    actual = collect_sorted_rows(ranking_df, "snapshot_id", "row_no", "place_text")
    assert actual == [(0, 1, "Dois (BB)"), (1, 1, "Um (AA)"), (2, 1, "Dois (BB)")]


def test_invalid_ranking_rows_are_quarantined_with_reason(
    spark, tmp_path, out_dir, store
):
    rows = [
        (1, "Boa (AA)"),
        (0, "Zero (AA)"),
        (2, "Traço (AA)", "-"),
        (3, "Alta (AA)", "1,200"),
        (4, "Xá (AA)"),
    ]
    page = f"<table>{''.join(make_ranking_row(*row) for row in rows)}</table>"
    jobs.hdi_ingest(
        spark,
        write_inputs(tmp_path, source_pages=[(1, "u", EARLY, 200, page)]),
        out_dir,
    )
    assert collect_sorted_rows(store.read("hdi"), "municipio", "categoria_idh") == [
        ("Boa", "Alto")
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            store.read("hdi_quarantine"), "row_no", "reason"
        )
    ]
    assert reasons == [
        "no_rank",
        "unreadable_index",
        "index_out_of_range",
        "name_too_short",
    ]
