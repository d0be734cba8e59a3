import html
import io
import re
import zipfile
from collections import Counter
from datetime import datetime
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import urljoin

import pytest

from caderneta.fuel import downloads, jobs
from caderneta.plain_sql import build_standalone_sql
from caderneta.plans.jobs import fuel_workbooks_to_index
from tests.support import (
    Stopped,
    assert_near_quantile,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_sheet_rows,
    make_workbook,
    write_inputs,
)

WEEK = "2023-01-01_2023-01-07"
HEADER = ["ESTADO", "PRODUTO", "PREÇO MÉDIO REVENDA", "UNIDADE"]
EARLY = datetime(2023, 1, 9)
LATE = datetime(2023, 1, 10)


def make_summary_workbook(price: str) -> bytes:
    return make_workbook(["Pesquisa"], HEADER, ["BEIRA", "GNV", price])


@pytest.fixture
def downloads_dir(tmp_path):
    # The download failures are synthetic.
    attempts = [
        (1, f"resumo_{WEEK}.xlsx", LATE, 200, make_summary_workbook("1")),
        (2, f"resumo_{WEEK}.xlsx", LATE, 200, make_summary_workbook("2")),
        (3, f"resumo_{WEEK}.xlsx", EARLY, 200, make_summary_workbook("3")),
        (4, f"resumo_{WEEK}.xlsx", LATE, 200, make_summary_workbook("4")[:-40]),
        (5, f"resumo_{WEEK}.xlsx", LATE, None, make_summary_workbook("5")),
        (6, f"resumo_{WEEK}.xlsx", LATE, 200, b"x" * 1000),
        (7, "REVENDA_atual.xlsx", EARLY, 200, make_workbook()),
        (8, "anexo.xlsx", EARLY, 200, None),
    ]
    return write_inputs(tmp_path / "in", fuel_downloads=attempts)


def decode_workbook_with_regex(content: bytes) -> dict[tuple[int, int], str]:
    """Return cell text by (row, column) using a minimal reference decoder sufficient for the sample workbooks."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search('<sheet .*?r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{relationship_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    cells = {}
    for col_letter, row_number, attrs, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        value_xml = (
            shared_strings[int(re.sub("<.*?>", "", body))] if '"s"' in attrs else body
        )
        cells[int(row_number) - 1, ord(col_letter) - ord("A")] = html.unescape(
            re.sub("<.*?>", "", value_xml)
        )
    return {position: text for position, text in cells.items() if text}


@pytest.fixture(scope="module")
def sample_workbooks(sample_dir):
    """Return (download_id, file_name, cells) for readable sample downloads, with each file's latest version last."""
    query = "FROM fuel_downloads WHERE http_status = 200 AND octet_length(file_bytes) > 1000 ORDER BY fetched_at, 1"
    return [
        (
            row["download_id"],
            row["file_name"],
            decode_workbook_with_regex(row["file_bytes"]),
        )
        for row in run_sql(query, sample_dir).to_pylist()
        if zipfile.is_zipfile(io.BytesIO(row["file_bytes"]))
    ]


class AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__()
        self.anchors, self.pieces = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.pieces = []
            # HTML keeps the first occurrence of a duplicate attribute.
            self.anchors.append((dict(reversed(attrs))["href"] or "", self.pieces))

    def handle_endtag(self, tag):
        if tag == "a":
            self.pieces = []

    def handle_data(self, data):
        self.pieces.append(data.strip())


def extract_links_with_parser(data_dir: str) -> list[tuple]:
    links = []
    for page in run_sql(
        "FROM source_pages WHERE http_status = 200 AND html IS NOT NULL", data_dir
    ).to_pylist():
        parser = AnchorCollector()
        parser.feed(page["html"])
        for link_number, (href, text_parts) in enumerate(parser.anchors, 1):
            period = re.search(r"\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d", href)
            label = "".join(text_parts)
            if (
                period
                and href.endswith(".xlsx")
                and "arquivos-lpc" in href
                and re.search("(?i)resumo|revendas", href)
            ):
                file_type = (
                    "resumo"
                    if "resumo" in href.lower() or "médios semanais" in label.lower()
                    else "revendas"
                )
                url = (
                    href if href.startswith("http") else urljoin(page["page_url"], href)
                )
                year = int(period[0][:4])
                file_name = href.split("/")[-1]
                links.append(
                    (
                        page["snapshot_id"],
                        link_number,
                        url,
                        file_type,
                        period[0],
                        year,
                        label,
                        file_name,
                    )
                )
    return sorted(links)


def test_links_match_reference_html_parser(spark, sample_dir, out_dir, store):
    expected = extract_links_with_parser(sample_dir)
    assert (
        collect_sorted_rows(jobs.fuel_link_harvest(spark, sample_dir, out_dir))
        == expected
    )
    assert dict(
        collect_sorted_rows(store.read("fuel_links_report"), "tipo", "links")
    ) == Counter(link[3] for link in expected)
    periods = run_sql(
        f"SELECT periodo FROM '{store.folders('fuel_links')[0]}/*.parquet'", sample_dir
    )[0].to_pylist()
    assert periods == sorted(periods, reverse=True)


def test_extracts_links_from_unusual_markup(spark, tmp_path):
    path = f"arquivos-lpc/revendas_{WEEK}.xlsx"
    page = f"""<a name=top data-href="{path}">no link</a><abbr href="{path}">no anchor</abbr><a href>empty</a>
        <A title='a > href="x"' HREF = ../{path}> M&Eacute;DIOS SEMANAIS <!-- x --> <b> a </b></A>
        <!-- <a href="{path}">old</a> --><script>"<a href='{path}'>"</script>
        <a href="/x?a=1&amp;b={path}" href="ignored"></a><a\nhref='//cdn.example/{path}'>cdn</a>"""
    data_dir = write_inputs(
        tmp_path,
        source_pages=[(1, "https://site.example/a/b/c.html", EARLY, 200, page)],
    )
    links = collect_sorted_rows(jobs.fuel_link_harvest(spark, data_dir))
    assert [link[1] for link in links] == [2, 3, 4]
    assert links == extract_links_with_parser(data_dir)


def test_landing_keeps_latest_valid_download(spark, downloads_dir, out_dir, store):
    status_df = jobs.fuel_download_landing(spark, downloads_dir, out_dir)
    assert collect_sorted_rows(
        status_df, "download_id", "outcome", "folder", "is_current"
    ) == [
        (1, "ok", "resumo", False),
        (2, "ok", "resumo", True),
        (3, "ok", "resumo", False),
        (4, "unreadable", "resumo", False),
        (5, "bad_status", "resumo", False),
        (6, "too_small", "resumo", False),
        (7, "ok", "revendas", True),
        (8, "too_small", "outro", False),
    ]
    assert Path(
        out_dir, "landing/resumo", f"resumo_{WEEK}.xlsx"
    ).read_bytes() == make_summary_workbook("2")
    assert Path(
        out_dir, "unreadable_workbooks/resumo", f"4_resumo_{WEEK}.xlsx"
    ).exists()
    assert (
        "BadZipFile"
        in store.read("fuel_download_quarantine")
        .filter("download_id = 4")
        .first()
        .problem
    )
    assert_same_rows(
        store.read("fuel_download_report"),
        jobs.fuel_download_summary(spark, downloads_dir),
    )
    assert collect_sorted_rows(
        store.read("fuel_download_report"),
        "folder",
        "sucessos",
        "falhas",
        "taxa_sucesso",
    ) == [
        ("outro", 0, 1, 0.0),
        ("resumo", 3, 3, 50.0),
        ("revendas", 1, 0, 100.0),
        ("total", 4, 4, 50.0),
    ]


def test_inventory_scans_landing_folder_without_rewriting_files(
    spark, downloads_dir, out_dir
):
    jobs.fuel_download_landing(spark, downloads_dir, out_dir)
    archive_dir = Path(out_dir, "landing/resumo/archive")
    archive_dir.mkdir()
    for name in ("resumo_2019-01-06_2019-01-12.xlsx", "_SUCCESS", ".x.crc"):
        (archive_dir / name).write_bytes(b"12345")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir, "landing").rglob("*")
    }
    summary_size = len(make_summary_workbook("2"))
    empty_size = len(make_workbook())
    assert collect_sorted_rows(
        jobs.landed_file_inventory(spark, downloads_dir, out_dir)
    ) == [
        ("resumo", 2019, 1, 5, 5.0, 5, 1),
        ("resumo", 2023, 1, summary_size, summary_size, summary_size, 1),
        ("revendas", None, 1, empty_size, empty_size, empty_size, 0),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in Path(out_dir, "landing").rglob("*")
    } == original_mtimes


def test_cells_match_reference_decoder(spark, sample_dir, sample_workbooks):
    expected = [
        (download_id, *position, text)
        for download_id, _, cells in sample_workbooks
        for position, text in cells.items()
    ]
    cells_df = jobs.workbook_cell_extract(spark, sample_dir)
    assert collect_sorted_rows(
        cells_df, "download_id", "row_idx", "col_idx", "cell_text"
    ) == sorted(expected)


def test_extracts_cells_from_workbook_folder(spark, tmp_path, out_dir, store):
    nested_dir = tmp_path / "books" / "2023"
    nested_dir.mkdir(parents=True)
    (nested_dir / "good.XLSX").write_bytes(make_workbook([None, "b"]))
    (nested_dir / "bad.xlsx").write_bytes(b"x" * 2000)
    cells_df = jobs.workbook_cell_extract(
        spark, "", out_dir, workbook_folder=str(nested_dir.parent)
    )
    assert collect_sorted_rows(cells_df.drop("download_id")) == [
        ("good.XLSX", "Dados", 0, 1, "b")
    ]
    assert collect_sorted_rows(
        store.read("workbook_quarantine"), "file_name", "reason"
    ) == [("bad.xlsx", "unreadable")]


def test_consolidation_keeps_extra_columns_quarantines_invalid_files_and_is_idempotent(
    spark, tmp_path, out_dir, store
):
    rows = make_sheet_rows(
        f"resumo_{WEEK}.xlsx", HEADER, ["BEIRA", "GNV", "4,10", "R$/m3"]
    )
    rows += (
        make_sheet_rows("resumo_atual.xlsx", HEADER)
        + make_sheet_rows(f"resumo_{WEEK}_b.xlsx", ["x"])
        + make_sheet_rows("anexo.xlsx", HEADER)
    )
    data_dir = write_inputs(tmp_path, fuel_sheet_rows=rows)
    for _ in range(2):
        jobs.fuel_summary_consolidate(spark, data_dir, out_dir)
    stored_df = store.read("fuel_resumo")
    quarantine_df = store.read("fuel_resumo_quarantine")
    assert collect_sorted_rows(stored_df, "ano", "semana_ano", "outras_colunas") == [
        (2023, 52, {"UNIDADE": "R$/m3"})
    ]
    assert collect_sorted_rows(quarantine_df, "reason") == [
        ("no_header",),
        ("no_period",),
        ("unknown_type",),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_station_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""SELECT produto, estado, ano, list(preco) AS prices, count(DISTINCT codigo) AS stations
        FROM ({build_standalone_sql("fuel_reseller_consolidate")})
        WHERE preco > 0 AND produto IS NOT NULL AND estado IS NOT NULL GROUP BY ALL"""
    groups = {
        (record["produto"], record["estado"], record["ano"]): record
        for record in run_sql(exact_sql, data_dir).to_pylist()
    }
    for row in jobs.station_price_quantiles_approx(spark, data_dir).collect():
        group = groups.pop(row[:3])
        assert row.precos == len(group["prices"])
        assert row.postos == pytest.approx(group["stations"], rel=0.05, abs=2)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert_near_quantile(estimate, group["prices"], quantile, 0.01)
    assert not groups


def test_pipeline_matches_index_computed_from_decoded_sheets(
    spark, sample_dir, sample_workbooks, tmp_path
):
    latest_cells_by_file = {
        file_name: cells for _, file_name, cells in sample_workbooks
    }
    rows = [
        (file_name, row_idx, [cells.get((row_idx, col_idx)) for col_idx in range(26)])
        for file_name, cells in latest_cells_by_file.items()
        for row_idx in {position[0] for position in cells}
    ]
    expected = run_sql(
        build_standalone_sql("fuel_index_month_state"),
        write_inputs(tmp_path, fuel_sheet_rows=rows),
    )
    assert_same_rows(fuel_workbooks_to_index(spark, sample_dir), expected)


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, downloads_dir, out_dir, store, stop_at_commit, monkeypatch
):
    stop_at_commit("fuel_index")
    with pytest.raises(Stopped):
        fuel_workbooks_to_index(spark, downloads_dir, out_dir)
    monkeypatch.delattr(downloads, "open_downloads")
    monkeypatch.delattr(downloads, "land_workbooks")
    index_df = fuel_workbooks_to_index(spark, downloads_dir, out_dir)
    assert collect_sorted_rows(index_df, "combustivel", "estado", "preco_medio") == [
        ("gnv", "BEIRA", 2.0)
    ]
    row_counts = dict(
        collect_sorted_rows(store.read("fuel_run_report"), "table_name", "row_count")
    )
    assert (
        row_counts["fuel_resumo"],
        row_counts["fuel_sheet_quarantine"],
        row_counts["fuel_download_quarantine"],
    ) == (1, 1, 4)
    assert all(len(list(store.snapshots(name).history())) == 1 for name in row_counts)


def test_pipeline_reads_workbook_folder_and_detects_new_files(spark, tmp_path, out_dir):
    folder = tmp_path / "books"
    folder.mkdir()
    for price, expected_mean in (("2", 2.0), ("4", 3.0)):
        (folder / f"resumo_{WEEK}_{price}.xlsx").write_bytes(
            make_summary_workbook(price)
        )
        index_df = fuel_workbooks_to_index(
            spark, "", out_dir, workbook_folder=str(folder)
        )
        assert collect_sorted_rows(index_df, "preco_medio") == [(expected_mean,)]
    assert (
        fuel_workbooks_to_index(
            spark, "", out_dir, workbook_folder=str(folder)
        ).inputFiles()
        == index_df.inputFiles()
    )
