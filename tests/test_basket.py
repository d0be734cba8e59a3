import json
from collections import Counter
from datetime import date

import pytest

from caderneta.basket import coverage, jobs, sheets
from caderneta.plain_sql import build_standalone_sql
from caderneta.plans.basket_run import basket_report_set, published_reports
from tests.support import (
    Stopped,
    collect_sorted_rows,
    run_sql,
    make_sheet_rows,
    make_workbook,
    write_inputs,
)

CITIES = [f"Cidade {letter}" for letter in "ABCDEFGHIJKL"]
FILE_NAME = "cesta_basica_a_2023_012023_122023.xls"


def make_yearly_sheet(file_name: str, cost: str) -> list[tuple]:
    return make_sheet_rows(
        file_name, ["Mês", *CITIES], ["01-2023", *[cost] * 10, "99999", "612,40"]
    )


def test_invalid_files_and_values_are_quarantined_with_reason(
    spark, tmp_path, out_dir, store
):
    rows = make_yearly_sheet(FILE_NAME, "600.005") + make_yearly_sheet(
        "exportacao.xls", "1"
    )
    rows += make_sheet_rows("cesta_basica_a_2021_", ["Mês", "Uma"]) + make_yearly_sheet(
        "cesta_basica_a_2022_", "-"
    )
    basket_df = jobs.basket_consolidate(
        spark, write_inputs(tmp_path, basket_sheet_rows=rows), out_dir
    )
    assert collect_sorted_rows(basket_df, "cidade", "valor_cesta_basica") == [
        (city, 600.01) for city in CITIES[:10]
    ]
    assert store.read("basket").filter("data_consolidacao IS NOT NULL").count() == 10
    assert collect_sorted_rows(
        store.read("basket_value_quarantine"), "cell", "reason"
    ) == [
        ("612,40", "not_a_number"),
        ("99999", "out_of_range"),
    ]
    assert collect_sorted_rows(store.read("basket_file_quarantine")) == [
        ("cesta_basica_a_2021_", "no_header"),
        ("cesta_basica_a_2022_", "no_value_row"),
        ("exportacao.xls", "bad_name"),
    ]


def test_default_city_names_apply_only_when_column_count_matches(table):
    rows = make_sheet_rows(FILE_NAME, ["01-2023", *["5"] * 12]) + make_sheet_rows(
        "cesta_basica_a_2022_", ["01-2022", *["5"] * 11]
    )
    cells_df = sheets.extract_yearly_cells(
        sheets.locate_headers(table("basket_sheet_rows", rows), default_cities=CITIES)
    )
    assert collect_sorted_rows(sheets.consolidate(cells_df), "ano", "cidade") == [
        (2023, city) for city in CITIES
    ]


@pytest.mark.parametrize(
    ("as_of", "last_period"),
    [
        (date(2025, 1, 20), ("012024", "122024")),
        (date(2025, 8, 11), ("012025", "072025")),
        (date(2025, 12, 1), ("012025", "122025")),
    ],
)
def test_last_expected_period_depends_on_as_of_date(as_of, last_period):
    assert coverage.get_expected_periods(2024, 2030, as_of)[-1] == last_period


def test_monthly_backlog_skips_collected_months(spark, tmp_path, out_dir, store):
    rows = make_sheet_rows(FILE_NAME, []) + make_sheet_rows(
        "cesta_basica_a_2023_032023_032023.xls", []
    )
    data_dir = write_inputs(tmp_path, basket_sheet_rows=rows)
    jobs.basket_collection_backlog(
        spark, data_dir, out_dir, first_year=2023, last_year=2023, monthly=True
    )
    pending = [(f"{month:02d}2023",) for month in range(1, 13) if month != 3]
    assert collect_sorted_rows(store.read("basket_work_list"), "data_final") == pending


def test_spot_check_profiles_three_files_per_survey(spark, awkward_dir):
    file_stats_sql = f"""SELECT file_name, split_part(file_name, '_', 3), count(*), max(len(cells)),
            file_name IN (SELECT arquivo_origem FROM ({build_standalone_sql("basket_consolidate")}))
        FROM basket_sheet_rows GROUP BY file_name"""
    sampled_files = collect_sorted_rows(jobs.basket_file_spot_check(spark, awkward_dir))
    assert set(sampled_files) <= {
        tuple(row.values()) for row in run_sql(file_stats_sql, awkward_dir).to_pylist()
    }
    assert Counter(row[1] for row in set(sampled_files)) == {"a": 3, "b": 3, "c": 3}


def test_spot_check_sampling_is_uniform_and_independent_of_row_order(table):
    files = [
        (f"cesta_basica_s{survey}_{year}_", year)
        for survey in range(300)
        for year in range(2018, 2024)
    ]
    rows = [
        row
        for name, year in files
        for row in make_sheet_rows(name, *[[]] * (year - 2017))
    ]
    sampled_files = collect_sorted_rows(
        coverage.spot_check_files(table("basket_sheet_rows", rows)), "file_name"
    )
    assert sampled_files == collect_sorted_rows(
        coverage.spot_check_files(table("basket_sheet_rows", rows[::-1])), "file_name"
    )
    year_counts = Counter(name.split("_")[3] for (name,) in sampled_files)
    assert [
        count / len(sampled_files) for count in year_counts.values()
    ] == pytest.approx([1 / 6] * 6, abs=0.04)


def test_ingests_logs_from_folder(spark, tmp_path, out_dir, store):
    log = {
        "sucessos": 1,
        "falhas": "um",
        "arquivos_coletados": [{"arquivo": FILE_NAME}],
        "erros": ["2022: sem resposta"],
    }
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "good.json").write_text(json.dumps(log, indent=2))
    (folder / "cut.json").write_text(json.dumps(log)[:-5])
    runs_df = jobs.collection_log_ingest(spark, "", out_dir, log_folder=str(folder))
    assert collect_sorted_rows(
        runs_df, "sucessos", "falhas", "arquivos", "erros", "consistente"
    ) == [(1, None, 1, 1, False)]
    assert collect_sorted_rows(store.read("collection_files"), "arquivo") == [
        (FILE_NAME,)
    ]
    assert collect_sorted_rows(store.read("collection_errors"), "erro") == [
        ("2022: sem resposta",)
    ]
    assert collect_sorted_rows(
        store.read("collection_log_quarantine"), "log_name", "reason"
    ) == [("cut.json", "malformed")]


def test_interrupted_run_preserves_previous_report_set(
    spark, tmp_path, out_dir, stop_at_commit
):
    basket_report_set(
        spark,
        write_inputs(
            tmp_path / "old", basket_sheet_rows=make_yearly_sheet(FILE_NAME, "500")
        ),
        out_dir,
    )
    stop_at_commit("cities")
    with pytest.raises(Stopped):
        basket_report_set(
            spark,
            write_inputs(
                tmp_path / "new", basket_sheet_rows=make_yearly_sheet(FILE_NAME, "700")
            ),
            out_dir,
        )
    reports = published_reports(spark, out_dir)
    cost_columns = {
        "basket": "valor_cesta_basica",
        "summary": "mediana",
        "city_ranking": "media_historica",
        "city_year_matrix": "ano_2023",
        "year_statistics": "media",
    }
    assert {
        cost
        for name, column in cost_columns.items()
        for cost in collect_sorted_rows(reports.read(name), column)
    } == {(500.0,)}
    assert [row.cidade for row in reports.read("cities").collect()] == CITIES[:10]


def test_report_set_reads_workbook_folder_and_rejects_duplicate_file_names(
    spark, tmp_path
):
    content = make_workbook(
        ["Custo"], ["Mês", *CITIES], ["01-2023", *["600.5"] * len(CITIES)]
    )
    (tmp_path / "cesta_basica_a_2023_.xlsx").write_bytes(content)
    summary_df = basket_report_set(spark, "", workbook_folder=str(tmp_path))
    assert collect_sorted_rows(summary_df, "total_cidades", "mediana") == [
        (len(CITIES), 600.5)
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "cesta_basica_a_2023_.xlsx").write_bytes(content)
    with pytest.raises(ValueError, match="several subfolders"):
        basket_report_set(spark, "", workbook_folder=str(tmp_path))
