"""Tests of the fuel sheet, basket sheet and run log jobs, using synthetic files and hand-calculated expected values."""

import json
from datetime import date

import pytest
from pytest import approx

from caderneta.basket import jobs as basket
from caderneta.fuel import jobs as fuel
from tests.support import collect_sorted_rows, make_sheet_rows, write_inputs

PRICE_COLUMN = "PREÇO MÉDIO REVENDA"
HEADER = ["REGIÃO", "ESTADO", "MUNICÍPIO", "PRODUTO", PRICE_COLUMN]
DECEMBER = date(2022, 12, 25)
FIRST = date(2023, 1, 1)
SECOND = date(2023, 1, 8)
THIRD = date(2023, 1, 15)

FUEL_SHEETS = [
    *make_sheet_rows(
        "resumo_2023-01-01_2023-01-07.xlsx",
        ["Pesquisa"],
        HEADER,
        ["NORTE", "ALFA", "VILA", "GASOLINA COMUM", "4,00"],
        [None, None],
        ["NORTE", "ALFA", "VILA", "GASOLINA ADITIVADA", "R$ 6,00"],
        ["NORTE", "BETA", "VILA", "ÁLCOOL", "-"],
    ),
    *make_sheet_rows(
        "RESUMO_2023-01-08_2023-01-14.xlsx",
        HEADER,
        [None, "ALFA", "PORTO", "GASOLINA COMUM", "8.00"],
    ),
    *make_sheet_rows("resumo_2023-01-15_2023-01-21.xlsx", HEADER[::-1]),
    *make_sheet_rows(
        "resumo_2022-12-25_2022-12-31.xlsx",
        ["ESTADO", None, "VALOR GNV"],
        ["ALFA", "x", None],
    ),
    *make_sheet_rows(
        "resumo_2023-02-24_2023-02-30.xlsx",
        HEADER,
        ["NORTE", "ALFA", "VILA", "GNV", "1"],
    ),
    *make_sheet_rows("revendas_2023-01-01_2023-01-07.xlsx", [" ESTADO "], ["ALFA"]),
    *make_sheet_rows("notas_2023-01-01_2023-01-07.xlsx", HEADER),
]

CITIES = [f"Vila {letter}" for letter in "ABCDEFGHIJ"]
BASKET_SHEETS = [
    *make_sheet_rows(
        "cesta_basica_S_2020_a.xls",
        ["Mês", *CITIES],
        ["01-2020", "90", "612,40", "-5"],
        ["02-2020", *["100"] * 10],
        ["13-2020", "70"],
        ["01-2019", "70"],
        ["01-2020", "110"],
    ),
    *make_sheet_rows(
        "cesta_basica_S_2021_a.xls", ["Mês", *CITIES], ["01-2021", *["110"] * 9, "210"]
    ),
    *make_sheet_rows(
        "cesta_basica_S_2024_a.xls",
        ["Mês", *CITIES, "Vila A", "Vila K"],
        ["01-2024", *["120"] * 10, "10"],
    ),
    *make_sheet_rows("cesta_basica_T_2022_a.xls", ["sem dados"]),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("sheets")
    data_dir = write_inputs(
        tmp_dir, fuel_sheet_rows=FUEL_SHEETS, basket_sheet_rows=BASKET_SHEETS
    )
    return lambda job: job(spark, data_dir)


def test_audit_reports_first_matching_rejection_reason(run):
    assert collect_sorted_rows(
        run(fuel.fuel_sheet_audit),
        "tipo_dados",
        "data_inicio",
        "header_row",
        "outcome",
        "data_rows",
    ) == [
        ("outro", FIRST, None, "unknown_type", 0),
        ("resumo", None, 0, "no_period", 0),
        ("resumo", DECEMBER, 0, "accepted", 1),
        ("resumo", FIRST, 1, "accepted", 3),
        ("resumo", SECOND, 0, "accepted", 1),
        ("resumo", THIRD, 0, "accepted", 0),
        ("revendas", FIRST, None, "no_header", 0),
    ]


def test_reordered_header_is_distinct_schema_with_no_missing_columns(run):
    assert collect_sorted_rows(run(fuel.fuel_schema_drift)) == [
        ("resumo", "ESTADO||VALOR GNV", 3, 1, 1, DECEMBER, DECEMBER, False, 4, 1),
        ("resumo", "|".join(HEADER[::-1]), 5, 1, 0, THIRD, THIRD, False, 0, 0),
        ("resumo", "|".join(HEADER), 5, 2, 4, FIRST, SECOND, True, 0, 0),
    ]


def test_fill_rates_include_rows_from_files_missing_the_column(run):
    assert collect_sorted_rows(run(fuel.fuel_column_catalog).drop("tipo_dados")) == [
        ("ESTADO", 4, 5, 100.0, True, False, False),
        ("MUNICÍPIO", 3, 4, 80.0, True, False, False),
        (PRICE_COLUMN, 3, 4, 80.0, False, True, False),
        ("PRODUTO", 3, 4, 80.0, False, False, False),
        ("REGIÃO", 3, 3, 60.0, False, False, False),
        ("VALOR GNV", 1, 0, 0.0, False, True, True),
    ]


def test_coverage_counts_distinct_municipality_names_and_excludes_empty_files(run):
    coverage_rows = collect_sorted_rows(run(fuel.fuel_coverage_summary))
    assert coverage_rows == [
        ("resumo", 5, 3, DECEMBER, date(2023, 1, 14), 3, "2022,2023", 2, 2)
    ]


def test_product_catalog_flags_unmapped_product_name(run):
    assert collect_sorted_rows(run(fuel.fuel_product_catalog)) == [
        ("GASOLINA ADITIVADA", 1, FIRST, FIRST, "gasolina_aditivada", True),
        ("GASOLINA COMUM", 2, FIRST, SECOND, "gasolina", True),
        ("ÁLCOOL", 1, FIRST, FIRST, "álcool", False),
    ]


def test_family_index_skips_null_locations_and_keeps_groups_without_prices(run):
    unpriced_stats = (1, 0, *[None] * 5)
    assert collect_sorted_rows(run(fuel.fuel_family_regional_index)) == [
        ("etanol", 2023, 1, "ESTADO", "BETA", *unpriced_stats),
        ("etanol", 2023, 1, "REGIÃO", "NORTE", *unpriced_stats),
        ("gasolina", 2023, 1, "ESTADO", "ALFA", 3, 3, 6.0, 6.0, 4.0, 8.0, 2.0),
        (
            "gasolina",
            2023,
            1,
            "REGIÃO",
            "NORTE",
            2,
            2,
            5.0,
            5.0,
            4.0,
            6.0,
            approx(2**0.5),
        ),
        ("outro", 2022, 12, "ESTADO", "ALFA", *unpriced_stats),
    ]


def test_year_over_year_change_is_null_when_previous_year_is_missing(run):
    assert collect_sorted_rows(run(basket.basket_year_stats)) == [
        (2020, 100.0, 100.0, 100.0, 0.0, 10, 10, None),
        (2021, 120.0, 110.0, 210.0, 31.62, 10, 10, approx(20)),
        (2024, 110.0, 10.0, 120.0, 33.17, 11, 10, None),
    ]


def test_first_row_costs_use_first_row_even_when_sparse(run):
    costs_df = run(basket.basket_first_row_costs).filter(
        "ano = 2020 OR cidade = 'Vila A'"
    )
    assert collect_sorted_rows(
        costs_df,
        "ano",
        "cidade",
        "valor_cesta_basica",
        "periodo",
        "linha_origem",
        "col_idx",
    ) == [
        (2020, "Vila A", 90.0, "Jan-Dez 2020", 0, 1),
        (2021, "Vila A", 110.0, "Jan-Dez 2021", 0, 1),
        (2024, "Vila A", 10.0, "Jan-Dez 2024", 0, 11),
        (2024, "Vila A", 120.0, "Jan-Dez 2024", 0, 1),
    ]


def test_city_ranking_breaks_cost_ties_by_name(run):
    ranking_df = run(basket.basket_city_ranking)
    assert collect_sorted_rows(
        ranking_df,
        "posicao",
        "cidade",
        "media_historica",
        "entre_mais_caras",
        "entre_mais_baratas",
    ) == [
        (1, "Vila J", 143.33, True, False),
        *[
            (rank, f"Vila {letter}", 110.0, True, False)
            for rank, letter in enumerate("BCDE", 2)
        ],
        *[
            (rank, f"Vila {letter}", 110.0, False, True)
            for rank, letter in enumerate("FGHI", 6)
        ],
        (10, "Vila A", 85.0, False, True),
    ]


def test_city_year_matrix_averages_and_reports_duplicate_years(run):
    assert collect_sorted_rows(
        run(basket.basket_city_year_matrix).filter(
            "cidade IN ('Vila A', 'Vila J', 'Vila K')"
        )
    ) == [
        ("Vila A", None, None, 100.0, 110.0, None, None, 65.0, None, 1),
        ("Vila J", None, None, 100.0, 210.0, None, None, 120.0, None, 0),
    ]


def test_monthly_series_includes_sparse_rows_and_only_valid_months_of_file_year(run):
    assert collect_sorted_rows(
        run(basket.basket_monthly_series).filter("ano = 2020 AND cidade <= 'Vila C'")
    ) == [
        ("Vila A", 2020, 1, 100.0, 90.0, 110.0, 2),
        *[(city, 2020, 2, 100.0, 100.0, 100.0, 1) for city in CITIES[:3]],
    ]


def test_first_values_are_classified_as_numeric_text_or_null(run):
    first_values_df = run(basket.basket_column_first_values).filter(
        "ano = 2020 AND col_idx <= 4 OR cidade = 'Vila K'"
    )
    assert collect_sorted_rows(
        first_values_df, "col_idx", "row_idx", "valor_texto", "tipo", "valor"
    ) == [
        (1, 1, "90", "numerico", 90.0),
        (2, 1, "612,40", "texto", None),
        (3, 1, "-5", "numerico", -5.0),
        (4, 2, "100", "numerico", 100.0),
        (12, None, None, "nulo", None),
    ]


def test_missing_years_are_detected_per_survey(run):
    assert collect_sorted_rows(run(basket.basket_missing_years)) == [
        ("S", 2022, 2020, 2024),
        ("S", 2023, 2020, 2024),
    ]


def test_duplicate_logs_count_as_one_run(spark, tmp_path):
    complete_log = {
        "inicio_coleta": "2024-01-31T23:59:00",
        "fim_coleta": "2024-02-01T00:00:30.5",
        "sucessos": 2,
        "falhas": 1,
    }
    complete_log["arquivos_coletados"] = [{"tamanho_kb": 1.5}, {"tamanho_kb": None}]
    partial_logs = [
        {"inicio_coleta": "2024-01-02T08:00:00", "sucessos": 1},
        {"inicio_coleta": "2024-02-02T08:00:00"},
        {},
    ]
    logs = [
        (log_id, "run.json", json.dumps(log))
        for log_id, log in enumerate([complete_log, complete_log, *partial_logs])
    ]
    assert collect_sorted_rows(
        basket.collection_success_monthly(
            spark, write_inputs(tmp_path, collection_logs=logs)
        )
    ) == [
        (date(2024, 1, 1), 2, 1, 3, 1, 1.5, 75.0, 90.5),
        (date(2024, 2, 1), 1, 0, 0, 0, 0.0, None, None),
    ]
