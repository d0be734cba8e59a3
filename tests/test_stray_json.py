"""Tests that a JSON element of the wrong type does not invalidate its siblings, using synthetic malformed payloads."""

from datetime import datetime

from caderneta.basket import logs
from caderneta.macro import revenue, series
from tests.support import collect_sorted_rows

NOON = datetime(2024, 2, 1, 12)


def test_revenue_parsing_keeps_valid_elements_and_quarantines_invalid_ones(table):
    table_json = '[{"h":1},["a","b","T","d","7","2020"],3,["short"]]'
    records_json = '[{"ano":2021,"uf":"AA"},5]'
    payloads = [
        (1, "revenue_table", NOON, table_json),
        (2, "revenue_records", NOON, records_json),
    ]
    payloads.append((3, "revenue_table", NOON, "["))
    parsed = revenue.parse_revenue(table("macro_payloads", payloads))
    assert collect_sorted_rows(
        revenue.state_revenue(parsed), "ano", "uf", "valor_texto"
    ) == [(2020, None, "7"), (2021, "AA", None)]
    assert collect_sorted_rows(
        revenue.malformed_revenue(parsed), "payload_id", "position", "reason"
    ) == [
        (1, 2, "unreadable_element"),
        (1, 3, "no_value"),
        (2, 1, "unreadable_element"),
        (3, None, "malformed_payload"),
    ]


def test_series_parsing_keeps_first_map_despite_malformed_siblings(table):
    response_json = '[7,{"resultados":[{"series":[{"serie":{"202401":"0.5"}},"x"],"classificacoes":[1]},"y",{"series":[2]}]}]'
    entries = series.parse_series_entries(
        table("macro_payloads", [(1, "series", NOON, response_json)])
    )
    assert collect_sorted_rows(
        series.valid_observations(entries), "periodo", "localidade", "valor"
    ) == [("202401", "Brasil", 0.5)]
    assert collect_sorted_rows(entries, "reason") == [
        (None,),
        *[("unreadable_element",)] * 3,
    ]


def test_log_parsing_counts_all_array_elements_and_requires_single_json_object(table):
    mixed_types_json = '{"arquivos_coletados":[{"tamanho_kb":2.5},"x"],"erros":[1,{}]}'
    trailing_data_json = '{"sucessos":1},"x":{"y":2}'
    parsed = logs.parse_logs(
        table(
            "collection_logs",
            [(1, "a", mixed_types_json), (2, "b", trailing_data_json)],
        )
    )
    assert collect_sorted_rows(
        logs.summarize_runs(parsed), "log_id", "arquivos", "erros", "tamanho_kb"
    ) == [(1, 2, 2, 2.5)]
    assert collect_sorted_rows(
        logs.extract_collected_files(parsed), "log_id", "tamanho_kb"
    ) == [(1, 2.5)]
    rejected = collect_sorted_rows(
        logs.find_malformed_logs(parsed), "log_id", "position", "reason"
    )
    assert rejected == [(1, 1, "unreadable_element"), (2, None, "malformed")]
