"""Small synthetic input tables with low-cardinality values, producing many ties, boundary values, nulls and hot keys."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.support import make_sheet_rows, write_inputs

STATES = [
    ("AA", "Água Alta", "Norte"),
    ("BB", "Beira", "Norte"),
    ("CC", "Campo", "Sul"),
    ("DD", "Duna", "Leste"),
]
CITIES = [
    "São João",
    "Sao Joao",
    "Olho-d'Água",
    "Itaquara",
    "Itaquera",
    "Vila Nova",
    "Porto Açu",
]
EDGE_TIMES = [time(0), time(2, 30), time(12), time(23, 59, 59, 999999)]
EDGE_DAYS = [
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 16),
    date(2025, 6, 17),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 7, 31),
    date(2025, 8, 1),
]
EDGE_CASE_PRICES = [
    "R$\xa01.234,56",
    "nan",
    "5.4d",
    "-3,10",
    "0",
    "0,00",
    "1e2",
    ".5",
    "5.",
    "+7",
    "1,2,3",
    "-",
    "",
    None,
]


def _random_timestamp(rng: Random) -> datetime:
    return datetime.combine(rng.choice(EDGE_DAYS), rng.choice(EDGE_TIMES))


def _random_skewed_id(rng: Random, max_id: int) -> int:
    """Return a random id from 1 to `max_id`, skewed so that id 1 has a probability of at least 1/3."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _random_price(rng: Random) -> str | None:
    return rng.choice(
        EDGE_CASE_PRICES
        if rng.random() < 0.15
        else ["5,00", "5.00", "R$ 5,10", "4", "6,25", "50"]
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _generate_municipalities(rng: Random) -> list[tuple]:
    locations = [
        *product(STATES, CITIES),
        (STATES[0], "Cidade 1"),
        (STATES[2], "Cidade 2"),
    ]
    coordinates = [(rng.uniform(-30, 0), rng.uniform(-70, -35)) for _ in range(18)] + [
        (None, -50.0)
    ]
    return [
        (municipality_id, city, *state, *rng.choice(coordinates))
        for municipality_id, (state, city) in enumerate(locations, 1)
    ]


def _generate_fuel_sheet_rows(rng: Random) -> list[tuple]:
    column_generators = {
        "ESTADO": lambda: rng.choice(["ÁGUA ALTA", "BEIRA", "beira", "", None]),
        "REGIÃO": lambda: rng.choice(["NORTE", "SUL", None]),
        " MUNICÍPIO:": lambda: rng.choice([*CITIES, None]),
        "PRODUTO": lambda: rng.choice(
            [
                "GASOLINA COMUM",
                "ETANOL",
                "ÓLEO DIESEL S10",
                "ÁLCOOL / X",
                "",
                "GNV ",
                None,
            ]
        ),
        "PREÇO\xa0MÉDIO\nREVENDA": lambda: _random_price(rng),
        "PREÇO MÉDIO REVENDA*": lambda: _random_price(rng),
        "PREÇO DE REVENDA": lambda: _random_price(rng),
        "VALOR POR UF": lambda: _random_price(rng),
        "Posto": lambda: "x",
        None: lambda: rng.choice(["note", None]),
    }
    periods = [
        "2023-01-01_2023-01-07",
        "2023-01-29_2023-02-04",
        "2024-12-30_2025-01-05",
        "2023-02-30_2023-03-04",
        "x",
    ]
    rows = []
    for kind, period, suffix in product(
        ["resumo", "RESUMO_revendas", "Revenda", "anexo"], periods, range(3)
    ):
        header = rng.sample(list(column_generators), rng.choice([2, 8, 9, 10]))
        data_rows = [
            [column_generators[name]() for name in header][: rng.randint(0, 30)]
            for _ in range(rng.choice([0, 5, 40]))
        ]
        title_rows = [["Pesquisa por estado"], [" UF "], []][: rng.randint(0, 3)]
        rows += make_sheet_rows(
            f"{kind}_{period}_{suffix}.xlsx",
            *title_rows,
            header,
            *data_rows,
            [None, None],
            header,
        )
    return rows


def _generate_basket_sheet_rows(rng: Random) -> list[tuple]:
    column_names = [f"Cidade {i}" for i in range(12)] + [
        " Cidade 1 ",
        "Unnamed: 3",
        "Xá",
        None,
    ]
    edge_case_values = [
        "612,40",
        "-",
        "n/d",
        "0",
        "10000",
        "-1",
        "+5",
        "7.",
        " 600.005\xa0",
        None,
    ]
    rows = []
    for survey, year, suffix in product("abc", (2017, 2019, 2020, 2023, 2025), "xy"):
        num_columns = rng.choice([8, 12, 14, 14])
        month_labels = [
            f"01-{year}",
            f" 02-{year} ",
            f"02-{year}",
            f"13-{year}",
            f"03-{year - 1}",
            None,
        ]
        data_rows = [
            [
                label,
                *[
                    rng.choice(
                        edge_case_values
                        if rng.random() < 0.2
                        else ["600.01", "600.02", "599"]
                    )
                    for _ in range(14)
                ],
            ]
            for label in month_labels
        ]
        prefix = rng.choice(["cesta_basica"] * 9 + ["Cesta_basica"])
        header = ["Mês", *rng.sample(column_names, num_columns)]
        rows += make_sheet_rows(
            f"{prefix}_{survey}_{year}_01{year}_12{year}{suffix}.xls",
            ["Custo"],
            header,
            *data_rows,
            [],
        )
    return rows


def _generate_macro_payloads(rng: Random) -> list[tuple]:
    months = [
        f"{year}{month:02d}" for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    edge_case_values = ["...", "-", "", None, "nan", " 0,5 ", "1e3", "0"]

    def make_result(location: str | None) -> dict:
        def make_value() -> str:
            return "3" if location == "Duna" else f"{rng.randint(-3, 9) / 10}"

        series = {
            month: rng.choice(edge_case_values) if rng.random() < 0.1 else make_value()
            for month in [*months, "202313", "total"]
            if month != "202407" and rng.random() < 0.5
        }
        classifications = [{"categoria": {"nome": location}}] if location else []
        return {
            "classificacoes": classifications,
            "series": [{"serie": series}, {"serie": {"202301": "99"}}],
        }

    payloads = [
        ("series", text)
        for text in (
            None,
            "[]",
            '{"variavel": "IPCA"}',
            '[{"resultados": [{"series": [',
        )
    ]
    for _ in range(24):
        locations = rng.sample([None, "Água Alta", "Beira", "Duna", "Itaquara (AA)"], 4)
        item = {
            "variavel": rng.choice(["IPCA", "Desemprego", None]),
            "resultados": [make_result(location) for location in locations],
        }
        payloads.append(("series", json.dumps([item, {}])))
    revenue_rows = [
        ["h"] * 6,
        ["e", "1", "Beira", "u", "5", "2021"],
        ["e", "1", None, "u", "5", "21"],
        ["e", "...", "x"],
    ]
    revenue_records = [
        {"ano": 2021, "uf": "AA", "valor_milhoes": 1, "fonte": "f"},
        {"uf": "AA"},
        {},
    ]
    payloads += [
        ("revenue_table", json.dumps(revenue_rows)),
        ("revenue_records", json.dumps(revenue_records)),
    ] * 2
    return [
        (payload_id, feed, _random_timestamp(rng), text)
        for payload_id, (feed, text) in enumerate(payloads)
    ]


def _generate_source_pages(rng: Random) -> list[tuple]:
    def make_html_row() -> str:
        location = rng.choice([*CITIES, "OLHO-D'ÁGUA", "Xá"]) + rng.choice(
            [" (AA)", "&nbsp;(BB)", "", " (aa)"]
        )
        overall_index = rng.choice(["0,800", "0,700", "0,600", "0,599", "1,001", "-"])
        return "<tr>" + "".join(
            f"<td>{cell}</td>"
            for cell in (
                f"{rng.randint(0, 3)} º",
                location,
                overall_index,
                *["0,500"] * 3,
            )
        )

    header = "<tr><th>Ranking IDHM</th></tr>"
    templates = [
        f"<table>{header}{{}}</table>",
        "<TABLE>{}</TABLE>",
        "<div>{}</div>",
        "<!-- <p>{} -->",
    ]
    pages = [
        rng.choice(templates).format(
            "".join(make_html_row() + "</tr>" for _ in range(6))
        )
        for _ in range(40)
    ]
    return [
        (
            page_id,
            f"https://site.example/{_random_skewed_id(rng, 3)}",
            _random_timestamp(rng),
            rng.choice([200] * 8 + [503, None]),
            page,
        )
        for page_id, page in enumerate([*pages, None, ""])
    ]


def _generate_price_quotes(rng: Random) -> list[tuple]:
    city_variants = [
        *CITIES,
        "SÃO JOÃO",
        "olho d agua",
        "Itaquira",
        "Vila Novo",
        "Porto",
        "?",
        None,
    ]
    items = [
        "gasolina",
        "cesta_basica",
        "aluguel",
        "agua",
        "glp",
        "energia",
        "transporte",
        "outro",
    ]
    rows = [
        (
            quote_id,
            f"site-{_random_skewed_id(rng, 5)}",
            "Vila Nova" if rng.random() < 0.4 else rng.choice(city_variants),
            rng.choice(["AA"] * 6 + [" aa", "CC", "ZZ", "??", None]),
            items[_random_skewed_id(rng, len(items)) - 1],
            _random_price(rng),
            _random_timestamp(rng) if rng.random() < 0.97 else None,
            _random_timestamp(rng),
        )
        for quote_id in range(3000)
    ]
    return _with_duplicates(rng, rows)


def _generate_borrowers(rng: Random) -> list[tuple]:
    versions = sorted(
        {(_random_skewed_id(rng, 25), _random_timestamp(rng)) for _ in range(120)}
    )
    rows = [
        (
            *version,
            rng.choice([date(2020, 1, 1), None]),
            rng.choice([1, 6, 20, 25, 999, None]),
            rng.choice([date(1980, 12, 31), date(2000, 1, 1), None]),
            rng.choice(["F", "M", "unknown", "", None]),
            rng.choice(["autônomo", "Autônomo", "autônomo "]),
            rng.choice([1500.0, 700.5, 90000.0, 0.0, -1.0, None]),
            rng.choice([0, 2, None]),
            None,
        )
        for version in versions
    ]
    return _with_duplicates(rng, rows)


def _generate_loans(rng: Random) -> list[tuple]:
    def make_recoveries() -> list[dict] | None:
        amounts = [rng.choice([300, 300, -900, None]) for _ in range(rng.randint(0, 4))]
        entries = [{"received_on": None, "cents": cents} for cents in amounts]
        return rng.choice([entries, entries, None])

    return [
        (
            loan_id,
            _random_skewed_id(rng, 30),
            rng.choice(EDGE_DAYS),
            rng.choice(["duravel", "superfluo", "Duravel", "unknown", None]),
            rng.choice([10000, 0, None]),
            6,
            rng.choice([*EDGE_DAYS, None]),
            rng.choice([1000, 500, 0, None]),
            rng.choice([0, 3, None]),
            rng.choice(["desconto", "all", None]),
            make_recoveries(),
        )
        for loan_id in rng.sample(range(1000), 150)
    ]


def _generate_instalments(rng: Random, loans: list[tuple]) -> list[tuple]:
    rows = []
    ids = iter(rng.sample(range(10_000), 10_000))
    for loan_id, borrower_id, *_ in loans:
        first_due = date(2025, 6, 30) - timedelta(days=30 * rng.randint(2, 28))
        paid_count = rng.choice([0, 1, 2, 3, 4, 9, 9, 9])
        payment_delays = rng.choice([[-2, 5], [6, 30], [5, 6, 6, 6, 31]])
        for instalment_number in range(1, 8):
            instalment_id = next(ids)
            due_on = first_due + timedelta(days=30 * instalment_number)
            for recorded_at in sorted(
                {_random_timestamp(rng) for _ in range(rng.randint(1, 3))}
            ):
                paid_on = due_on + timedelta(days=rng.choice(payment_delays))
                payment = (paid_on, rng.choice([1000] * 6 + [700, 300, 1050]))
                if instalment_number > paid_count:
                    payment = rng.choice(
                        [(None, None), (paid_on, 0), (None, 1000), (paid_on, None)]
                    )
                due_cents = rng.choice([1000] * 20 + [0, -5])
                rows.append(
                    (
                        instalment_id,
                        loan_id,
                        borrower_id,
                        instalment_number,
                        due_on,
                        due_cents,
                        *payment,
                        recorded_at,
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_model_scores(rng: Random) -> list[tuple]:
    def make_features() -> dict | None:
        income = rng.choice([-1.0, 0.0, 1e-9, 1500.0, 1500.0001, 1e12, None])
        features = {
            "income": income,
            "debt_ratio": rng.random(),
            "days_late": 0.0,
            "age": None,
        }
        return features if rng.random() < 0.9 else None

    rows = [
        (
            score_id,
            _random_skewed_id(rng, 60),
            _random_skewed_id(rng, 30),
            rng.choice(
                ["champion", "champion", "challenger", "challenger", "Champion"]
            ),
            _random_timestamp(rng),
            _random_timestamp(rng),
            rng.choice(
                [
                    0.0,
                    0.2,
                    0.4,
                    0.6,
                    0.600001,
                    0.8,
                    1.0,
                    rng.random(),
                    rng.random(),
                    1.25,
                    -1.0,
                    None,
                ]
            ),
            rng.choice([1, 2, 3, 4, 5, 5, 0, None]),
            make_features(),
        )
        for score_id in range(1500)
    ]
    return _with_duplicates(rng, rows)


def _generate_collection_logs(rng: Random) -> list[tuple]:
    def make_log() -> str:
        files = [
            {"ano": rng.choice([2020, None]), "tamanho_kb": rng.choice([8.25, 9, None])}
            for _ in range(2)
        ]
        fields = {
            "total_periodos": rng.choice([0, 2, 3]),
            "sucessos": rng.choice([0, 2]),
            "falhas": rng.choice([0, 1]),
            "arquivos_coletados": files,
            "erros": ["falha"][: rng.randint(0, 1)],
            "inicio_coleta": rng.choice([_random_timestamp(rng).isoformat(), "ontem"]),
            "fim_coleta": _random_timestamp(rng).isoformat(),
        }
        return json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.9},
            indent=1,
        )

    complete_logs = [make_log() for _ in range(40)]
    truncated_logs = [
        complete_logs[0][:length] for length in range(len(complete_logs[0]))
    ]
    texts = [
        *_with_duplicates(rng, complete_logs),
        *truncated_logs,
        None,
        "{}",
        "[]",
        "null",
        "{} {}",
        "{'falhas': 1}",
    ]
    return [(log_id, "coleta.json", text) for log_id, text in enumerate(texts)]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    loans = _generate_loans(rng)
    return write_inputs(
        output_dir,
        municipalities=_generate_municipalities(rng),
        fuel_sheet_rows=_generate_fuel_sheet_rows(rng),
        basket_sheet_rows=_generate_basket_sheet_rows(rng),
        collection_logs=_generate_collection_logs(rng),
        macro_payloads=_generate_macro_payloads(rng),
        source_pages=_generate_source_pages(rng),
        price_quotes=_generate_price_quotes(rng),
        borrowers=_generate_borrowers(rng),
        loans=loans,
        instalments=_generate_instalments(rng, loans),
        model_scores=_generate_model_scores(rng),
    )
