from datetime import date, datetime
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat, size, transform

from caderneta.functions import dates, html, numbers, text
from caderneta.functions.documents import parse_json
from caderneta.functions.entities import decode_entities
from caderneta.operators.execution import create_local_table


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_local_table(spark, zip(cases), f"given {input_type}")
        results = (
            input_df.select(column_fn(F.col("given"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_sheet_prices_allow_signs_and_exponents_but_not_thousands_separators(check):
    valid_cases = {
        "R$\xa05,49 ": 5.49,
        "5.49": 5.49,
        "0": 0.0,
        "-1,5": -1.5,
        "1e2": 100.0,
        ".5": 0.5,
    }
    valid_cases |= {"1e100": 1e100, "1" + "0" * 300: 1e300}
    invalid_inputs = [
        "1.234,56",
        "nan",
        "Infinity",
        "5.4d",
        "-",
        "",
        "1e999",
        "9" * 400,
        "٣",
        None,
    ]
    check(numbers.parse_sheet_price, valid_cases | dict.fromkeys(invalid_inputs))


def test_quoted_prices_allow_thousands_separators_but_must_be_positive(check):
    valid_cases = {"R$ 1.234,56": 1234.56, "5.49": 5.49, "1.234": 1.234, "0,05\n": 0.05}
    check(
        numbers.parse_quoted_price,
        valid_cases
        | dict.fromkeys(["0,00", "-3,10", "1e2", "5,", "1,2,3", "nan", None]),
    )


def test_title_case_capitalizes_after_any_non_letter(check):
    check(
        text.title_case,
        {
            "OLHO-D'ÁGUA": "Olho-D'Água",
            "são joão 2a": "São João 2A",
            "": "",
            None: None,
        },
    )


def test_name_normalization_ignores_case_accents_and_punctuation(check):
    decomposed = "São João"
    check(
        text.fold_name,
        {
            " são--JOÃO ": "SAO JOAO",
            decomposed: "SAO JOAO",
            "Nguyễn": "NGUYEN",
            "?!": "",
        },
    )


def test_strip_removes_unicode_whitespace(check):
    check(text.strip, {"\xa0\t a b \n": "a b", "　": ""})


def test_timestamps_are_formatted_with_microsecond_precision(check):
    cases = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000",
        datetime(2024, 1, 1, 0, 0, 0, 120000): "2024-01-01 00:00:00.120000",
    }
    check(dates.format_microseconds, cases, "timestamp_ntz")


def test_month_arithmetic_handles_year_boundaries():
    assert dates.shift_months(date(2025, 1, 31), -18) == date(2023, 7, 1)
    assert dates.get_quarter_start(date(2024, 12, 31)) == date(2024, 10, 1)


def test_json_must_be_well_formed_and_match_top_level_type(check):
    valid_cases = {
        ' [{"n": 1}] ': [{"n": 1}],
        "[]": [],
        '[{"n": "x"}, {"n": 2}]': [{"n": None}, {"n": 2}],
    }
    invalid_inputs = [
        '{"n": 1}',
        '[{"n": 1}',
        '[{"n": 1.',
        '[{"n": 1}] x',
        "[{'n': 1}]",
        '[{"n": NaN}]',
        "",
        None,
    ]
    valid_cases['[5, {"n": 1}, [{"n": 2}], "x"]'] = [None, {"n": 1}, None, None]
    invalid_inputs += ['[],"x":[]', "[],[]", "[]]", '[],"complete":true}']
    check(
        lambda document: parse_json(document, "array<struct<n: int>>"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_resolve_url_matches_urljoin(check):
    base_url = "https://site.example/a/b/list.html?page=2"
    hrefs = [
        "x.xlsx",
        "./x",
        "../x",
        "../../../x",
        "/x/./y/../z",
        "//other.example/x",
        "?q=1",
        "#top",
        "x/..",
        "",
    ]
    hrefs += ["x?to=../y", "ftp://files.example/x"]
    check(
        lambda href: html.resolve_url(lit(base_url), href),
        {href: urljoin(base_url, href) for href in hrefs},
    )
    check(
        lambda href: html.resolve_url(lit("https://site.example"), href),
        {"x": "https://site.example/x"},
    )


def test_entities_are_decoded_once(check):
    cases = {
        "<b>d&#x27;A</b>&nbsp;": "d'A",
        "&amp;lt; 1 &ordm;": "&lt; 1 º",
        "a < b & c": "a < b & c",
        "&apos;": "'",
    }
    check(html.plain_text, cases)


def test_decode_entities_matches_html_unescape(check):
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}x" for name in html5] + [
        f"&#{code};&#X{code:x} &#00{code}" for code in code_points
    ]
    texts += [
        "12 &ordm",
        "&#x110000;&amp;",
        "&notit; &nosuch; &; &# &#x; &&amp;lt;&",
        "",
    ]
    check(decode_entities, {text: unescape(text) for text in texts})


def test_extracts_many_tables_despite_unmatched_end_tags(spark):
    page = concat(
        lit("</table>x"), repeat(lit("<table>a<table>b</table>c</table>d"), 20_000)
    )
    tables = spark.range(1).select(html.tables(page)).first()[0]
    assert tables == ["<table>a</table>c", "<table>b"] * 20_000


def test_tags_in_comments_scripts_and_attributes_are_ignored(check):
    page = """<!DOCTYPE html><P title="<i>"><!-- <del> --><script>a <b && "<u>"</script></p><p><br/><!-- <s>"""
    check(
        lambda col: html.extract_opening_tag_names(
            html.strip_comments_and_scripts(col)
        ),
        {page: ["p", "script", "br"]},
    )


def test_nested_table_rows_are_excluded_from_parent_table(check):
    page = "<table><tr><td>a<table><tr><td>inner</table></td><td>b<tr><th>c</table><td>loose"

    def extract_cell_texts(table):
        return transform(
            html.table_rows(table), lambda cells: transform(cells, html.plain_text)
        )

    check(
        lambda col: transform(html.tables(col), extract_cell_texts),
        {page: [[["a", "b"], ["c"]], [["inner"]]]},
    )


def test_very_long_pages_do_not_cause_stack_overflow(spark):
    page = concat(
        lit("<table><tr>"),
        repeat(lit("<td><i x='1'>1</i></td>"), 50_000),
        lit("<a href=z>"),
    )
    array_cols = (
        html.table_rows(html.tables(page)[0])[0],
        html.extract_plain_cell_runs(page)[0],
        html.anchors(page),
    )
    sizes_df = spark.range(1).select(*map(size, array_cols))
    assert tuple(sizes_df.first()) == (50_000, 50_000, 1)
