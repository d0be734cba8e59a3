import inspect
from datetime import date

import pytest

from caderneta import cli
from caderneta.catalog import discover_jobs
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_docstring():
    assert [
        name for name, job in discover_jobs().items() if not inspect.getdoc(job)
    ] == []


def test_option_types_are_inferred_from_defaults():
    arguments = "basket_collection_backlog --data-dir d --monthly --as-of 2024-02-03 --first-year 2020".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.monthly, options.as_of) == (True, date(2024, 2, 3))
    assert (options.first_year, options.last_year) == (2020, 2025)


def test_job_prints_and_stores_result(tiny_dir, out_dir, store, capsys):
    cli.main(
        [
            "hdi_top_municipalities",
            "--data-dir",
            tiny_dir,
            "--out-dir",
            out_dir,
            "--count",
            "2",
        ]
    )
    assert "ranking_nacional" in capsys.readouterr().out
    assert collect_sorted_rows(store.read("hdi_top_municipalities"), "posicao") == [
        (1,),
        (2,),
    ]


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["borrower_profile_report", "--data-dir", str(tmp_path)])
    assert "input table 'borrowers' is missing" in capsys.readouterr().err
