"""Tests for physical plan properties that matter at scale but are not visible in results on small inputs."""

import re

import pytest

from caderneta.basket.coverage import missing_years
from caderneta.credit.ledger import CLOSING_DATE, compute_exposure
from caderneta.fuel import sheets
from caderneta.fuel.links import harvest_links
from caderneta.macro.development import (
    top_ranked_municipalities,
    development_from_pages,
)
from caderneta.macro.series import current_values
from caderneta.operators.ordering import top_k
from caderneta.sources.tables import read_table
from tests.support import get_final_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda table, step: get_final_plan(
        step(read_table(spark, awkward_dir, table))
    )


def test_small_header_table_is_broadcast_without_shuffling_sheet_rows(plan_of):
    plan = plan_of(
        "fuel_sheet_rows",
        lambda df: sheets.consolidate_cities(sheets.locate_headers(df)),
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of("instalments", lambda df: top_k(df, ["borrower_id"], ["due_on"], 6))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_top_ranked_municipalities_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        "source_pages",
        lambda pages: top_ranked_municipalities(development_from_pages(pages)),
    )


@pytest.mark.parametrize(
    ("table", "step", "unread"),
    [
        ("basket_sheet_rows", missing_years, "cells"),
        ("instalments", lambda df: compute_exposure(df, CLOSING_DATE), "instalment_no"),
    ],
)
def test_unused_columns_are_pruned(plan_of, table, step, unread):
    assert f"{unread}#" not in plan_of(table, step)


@pytest.mark.parametrize(
    ("table", "step", "pushed"),
    [
        ("source_pages", harvest_links, "EqualTo(http_status,200)"),
        ("source_pages", development_from_pages, "EqualTo(http_status,200)"),
        ("macro_payloads", current_values, "EqualTo(feed,series)"),
    ],
)
def test_document_parsing_pushes_down_filters_and_avoids_python_udfs(
    plan_of, table, step, pushed
):
    plan = plan_of(table, step)
    assert pushed in plan and not re.search("EvalPython|InArrow|InPandas", plan)
