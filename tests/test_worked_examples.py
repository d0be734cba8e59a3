"""Tests of tie, gap and null handling in each metric, using small inputs and hand-calculated expected values."""

from datetime import date, datetime

import pytest

from caderneta.credit import migration
from caderneta.operators.execution import create_local_table
from caderneta.prices.quotes import cross_site_outliers
from caderneta.quality.scraping import check_freshness
from tests.support import collect_sorted_rows

Q1, Q2, Q3 = (date(2024, month, 1) for month in (1, 4, 7))
VILA = [(1, "Vila", "AA", "Alfa", "Norte")]


@pytest.fixture
def states(spark):
    """Quarterly payment states. Borrower 3 has no Q2 record and therefore no transitions."""
    rows = [
        (1, Q1, 1),
        (1, Q2, 1),
        (1, Q3, 5),
        (2, Q1, 1),
        (2, Q2, 2),
        (2, Q3, 1),
        (3, Q1, 1),
        (3, Q3, 1),
    ]
    rows += [(4, Q2, 1), (4, Q3, 1)]
    return create_local_table(
        spark, rows, "borrower_id bigint, quarter_start date, payment_state int"
    )


@pytest.fixture
def april_was_high(spark):
    return create_local_table(spark, [(Q2, "high")], "month_start date, regime string")


def test_transition_matrices(states):
    assert collect_sorted_rows(
        migration.compute_transition_matrices(
            migration.count_quarterly_transitions(states)
        )
    ) == [
        *[("2024-Q1", 1, 1, 1, 0.5), ("2024-Q1", 1, 2, 1, 0.5)],
        *[
            ("2024-Q2", 1, 1, 1, 0.5),
            ("2024-Q2", 1, 5, 1, 0.5),
            ("2024-Q2", 2, 1, 1, 1.0),
        ],
        *[
            ("all", 1, 1, 2, 0.5),
            ("all", 1, 2, 1, 0.25),
            ("all", 1, 5, 1, 0.25),
            ("all", 2, 1, 1, 1.0),
        ],
    ]


def test_transition_uses_regime_of_destination_quarter(states, april_was_high):
    assert collect_sorted_rows(
        migration.compute_matrices_by_regime(
            migration.count_quarterly_transitions(states), april_was_high
        )
    ) == [
        *[("high", 1, 1, 1, 0.5, 1.0), ("high", 1, 2, 1, 0.5, 2.0)],
        *[
            ("unknown", 1, 1, 1, 0.5, 1.0),
            ("unknown", 1, 5, 1, 0.5, 2.0),
            ("unknown", 2, 1, 1, 1.0, 1.0),
        ],
    ]


def test_projection_treats_state_without_outgoing_transitions_as_absorbing(
    states, april_was_high
):
    projection_df = migration.project_state_distribution(
        migration.count_quarterly_transitions(states), april_was_high, steps=1
    )
    assert collect_sorted_rows(
        projection_df.filter("step = 1 AND share > 0"),
        "scenario",
        "payment_state",
        "share",
    ) == [
        *[("all", 1, 0.375), ("all", 2, 0.1875), ("all", 5, 0.4375)],
        *[("high", 1, 0.375), ("high", 2, 0.375), ("high", 5, 0.25)],
        *[("low", 1, 0.75), ("low", 5, 0.25)],
    ]


def test_expected_loss_is_null_for_state_without_outgoing_transitions(spark, states):
    exposures_df = create_local_table(
        spark,
        [(1, 100.0), (2, 80.0), (3, 0.0), (4, 8.0)],
        "borrower_id bigint, exposure double",
    )
    losses_df = migration.expected_loss(
        states, exposures_df, create_local_table(spark, [(0.5,)], "lgd double"), Q3
    )
    assert collect_sorted_rows(losses_df, "borrower_id", "expected_loss") == [
        (1, None),
        (2, 10.0),
        (3, 0.0),
        (4, 1.0),
    ]


def test_outlier_requires_three_sites_and_deviation_above_25_percent(spark):
    prices = [
        (1, "a", 8.0),
        (1, "b", 10.0),
        (1, "c", 4.0),
        (1, "c", 6.0),
        (2, "a", 1.0),
        (2, "b", 9.0),
    ]
    history_df = create_local_table(
        spark, prices, "municipality_id bigint, site string, price double"
    )
    outliers_df = cross_site_outliers(
        history_df.selectExpr(
            "*", "'agua' AS item_code", "DATE '2024-01-01' AS month_start"
        )
    )
    assert collect_sorted_rows(
        outliers_df, "site", "site_price", "consensus", "deviation"
    ) == [("c", 5.0, 8.0, -0.375)]


def test_source_is_stale_when_age_exceeds_cadence_or_no_quotes_received(table):
    def make_quote_row(site: str, observed_day: int, received_day: int) -> tuple:
        return (
            1,
            site,
            "Vila",
            "AA",
            "etanol",
            "1",
            datetime(2024, 1, observed_day),
            datetime(2024, 1, received_day),
        )

    quotes_df = table(
        "price_quotes",
        [
            make_quote_row("a", 3, 3),
            make_quote_row("b", 2, 2),
            make_quote_row("b", 9, 11),
            make_quote_row("c", 9, 11),
        ],
    )
    actual = collect_sorted_rows(
        check_freshness(quotes_df, date(2024, 1, 10)),
        "site",
        "age_days",
        "is_stale",
        "months_covered",
    )
    assert actual == [("a", 7, False, 1), ("b", 8, True, 1), ("c", None, True, 0)]
