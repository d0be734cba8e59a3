"""Tests of the borrower and risk score jobs, using synthetic records and hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from caderneta.credit import jobs as credit
from caderneta.functions.dates import shift_months
from caderneta.monitoring import jobs as monitoring
from caderneta.quality.jobs import borrower_top_values
from caderneta.sources.tables import read_table
from tests.support import collect_sorted_rows, write_inputs

MARCH = datetime(2024, 3, 31, 23)
APRIL = datetime(2024, 4, 1)
NEXT_MARCH = datetime(2025, 3, 1)


def make_score_row(
    record_id: int,
    scored_at: datetime,
    score: float | None,
    outcome: int | None,
    **features: float
) -> tuple:
    return (
        record_id,
        record_id,
        record_id,
        "champion",
        scored_at,
        scored_at,
        score,
        outcome,
        features,
    )


def make_instalments(
    borrower_id: int,
    first_due: date,
    days_late: list[int | None],
    amount_cents: int = 100,
) -> list[tuple]:
    """Build monthly instalment rows for one loan, each paid in full after its `days_late` delay (None means unpaid)."""
    rows = []
    for month_offset, days in enumerate(days_late):
        due_on = shift_months(first_due, month_offset)
        payment = (
            (None, None) if days is None else (due_on + timedelta(days), amount_cents)
        )
        rows.append(
            (
                100 * borrower_id + month_offset,
                borrower_id,
                borrower_id,
                month_offset + 1,
                due_on,
                amount_cents,
                *payment,
                NEXT_MARCH,
            )
        )
    return rows


@pytest.fixture(scope="module")
def graded_dir(tmp_path_factory) -> str:
    """Input directory with five valid labelled scores, one duplicate, one out-of-range score and one out-of-range outcome."""
    labelled_scores = [
        (MARCH, 0.2, 2),
        (MARCH, 0.6, 2),
        (MARCH, 0.6, 4),
        (MARCH, 1.0, 4),
        (APRIL, 0.0, 1),
    ]
    score_rows = [
        make_score_row(record_id, *fields)
        for record_id, fields in enumerate(
            [*labelled_scores, (APRIL, 1.5, 1), (APRIL, 0.5, 9)]
        )
    ]
    return write_inputs(
        tmp_path_factory.mktemp("graded"), model_scores=[*score_rows, score_rows[0]]
    )


def test_boundary_score_is_assigned_to_higher_band(spark, graded_dir):
    assert collect_sorted_rows(
        monitoring.score_confusion_matrix(spark, graded_dir).drop("model_name")
    ) == [
        *[(None, 3, 1, 1.0), (1, None, 1, 0.5), (1, 1, 1, 0.5)],
        *[(2, 2, 1, 0.5), (2, 4, 1, 0.5), (4, 4, 1, 0.5), (4, 5, 1, 0.5)],
    ]


def test_class_metrics_are_null_when_denominator_is_zero(spark, graded_dir):
    assert collect_sorted_rows(
        monitoring.score_class_metrics(spark, graded_dir).drop("model_name")
    ) == [
        (1, 1, 1, 1, 1.0, 1.0, 1.0),
        (2, 2, 1, 1, 1.0, 0.5, approx(2 / 3)),
        (3, 0, 0, 0, None, None, None),
        (4, 2, 2, 1, 0.5, 0.5, 0.5),
        (5, 0, 1, 0, 0.0, None, 0.0),
    ]


def test_auc_counts_tied_pair_as_half(spark, graded_dir):
    auc_rows = collect_sorted_rows(
        monitoring.score_auc(spark, graded_dir).drop("model_name")
    )
    assert auc_rows == [
        ("2024-03", 2, 2, 3.5 / 4),
        ("2024-04", 0, 1, None),
        ("all", 2, 3, approx(5.5 / 6)),
    ]


def test_drift_for_shifted_constant_and_missing_features(spark, tmp_path):
    score_rows = [
        make_score_row(value, MARCH, None, None, income=value, age=30, days_late=0)
        for value in range(1, 11)
    ]
    score_rows += [
        make_score_row(100 + i, NEXT_MARCH, None, None, income=value, age=30)
        for i, value in enumerate([9, 9, 10, 50])
    ]
    data_dir = write_inputs(tmp_path, model_scores=score_rows)
    # Eight bin proportions drop from 0.1 to the 0.0001 floor, and two rise to 0.5.
    expected_psi = 8 * (0.0001 - 0.1) * math.log(0.001) + 2 * 0.4 * math.log(5)
    assert collect_sorted_rows(monitoring.input_drift_psi(spark, data_dir)) == [
        *[
            ("age", 10, 4, 0.0, False),
            ("days_late", 10, 0, None, False),
            ("debt_ratio", 0, 0, None, False),
        ],
        ("income", 10, 4, approx(expected_psi), True),
    ]
    critical_value = approx(1.358 * 0.35**0.5)
    assert collect_sorted_rows(
        monitoring.input_drift_ks(spark, data_dir),
        "feature",
        "ks",
        "critical",
        "drifted",
    ) == [
        *[
            ("age", 0.0, critical_value, False),
            ("days_late", None, None, False),
            ("debt_ratio", None, None, False),
        ],
        ("income", approx(0.8), critical_value, False),
    ]


def test_state_prevalence_by_borrower_count_and_amount(spark, tmp_path):
    start = date(2024, 1, 1)
    instalments = [
        *make_instalments(1, start, [5]),
        *make_instalments(2, start, [-3]),
        *make_instalments(3, start, [31], 200),
    ]
    instalments += [*make_instalments(4, start, [None], 400), instalments[0]]
    shares = collect_sorted_rows(
        credit.state_prevalence(spark, write_inputs(tmp_path, instalments=instalments))
    )
    assert shares == [
        (start, 0, 1, 200, 0.25, 0.25),
        (start, 1, 2, 200, 0.5, 0.25),
        (start, 5, 1, 400, 0.25, 0.5),
    ]


def test_five_day_delay_resets_late_streak_and_unpaid_instalment_ages_to_cutoff_date(
    spark, tmp_path
):
    instalments = [
        *make_instalments(1, date(2025, 2, 1), [6, 10, 10, 5, None]),
        *make_instalments(2, date(2025, 6, 1), [-2, None]),
    ]
    weighted_days_late = (29 + 0.7 * 5 + 0.49 * 10 + 0.343 * 10 + 0.2401 * 6) / (
        1 + 0.7 + 0.49 + 0.343 + 0.2401
    )
    assert collect_sorted_rows(
        credit.payment_trajectory_features(
            spark, write_inputs(tmp_path, instalments=instalments)
        )
    ) == [
        (1, 5, 29, 5, 10, approx(weighted_days_late), 1, 3),
        (2, 1, 0, None, None, 0.0, 0, 0),
    ]


def test_sliding_fold_trains_on_previous_six_quarters(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        instalments=make_instalments(1, date(2022, 1, 1), [0] * 42),
        borrowers=[],
    )
    last_fold_df = credit.temporal_folds(spark, data_dir).filter("fold = 4")
    quarters = [
        shift_months(date(2022, 1, 1), 3 * quarter_offset)
        for quarter_offset in range(10)
    ]
    assert collect_sorted_rows(
        last_fold_df, "scheme", "fold_role", "quarter_start"
    ) == [
        *[("expanding", "fit", quarter) for quarter in quarters],
        ("expanding", "validate", date(2024, 7, 1)),
        *[("sliding", "fit", quarter) for quarter in quarters[4:]],
        ("sliding", "validate", date(2024, 7, 1)),
    ]


def test_top_values_break_ties_lexicographically_and_report_percent_of_all_rows(
    spark, tmp_path
):
    sex_values = ["m", "m", "m", "f", "F", "", None, None]
    borrowers = [
        {"borrower_id": borrower_id, "sex": sex}
        for borrower_id, sex in enumerate(sex_values)
    ]
    borrowers[0]["updated_at"] = APRIL
    assert collect_sorted_rows(
        borrower_top_values(spark, write_inputs(tmp_path, borrowers=borrowers))
    ) == [
        *[("sex", 1, "m", 3, 37.5), ("sex", 2, "", 1, 12.5), ("sex", 3, "F", 1, 12.5)],
        ("updated_at", 1, "2024-04-01 00:00:00.000000", 1, 12.5),
    ]
