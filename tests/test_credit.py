from datetime import date, datetime, timedelta

import pytest

from caderneta.credit import examples, jobs, states
from caderneta.plain_sql import build_standalone_sql
from caderneta.plans.jobs import internal_refresh_45_days
from tests.support import Stopped, assert_same_rows, collect_sorted_rows, run_sql

DUE_DATE = date(2024, 3, 10)
POSTED_AT = datetime(2024, 6, 1)
UNPAID = (None, None)


def make_loan_instalments(borrower_id: int, payments: list[tuple]) -> list[tuple]:
    """Build 100-cent instalment rows for a single-loan borrower from (days late, cents paid) pairs."""
    return [
        (
            100 * borrower_id + seq,
            borrower_id,
            borrower_id,
            seq,
            DUE_DATE,
            100,
            cents and DUE_DATE + timedelta(days=days_late),
            cents,
            POSTED_AT,
        )
        for seq, (days_late, cents) in enumerate(payments, 1)
    ]


def test_payment_states_at_threshold_boundaries(table):
    cases = [
        ([(5, 100)] * 9 + [(31, 100)], 1),
        ([(6, 100)] * 8 + [(0, 100)] * 2, 2),
        ([(30, 100)] * 7 + [(0, 100)] * 3, 0),
        ([(0, 100)] * 3 + [UNPAID] * 2, 3),
        ([(0, 100)] * 4 + [UNPAID] * 2, 4),
        ([UNPAID, (0, 100), UNPAID], 4),
        ([(0, 100), UNPAID], 4),
        ([(0, 70)], 4),
        ([(0, 30)], 4),
        ([(0, 29)], 5),
        ([UNPAID] * 3, 5),
    ]
    ledger_df = table(
        "instalments",
        [
            row
            for borrower_id, (payments, _) in enumerate(cases)
            for row in make_loan_instalments(borrower_id, payments)
        ],
    )
    actual = collect_sorted_rows(
        states.payment_states(ledger_df), "borrower_id", "payment_state"
    )
    assert actual == [
        (borrower_id, state) for borrower_id, (_, state) in enumerate(cases)
    ]


def test_state_thresholds_are_configurable(table):
    ledger_df = table("instalments", make_loan_instalments(1, [(8, 100)]))
    assert (
        states.payment_states(ledger_df, rules=states.StateThresholds(grace_days=10))
        .first()
        .payment_state
        == 1
    )


def test_features_exclude_data_after_quarter_end(table):
    ledger_df = table("instalments", make_loan_instalments(1, [(21, 100), (22, 100)]))
    borrower_versions = [
        {
            "borrower_id": 1,
            "updated_at": datetime(2024, 3, 31, 23, 59),
            "monthly_income": 10.0,
        },
        {"borrower_id": 1, "updated_at": datetime(2024, 4, 1), "monthly_income": 99.0},
    ]
    features_df = examples.build_quarter_features(
        ledger_df, table("borrowers", borrower_versions)
    )
    assert collect_sorted_rows(
        features_df, "paid_share", "late_mean", "income", "burden"
    ) == [(0.5, 21.0, 10.0, 0.2)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stress_history_matches_point_in_time_recomputation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history_df = jobs.financial_stress_history(spark, data_dir)
    for quarter in ("2023-04-01", "2024-04-01", "2025-04-01"):
        received_quotes_sql = f"FROM main.price_quotes WHERE date_trunc('quarter', received_at) <= '{quarter}'"
        quarter_filter = f"quarter_start = '{quarter}'"
        query = f"WITH price_quotes AS ({received_quotes_sql}) FROM ({build_standalone_sql('quarterly_stress')}) WHERE {quarter_filter}"
        assert_same_rows(
            history_df.filter(quarter_filter), expected := run_sql(query, data_dir)
        )
    assert expected["stress"].null_count < expected.num_rows


def test_folds_shift_with_as_of_date():
    folds = examples.build_folds(examples.SLIDING, as_of=date(2024, 12, 31), count=2)
    assert [(fold.fit_from, fold.validate_on) for fold in folds] == [
        (date(2022, 4, 1), date(2023, 10, 1)),
        (date(2022, 7, 1), date(2024, 1, 1)),
    ]


def test_defaults_without_an_amount_are_quarantined(spark, awkward_dir, out_dir, store):
    jobs.recovery_dataset(spark, awkward_dir, out_dir)
    expected_sql = "SELECT loan_id FROM loans WHERE default_on IS NOT NULL AND coalesce(default_cents, 0) <= 0"
    assert_same_rows(
        store.read("recovery_quarantine").select("loan_id"),
        run_sql(expected_sql, awkward_dir),
    )


def test_restarted_refresh_matches_uninterrupted_run(
    spark, awkward_dir, out_dir, store, stop_at_commit
):
    stop_at_commit("borrowers_current", occurrence=2)
    with pytest.raises(Stopped):
        internal_refresh_45_days(spark, awkward_dir, out_dir)
    expected = run_sql(build_standalone_sql("internal_refresh_45_days"), awkward_dir)
    assert_same_rows(internal_refresh_45_days(spark, awkward_dir, out_dir), expected)
    borrowers_sql = """SELECT DISTINCT ON (borrower_id) * FROM borrowers WHERE updated_at < '2025-08-01'
                   ORDER BY updated_at DESC"""
    stored_df = store.read("borrowers_current").drop("first_version", "key_range")
    assert_same_rows(stored_df, run_sql(borrowers_sql, awkward_dir))
    new_loan_count = len(
        run_sql(
            "FROM loans WHERE purchased_on BETWEEN '2025-06-17' AND '2025-07-31'",
            awkward_dir,
        )
    )
    report_df = store.read("refresh_report")
    assert collect_sorted_rows(
        report_df.filter("table_name = 'loans'"), "inserted", "updated"
    ) == [(new_loan_count, 0)]


def test_refresh_catches_up_after_missed_runs(spark, awkward_dir, out_dir):
    internal_refresh_45_days(spark, awkward_dir, out_dir, as_of=date(2023, 7, 1))
    current_df = internal_refresh_45_days(spark, awkward_dir, out_dir).drop(
        "merge_action"
    )
    assert_same_rows(
        current_df,
        run_sql(
            build_standalone_sql("internal_refresh_45_days"), awkward_dir
        ).drop_columns("merge_action"),
    )
    with pytest.raises(ValueError, match="already reaches 2025-07-31"):
        internal_refresh_45_days(spark, awkward_dir, out_dir, as_of=date(2024, 1, 1))
