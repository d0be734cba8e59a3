"""Training examples and time-based splits for predicting a borrower's next payment state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from caderneta.credit.ledger import (
    CLOSING_DATE,
    days_late_as_of,
    is_paid_by,
    with_borrower_at_quarter_end,
)
from caderneta.credit.migration import with_next_state
from caderneta.credit.states import RISK_STATES, payment_states
from caderneta.functions.dates import (
    get_quarter_start,
    quarter_end,
    truncate_to_quarter,
    shift_months,
)
from caderneta.functions.numbers import positive_or_null

EXAMPLE_KEY = ("borrower_id", "quarter_start")
FEATURES = (
    "instalment_count",
    "due_reais",
    "paid_share",
    "unpaid_share",
    "late_mean",
    "income",
    "dependants",
    "age",
    "burden",
)

# Columns that `compute_quarter_totals` adds to the payment states.
CUTOFF_TOTALS = ("cents_by_cutoff", "open_at_cutoff", "days_late")

EXPANDING, SLIDING = "expanding", "sliding"
SLIDING_MONTHS = 18


def build_quarter_features(
    instalments: DataFrame, borrowers: DataFrame, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Build one row per borrower and quarter with municipality_id, payment_state, next_state and the features.

    Features are point-in-time correct as of the quarter's last day: instalments paid later count as unpaid,
    and the borrower record is the version in effect on that day.
    """
    return build_features_from_totals(
        compute_quarter_totals(instalments, as_of), borrowers
    )


def compute_quarter_totals(
    instalments: DataFrame, as_of: date = CLOSING_DATE, is_current: bool = False
) -> DataFrame:
    """Return `payment_states` with quarter-end totals of cents paid, unpaid instalments and days late."""
    cutoff = quarter_end(truncate_to_quarter("due_on"))
    cutoff_metrics = {
        "cents_by_cutoff": when(is_paid_by(cutoff), col("paid_cents")).otherwise(0),
        "open_at_cutoff": (~is_paid_by(cutoff)).cast("int"),
        "days_late": days_late_as_of(cutoff),
    }
    return payment_states(
        instalments, as_of, also_sum=cutoff_metrics, is_current=is_current
    )


def build_features_from_totals(totals: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Build the quarterly features from the output of `compute_quarter_totals` and the borrower records."""
    borrower_columns = ("municipality_id", "monthly_income", "dependants", "birth_date")
    return (
        with_borrower_at_quarter_end(totals, borrowers, *borrower_columns)
        .transform(with_next_state)
        .withColumn("income", positive_or_null(col("monthly_income")))
        .selectExpr(
            *EXAMPLE_KEY,
            "municipality_id",
            "payment_state",
            "next_state",
            "instalment_count",
            "due_cents / 100 AS due_reais",
            "cents_by_cutoff / due_cents AS paid_share",
            "open_at_cutoff / instalment_count AS unpaid_share",
            "days_late / instalment_count AS late_mean",
            "income",
            "dependants",
            "year(quarter_start) - year(birth_date) AS age",
            "due_reais / income AS burden",
        )
    )


def first_test_quarter(as_of: date = CLOSING_DATE) -> date:
    """Return the first quarter of the holdout set, whose labels come from the last six months."""
    return shift_months(get_quarter_start(as_of), -6)


def build_labelled_examples(
    features: DataFrame, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Keep feature rows whose next state is one of `RISK_STATES` and add the label and split columns."""
    split = when(col("quarter_start") >= first_test_quarter(as_of), "test").otherwise(
        "train"
    )
    labelled = features.filter(col("next_state").isin(*RISK_STATES))
    return labelled.withColumns({"label": col("next_state"), "split": split}).drop(
        "payment_state", "next_state"
    )


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold that validates on one quarter and trains on earlier ones, from `fit_from` if set."""

    scheme: str
    number: int
    validate_on: date
    fit_from: date | None

    def fits(self) -> Column:
        is_before_validation = col("quarter_start") < self.validate_on
        return (
            is_before_validation & (col("quarter_start") >= self.fit_from)
            if self.fit_from
            else is_before_validation
        )

    def validates(self) -> Column:
        return col("quarter_start") == self.validate_on


def build_folds(scheme: str, as_of: date = CLOSING_DATE, count: int = 4) -> list[Fold]:
    """Build folds that validate on the last `count` quarters before the holdout set, oldest first."""
    if scheme not in (EXPANDING, SLIDING):
        raise ValueError(f"scheme must be '{EXPANDING}' or '{SLIDING}', not '{scheme}'")
    validation_quarters = [
        shift_months(first_test_quarter(as_of), -3 * offset)
        for offset in range(count, 0, -1)
    ]
    return [
        Fold(
            scheme,
            number,
            quarter,
            shift_months(quarter, -SLIDING_MONTHS) if scheme == SLIDING else None,
        )
        for number, quarter in enumerate(validation_quarters, 1)
    ]


def assign_folds(examples: DataFrame, folds: list[Fold]) -> DataFrame:
    """Return one row for each example in each fold, with the role 'fit' or 'validate'."""
    fold_roles = [
        struct(
            lit(fold.scheme).alias("scheme"),
            lit(fold.number).alias("fold"),
            when(fold.validates(), "validate")
            .when(fold.fits(), "fit")
            .alias("fold_role"),
        )
        for fold in folds
    ]
    assignments = examples.select(*EXAMPLE_KEY, inline(array(*fold_roles))).filter(
        "fold_role IS NOT NULL"
    )
    return assignments.select("scheme", "fold", *EXAMPLE_KEY, "fold_role")
