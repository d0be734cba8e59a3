"""Recovery rates and loss given default (LGD) for loans in debt collection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, datediff, desc, expr, lit

from caderneta.credit.ledger import compute_exposure, with_borrower_as_of
from caderneta.functions.numbers import positive_or_null
from caderneta.operators.execution import materialize
from caderneta.operators.ordering import number_rows


def _get_defaulted_loans(loans: DataFrame) -> DataFrame:
    """Return defaulted loans with the recovered amount; `counted_cents` clamps it to [0, default_cents]."""
    return loans.filter("default_on IS NOT NULL AND default_cents > 0").selectExpr(
        "*",
        "zeroifnull(aggregate(recoveries.cents, 0L, (total, cents) -> total + zeroifnull(cents))) AS recovered_cents",
        "least(greatest(recovered_cents, 0), default_cents) AS counted_cents",
        "counted_cents / default_cents AS recovery_rate",
    )


def find_defaults_without_amount(loans: DataFrame) -> DataFrame:
    """Return defaulted loans for which no recovery rate can be computed, with the reason."""
    return loans.filter(
        "default_on IS NOT NULL AND zeroifnull(default_cents) <= 0"
    ).selectExpr(
        "*",
        "if(default_cents IS NULL, 'amount_missing', 'amount_not_positive') AS reason",
    )


def build_recovery_dataset(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Build one row per defaulted loan with its recovery rate, LGD, and loan and borrower features."""
    day_before_default = date_sub("default_on", 1)
    return with_borrower_as_of(
        _get_defaulted_loans(loans), day_before_default, borrowers, "monthly_income"
    ).select(
        "loan_id",
        "borrower_id",
        "default_on",
        "default_cents",
        "recovered_cents",
        "recovery_rate",
        (1 - col("recovery_rate")).alias("lgd"),
        "contacts",
        "agreement",
        "product_kind",
        datediff("default_on", "purchased_on").alias("days_to_default"),
        positive_or_null(col("monthly_income")).alias("income"),
    )


def simulate_defaults(
    loans: DataFrame, instalments: DataFrame, as_of: date
) -> DataFrame:
    """Return the loans active on `as_of` as if they defaulted that day on their full outstanding balance."""
    active_loans = loans.filter(
        f"purchased_on <= DATE '{as_of}' AND (default_on <= DATE '{as_of}') IS NOT TRUE"
    )
    null_columns = {
        name: lit(None).cast(loans.schema[name].dataType)
        for name in ("contacts", "agreement", "recoveries")
    }
    default_columns = {
        "default_on": lit(as_of),
        "default_cents": expr("bigint(round(exposure * 100))"),
    }
    outstanding_loans = active_loans.join(
        compute_exposure(instalments, as_of, "loan_id").filter("exposure > 0"),
        "loan_id",
    )
    return outstanding_loans.withColumns(default_columns | null_columns).drop(
        "exposure"
    )


def rank_for_collection(open_defaults: DataFrame) -> DataFrame:
    """Estimate remaining recovery and loss from predicted_rate, and rank by that recovery (priority 1 is highest)."""
    estimates = open_defaults.selectExpr(
        *(
            "loan_id",
            "borrower_id",
            "default_cents",
            "recovered_cents",
            "recovery_rate",
            "predicted_rate",
        ),
        "greatest(bigint(round(predicted_rate * default_cents)) - recovered_cents, 0) AS expected_cents",
        "default_cents - recovered_cents - expected_cents AS loss_cents",
    )
    ranked = number_rows(
        materialize(estimates), [desc("expected_cents"), col("loan_id")]
    )
    return ranked.select(*estimates.columns, col("row_no").alias("priority"))


def recovery_by_segment(loans: DataFrame) -> DataFrame:
    """Compute amount-weighted and unweighted recovery rates by agreement type, by product kind and overall."""
    segments_sql = "stack(3, 'agreement', agreement, 'product_kind', product_kind, 'all', 'all') AS (dimension, segment)"
    return (
        _get_defaulted_loans(loans)
        .selectExpr("default_cents", "counted_cents", "recovery_rate", segments_sql)
        .fillna({"segment": "unknown"})
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("loan_count"),
            F.sum("default_cents").alias("default_cents"),
            F.sum("counted_cents").alias("recovered_cents"),
            expr("sum(counted_cents) / sum(default_cents) AS recovery_rate"),
            expr("1 - sum(counted_cents) / sum(default_cents) AS lgd"),
            avg("recovery_rate").alias("mean_rate"),
        )
    )


def compute_overall_loss_given_default(loans: DataFrame) -> DataFrame:
    """Return the amount-weighted portfolio LGD as a single row and column; null if there are no defaults."""
    return _get_defaulted_loans(loans).selectExpr(
        "1 - sum(counted_cents) / sum(default_cents) AS lgd"
    )
