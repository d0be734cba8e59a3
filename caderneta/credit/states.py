"""Payment states: each borrower's quarterly payment behaviour, classified from punctual to total default.

1  punctual          nearly all instalments paid within a few days
2  late but paying   most instalments paid up to a month late, with interest
3  early abandonment paid the first one to three instalments of a loan, then stopped
4  partial default   a substantial part of the amount due was paid
5  total default     little or nothing was paid
0  unclassified; still included in the output
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit, when

from caderneta.credit.ledger import CLOSING_DATE, get_due_instalments
from caderneta.functions.dates import truncate_to_quarter
from caderneta.operators.execution import materialize

ALL_STATES = (0, 1, 2, 3, 4, 5)
RISK_STATES = (1, 2, 3, 4, 5)
DEFAULT_STATES = (4, 5)

# Lower bounds of the score bands for states 2 to 5.
BAND_EDGES = (0.2, 0.4, 0.6, 0.8)


@dataclass(frozen=True)
class StateThresholds:
    """Thresholds for classifying payment states. Shares are integer percentages, so comparisons are exact."""

    grace_days: int = 5
    late_days: int = 30
    punctual_percent: int = 90
    late_percent: int = 70
    partial_default_percent: int = 70
    total_default_percent: int = 30
    abandoned_after_at_most: int = 3
    abandoned_unpaid_at_least: int = 2


def score_band(score: Column) -> Column:
    """Bucket a risk score in [0, 1] into states 1 to 5, using equal-width bands with inclusive lower bounds."""
    return when(
        score.between(0, 1),
        sum(((score >= edge).cast("int") for edge in BAND_EDGES), lit(1)),
    )


def payment_states(
    instalments: DataFrame,
    as_of: date = CLOSING_DATE,
    rules: StateThresholds = StateThresholds(),
    also_sum: Mapping[str, Column] | None = None,
    is_current: bool = False,
) -> DataFrame:
    """Compute the instalment count, amounts and payment_state per borrower and quarter with instalments due.

    `also_sum` maps output names to extra instalment expressions to sum in the same pass. Every step uses
    partial aggregation, so large loans or borrowers do not cause skew. Set `is_current` if the ledger is
    already deduplicated to the latest version of each instalment.
    """
    is_paid_sql = "(paid_on IS NOT NULL AND paid_cents > 0)"
    days_late_sql = "datediff(paid_on, due_on)"
    measures = {
        "instalment_count": lit(1),
        "due_cents": col("due_cents"),
        "paid_cents": expr(f"if({is_paid_sql}, paid_cents, 0)"),
        "unpaid": expr(f"if({is_paid_sql}, 0, 1)"),
        "punctual": expr(
            f"if({is_paid_sql} AND {days_late_sql} <= {rules.grace_days}, 1, 0)"
        ),
        "late": expr(
            f"if({is_paid_sql} AND {days_late_sql} BETWEEN {rules.grace_days + 1} AND {rules.late_days}, 1, 0)"
        ),
        **(also_sum or {}),
    }
    # Encode a loan's paid instalment numbers as a bitmask; numbers outside 1..abandoned_after_at_most set bit 0.
    instalment_bit_sql = f"shiftleft(1L, if(instalment_no BETWEEN 1 AND {rules.abandoned_after_at_most}, instalment_no, 0))"
    loan_quarters = materialize(
        get_due_instalments(instalments, as_of, is_current)
        .groupBy(
            "loan_id",
            "borrower_id",
            truncate_to_quarter("due_on").alias("quarter_start"),
        )
        .agg(
            *[F.sum(measure).alias(name) for name, measure in measures.items()],
            expr(f"bit_or(if({is_paid_sql}, {instalment_bit_sql}, 0)) AS paid_numbers"),
        )
    )
    abandonment_masks = [
        2 ** (paid_count + 1) - 2
        for paid_count in range(1, rules.abandoned_after_at_most + 1)
    ]
    stopped_paying = F.sum("unpaid") >= rules.abandoned_unpaid_at_least
    abandoned_loans = (
        loan_quarters.groupBy("loan_id")
        .agg(
            (bit_or("paid_numbers").isin(abandonment_masks) & stopped_paying).alias(
                "is_abandoned"
            )
        )
        .filter("is_abandoned")
    )
    has_abandonment = expr("bool_or(is_abandoned AND unpaid > 0) AS abandons")
    state_sql = f"""CASE WHEN abandons THEN 3
                     WHEN 100 * paid_cents < {rules.total_default_percent} * due_cents THEN 5
                     WHEN 100 * paid_cents <= {rules.partial_default_percent} * due_cents THEN 4
                     WHEN 100 * late > {rules.late_percent} * instalment_count THEN 2
                     WHEN 100 * punctual >= {rules.punctual_percent} * instalment_count THEN 1
                     ELSE 0 END"""
    return (
        loan_quarters.join(abandoned_loans, "loan_id", "left")
        .groupBy("borrower_id", "quarter_start")
        .agg(*[F.sum(name).alias(name) for name in measures], has_abandonment)
        .withColumn("payment_state", expr(state_sql))
        .drop("unpaid", "punctual", "late", "abandons")
    )


def compute_prevalence(states: DataFrame) -> DataFrame:
    """Compute each state's share of borrowers and of the amount due, per quarter."""
    quarter_window = Window.partitionBy("quarter_start")
    return (
        states.groupBy("quarter_start", "payment_state")
        .agg(count("*").alias("borrower_count"), F.sum("due_cents").alias("due_cents"))
        .withColumns(
            {
                "borrower_share": col("borrower_count")
                / F.sum("borrower_count").over(quarter_window),
                "due_share": col("due_cents") / F.sum("due_cents").over(quarter_window),
            }
        )
    )
