"""Current and point-in-time views of the payment ledger and the borrower table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from caderneta.operators.versions import (
    join_as_of_day,
    join_as_of_quarter,
    latest_versions,
)

# Default reporting cutoff date for jobs.
CLOSING_DATE = date(2025, 6, 30)


def get_latest_instalments(instalments: DataFrame) -> DataFrame:
    """Return the latest version of each instalment, so corrections and reversals supersede earlier postings."""
    return latest_versions(instalments, "instalment_id", "recorded_at")


def build_instalment_history(instalments: DataFrame) -> DataFrame:
    """Add the dates on which each instalment version was recorded and replaced, for point-in-time queries.

    is_first flags an instalment's earliest version, whose schedule is treated as known from the purchase date.
    """
    version_window = Window.partitionBy("instalment_id").orderBy("recorded_at")
    return instalments.withColumns(
        {
            "recorded_on": to_date("recorded_at"),
            "replaced_on": to_date(lead("recorded_at").over(version_window)),
            "is_first": lag("recorded_at").over(version_window).isNull(),
        }
    )


def get_due_instalments(
    instalments: DataFrame, as_of: date, is_current: bool = False
) -> DataFrame:
    """Return the current instalments with a positive amount that were due by `as_of`.

    Set `is_current` if the input has only one version per instalment, to skip the deduplication shuffle.
    """
    latest_instalments = (
        instalments if is_current else get_latest_instalments(instalments)
    )
    return latest_instalments.filter(f"due_cents > 0 AND due_on <= DATE '{as_of}'")


def is_paid_by(as_of: Column | date) -> Column:
    """Return whether any payment was received for an instalment by `as_of`; never null."""
    return coalesce((col("paid_cents") > 0) & (col("paid_on") <= as_of), lit(False))


def days_late_as_of(as_of: Column) -> Column:
    """Return days past due at the payment date, or at `as_of` if still unpaid then, floored at 0."""
    end_date = when(is_paid_by(as_of), col("paid_on")).otherwise(as_of)
    return greatest(datediff(end_date, "due_on"), lit(0))


def compute_exposure(
    instalments: DataFrame, as_of: date, group_key: str = "borrower_id"
) -> DataFrame:
    """Compute the outstanding balance in reais per borrower or loan on `as_of`, including future instalments."""
    received_cents = when(is_paid_by(as_of), col("paid_cents")).otherwise(0)
    outstanding_cents = greatest(col("due_cents") - received_cents, lit(0))
    return (
        get_latest_instalments(instalments)
        .groupBy(group_key)
        .agg((F.sum(outstanding_cents) / 100).alias("exposure"))
    )


def with_borrower_as_of(
    loans: DataFrame, as_of: Column, borrowers: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from the borrower record in effect at the end of day `as_of`; null if none existed yet."""
    record = {"_record": struct("updated_at", *columns)}
    joined = join_as_of_day(
        loans, "loan_id", as_of, borrowers, to_date("updated_at"), "borrower_id", record
    )
    return joined.select(*loans.columns, *[f"_record.{name}" for name in columns])


def with_borrower_at_quarter_end(
    quarters: DataFrame, borrowers: DataFrame, *columns: str
) -> DataFrame:
    """Add borrower `columns` as of quarter end to a table with one row per borrower and quarter_start."""
    record = struct("updated_at", *columns)
    joined = join_as_of_quarter(
        quarters, borrowers, "updated_at", "borrower_id", record, "_record"
    )
    return joined.select(*quarters.columns, *[f"_record.{name}" for name in columns])
