"""Credit jobs. Input tables are read from `data_dir` and any output tables are written to `out_dir`.

Jobs that accept `reuse_dir` reuse the table that `payment_states` wrote there, unless it is stale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.credit import (
    behaviour,
    context,
    examples,
    ledger,
    migration,
    recovery,
    states,
)
from caderneta.credit.ledger import CLOSING_DATE
from caderneta.functions.dates import get_quarter_start
from caderneta.macro import regimes, series
from caderneta.operators.execution import run_concurrently, materialize
from caderneta.sources.reuse import CachedTable
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table, read_tables


def _states_table(as_of: date) -> CachedTable:
    return CachedTable("payment_states", ("instalments",), str(as_of))


def _load_states(
    spark: SparkSession, data_dir: str, as_of: date, reuse_dir: str | None = None
) -> DataFrame:
    return _states_table(as_of).stored_or(
        spark,
        data_dir,
        reuse_dir,
        lambda: states.payment_states(
            read_table(spark, data_dir, "instalments"), as_of
        ),
    )


def _load_transitions_and_regimes(
    spark: SparkSession, data_dir: str, as_of: date, reuse_dir: str | None
) -> list[DataFrame]:
    payloads = read_table(spark, data_dir, "macro_payloads")
    return run_concurrently(
        lambda: migration.count_quarterly_transitions(
            _load_states(spark, data_dir, as_of, reuse_dir)
        ),
        lambda: materialize(regimes.monthly_regimes(series.current_values(payloads))),
    )


def _load_examples(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    features = examples.build_quarter_features(
        *read_tables(spark, data_dir, "instalments", "borrowers"), as_of
    )
    return examples.build_labelled_examples(features, as_of).drop("municipality_id")


def payment_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Label each borrower and quarter with a payment state, from on-time payment to total default."""
    table = _states_table(as_of)
    tag = table.tag(spark, data_dir, out_dir)
    return Store(spark, out_dir).write(
        table.name, _load_states(spark, data_dir, as_of), tag=tag
    )


def state_prevalence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Compute each payment state's share of borrowers and of the amount due, per quarter."""
    return states.compute_prevalence(_load_states(spark, data_dir, as_of, reuse_dir))


def state_transition_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Compute the empirical payment state transition matrix, per quarter and overall."""
    return migration.compute_transition_matrices(
        migration.count_quarterly_transitions(
            _load_states(spark, data_dir, as_of, reuse_dir)
        )
    )


def state_transitions_by_regime(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Compare the transition matrices under high and low inflation with the overall matrix."""
    return migration.compute_matrices_by_regime(
        *_load_transitions_and_regimes(spark, data_dir, as_of, reuse_dir)
    )


def state_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    steps: int = 8,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Project the portfolio's payment state distribution, overall and under sustained high or low inflation."""
    return migration.project_state_distribution(
        *_load_transitions_and_regimes(spark, data_dir, as_of, reuse_dir), steps
    )


def recovery_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a curated dataset of defaulted loans with recovery rate, loss given default and collection features."""
    loans, borrowers = read_tables(spark, data_dir, "loans", "borrowers")
    output_tables = Store(spark, out_dir).write_all(
        {
            "recoveries": recovery.build_recovery_dataset(loans, borrowers),
            "recovery_quarantine": recovery.find_defaults_without_amount(loans),
        }
    )
    return output_tables["recoveries"]


def recovery_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recovery rate and loss given default by agreement type, by product type and overall."""
    return recovery.recovery_by_segment(read_table(spark, data_dir, "loans"))


def expected_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Compute the expected credit loss per borrower for the quarter after `as_of`."""
    instalments, loans = read_tables(spark, data_dir, "instalments", "loans")
    state_history, exposures = run_concurrently(
        lambda: materialize(
            _load_states(spark, data_dir, as_of, reuse_dir).select(
                *examples.EXAMPLE_KEY, "payment_state"
            )
        ),
        lambda: materialize(ledger.compute_exposure(instalments, as_of)),
    )
    loss_given_default = recovery.compute_overall_loss_given_default(loans)
    return migration.expected_loss(
        state_history, exposures, loss_given_default, get_quarter_start(as_of)
    )


def payment_behaviour_features(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Build payment behaviour features per borrower: amount volatility, partial payments and delinquency trend."""
    return behaviour.payment_behaviour(
        read_table(spark, data_dir, "instalments"), as_of
    )


def payment_trajectory_features(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Build a fixed-length summary of each borrower's instalments: latest delays, momentum and streaks."""
    return behaviour.payment_trajectory(
        read_table(spark, data_dir, "instalments"), as_of
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each purchase as of its purchase date."""
    return behaviour.purchase_features(
        *read_tables(spark, data_dir, "loans", "borrowers")
    ).drop("purchased_on")


def financial_stress(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute financial stress per borrower: outstanding debt divided by income net of the local cost of living."""
    tables = read_tables(
        spark, data_dir, "borrowers", "instalments", "price_quotes", "municipalities"
    )
    return context.financial_stress(*tables, as_of)


def financial_stress_history(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute financial stress per borrower at the end of every quarter since their first purchase."""
    tables = read_tables(
        spark,
        data_dir,
        "borrowers",
        "loans",
        "instalments",
        "price_quotes",
        "municipalities",
    )
    return context.stress_history(*tables, as_of)


def loan_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to the inflation and unemployment figures known for the borrower's state before the purchase."""
    *tables, payloads = read_tables(
        spark, data_dir, "loans", "borrowers", "municipalities", "macro_payloads"
    )
    return context.loans_with_indicators(
        *tables, series.valid_observations(series.parse_series_entries(payloads))
    )


def credit_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write labelled examples for predicting the next payment state, partitioned by train/test split."""
    return Store(spark, out_dir).write(
        "training_set", _load_examples(spark, data_dir, as_of), partition_by="split"
    )


def temporal_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = CLOSING_DATE,
    reuse_dir: str | None = None,
) -> DataFrame:
    """Build expanding- and sliding-window cross-validation folds that train on earlier quarters only."""
    state_history = migration.with_next_state(
        _load_states(spark, data_dir, as_of, reuse_dir)
    )
    labelled = examples.build_labelled_examples(state_history, as_of)
    folds = examples.build_folds(examples.EXPANDING, as_of) + examples.build_folds(
        examples.SLIDING, as_of
    )
    return examples.assign_folds(labelled, folds)
