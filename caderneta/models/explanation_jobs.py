"""Explainability jobs for the active models. Each job trains its model first if none has been saved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.credit.ledger import CLOSING_DATE
from caderneta.models import explanations, reasons, shapley
from caderneta.models.classifiers import fit_boosted, fit_logistic
from caderneta.models.workbench import BASELINE, BOOSTED, Workbench


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Compute permutation feature importance for the baseline model (global explanation)."""
    workbench = Workbench(spark, data_dir, out_dir, as_of)
    _, model = workbench.active_model(BASELINE, fit_logistic)
    return explanations.permutation_importance(model, workbench.test)


def borrower_top_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    count: int = 5,
) -> DataFrame:
    """Return the top contributing features for each baseline model prediction (local explanation)."""
    workbench = Workbench(spark, data_dir, out_dir, as_of)
    _, model = workbench.active_model(BASELINE, fit_logistic)
    workbench.store.write(
        f"{BASELINE}_coefficients", explanations.linear_coefficients(spark, model)
    )
    return explanations.top_factors(model, workbench.test, count)


def boosted_model_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Compute Shapley values for each boosted model prediction and write the top portfolio-level factors."""
    workbench = Workbench(spark, data_dir, out_dir, as_of)
    version, model = workbench.active_model(BOOSTED, fit_boosted)
    leaves = shapley.leaves_per_state(workbench.versions(BOOSTED), version, model)
    attributions = workbench.store.write(
        f"{BOOSTED}_attributions",
        shapley.compute_attributions(model, leaves, workbench.test),
    )
    workbench.store.write(
        f"{BOOSTED}_portfolio_factors", shapley.portfolio_factors(attributions)
    )
    return attributions


def borrower_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    count: int = 3,
) -> DataFrame:
    """Write and return the top reasons for each active borrower's current risk score, in business terms."""
    workbench = Workbench(spark, data_dir, out_dir, as_of)
    _, model = workbench.active_model(BOOSTED, fit_boosted)
    active_borrowers = workbench.features.filter(workbench.is_current)
    return workbench.store.write(
        "risk_reasons",
        reasons.top_reasons(model, active_borrowers, ["borrower_id"], count),
    )
