"""Monitoring jobs. Input tables are read from `data_dir`; any persisted results are written to `out_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta.credit.ledger import CLOSING_DATE
from caderneta.macro.regimes import monthly_regimes
from caderneta.macro.series import current_values
from caderneta.monitoring import classes, drift, performance
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table, read_tables


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin risk scores into the five payment bands and build a confusion matrix against the observed grades."""
    return classes.score_confusion(_read_scores(spark, data_dir))


def score_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model for each of the five payment bands."""
    return classes.class_metrics(
        score_confusion_matrix(spark, data_dir),
        ["model_name"],
        "outcome",
        "band",
        "band",
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model, per month and overall."""
    return performance.auc_by_month(_read_scores(spark, data_dir))


def sliding_performance_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track AUC, precision and recall of each model in sliding 30-day windows, and store the alerts."""
    store = Store(spark, out_dir)
    window_metrics = store.write(
        "sliding_performance",
        performance.sliding_metrics(_read_scores(spark, data_dir)),
    )
    store.write("performance_alerts", window_metrics.filter("alert").drop("alert"))
    return window_metrics


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = date(2025, 1, 1),
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Compare the champion and challenger models on the same recent loans, and record the promotion decision."""
    decision = performance.compare_with_challenger(
        _read_scores(spark, data_dir), first_day, last_day
    )
    return Store(spark, out_dir).write(
        "promotion_decision", decision, tag=f"{first_day}/{last_day}"
    )


def regime_stress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test each model by measuring its performance in high- and low-inflation regimes."""
    regimes = monthly_regimes(
        current_values(read_table(spark, data_dir, "macro_payloads"))
    )
    return performance.metrics_by_regime(_read_scores(spark, data_dir), regimes)


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model for bias by borrower sex and region."""
    return performance.fairness(
        *read_tables(spark, data_dir, "model_scores", "borrowers", "municipalities")
    )


def input_drift_psi(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute the population stability index (PSI) of each model input and flag when full retraining is needed."""
    return drift.population_stability(
        drift.input_samples(_read_scores(spark, data_dir), as_of)
    )


def input_drift_ks(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test of each model input against its baseline."""
    return drift.kolmogorov_smirnov(
        drift.input_samples(_read_scores(spark, data_dir), as_of)
    )
