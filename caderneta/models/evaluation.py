"""Evaluation metrics for next payment state predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caderneta.models.classifiers import PROBABILITIES, StateModel
from caderneta.monitoring.classes import class_metrics, confusion_matrix

MIN_PROBABILITY = 1e-6


def log_loss() -> Column:
    """Return an aggregate expression for the mean negative log probability of the true label."""
    label_probability = f"element_at(array({', '.join(PROBABILITIES)}), label)"
    return expr(f"avg(-ln(greatest({label_probability}, {MIN_PROBABILITY}D)))")


def loss_on(model: StateModel, examples: DataFrame) -> float | None:
    """Return the model's log loss on labelled examples, or None if the input is empty."""
    return model.predict(examples).agg(log_loss()).first()[0]


def is_lower_loss(loss: float | None, reference_loss: float | None) -> bool:
    """Return whether both losses are known and `loss` is lower, ignoring floating-point noise from refitting."""
    return (
        loss is not None
        and reference_loss is not None
        and loss < reference_loss - 1e-12
    )


def validation_tables(model_name: str, predictions: DataFrame) -> dict[str, DataFrame]:
    """Return a model's confusion matrix and per-state precision, recall and F1, keyed by output table name."""
    confusion_df = confusion_matrix(predictions, [], "label", "predicted_state")
    return {
        f"{model_name}_confusion": confusion_df,
        f"{model_name}_class_metrics": class_metrics(
            confusion_df, [], "label", "predicted_state", "payment_state"
        ),
    }
