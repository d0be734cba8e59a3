"""Spark ML classifiers for the next payment state: logistic regression, random forest and gradient-boosted trees."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from caderneta.credit.states import RISK_STATES
from caderneta.models.preparation import FEATURES_COLUMN, Preparation, TrainingData
from caderneta.operators.execution import map_concurrently

SEED = 42

PROBABILITIES = tuple(f"p{state}" for state in RISK_STATES)
PREDICTION = (*PROBABILITIES, "predicted_state", "risk_score")

# Midpoint of each state's risk score band.
BAND_CENTRES = (0.1, 0.3, 0.5, 0.7, 0.9)

# The raw margin of Spark's GBTClassifier is half the log-odds.
CLASSIFIER_MARGIN_SCALE = 2.0

_MIN_ROWS_PER_LEAF = 20


@dataclass(frozen=True)
class FittedModel:
    """Fitted Spark ML stages and the feature scaler that preprocesses their input."""

    preparation: Preparation
    learners: tuple[Transformer, ...]


class StateModel(FittedModel, ABC):
    @abstractmethod
    def _with_weights(self, features_df: DataFrame) -> DataFrame:
        """Add `_weights`, an array of unnormalised probabilities for the five states."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `p1` to `p5`, the most likely `predicted_state` (lowest on ties) and the expected `risk_score`."""
        weight_sum = " + ".join(
            f"_weights[{index}]" for index in range(len(RISK_STATES))
        )
        risk_expr = " + ".join(
            f"{centre}D * {name}" for centre, name in zip(BAND_CENTRES, PROBABILITIES)
        )
        prob_exprs = [
            f"_weights[{index}] / ({weight_sum}) AS {name}"
            for index, name in enumerate(PROBABILITIES)
        ]
        prob_columns = ", ".join(PROBABILITIES)
        return (
            self._with_weights(self.preparation.apply(df))
            .selectExpr(*df.columns, *prob_exprs)
            .selectExpr(
                "*",
                f"int(array_position(array({prob_columns}), greatest({prob_columns}))) AS predicted_state",
                f"{risk_expr} AS risk_score",
            )
        )


class MulticlassModel(StateModel):
    """A single multiclass classifier that predicts the probabilities of all five states."""

    def _with_weights(self, features_df: DataFrame) -> DataFrame:
        return (
            self.learners[0]
            .transform(features_df)
            .withColumn("_weights", vector_to_array("probability"))
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances (random forest only)."""
        return dict(
            zip(
                self.preparation.features,
                self.learners[0].featureImportances.toArray().tolist(),
            )
        )


class BoostedModel(StateModel):
    """One-vs-rest gradient-boosted trees, since Spark's GBTClassifier only supports binary labels.

    Learners are stored in groups of five, one per state: first the classifiers, then a group of residual
    regressors for each incremental update. A state's log-odds are the sum over its learners.
    """

    @property
    def tree_count(self) -> int:
        return sum(learner.getNumTrees for learner in self.learners)

    def with_log_odds(self, features_df: DataFrame) -> DataFrame:
        """Add `_log_odds`, an array with one entry for each of the five states."""
        scored_df, margins = features_df, []
        for learner_index, learner in enumerate(self.learners):
            output_col = f"_learner_{learner_index}"
            if isinstance(learner, GBTClassificationModel):
                params = {
                    learner.rawPredictionCol: output_col,
                    learner.probabilityCol: "",
                    learner.predictionCol: "",
                }
                margins.append(CLASSIFIER_MARGIN_SCALE * vector_to_array(output_col)[1])
            else:
                params = {learner.predictionCol: output_col}
                margins.append(col(output_col))
            scored_df = learner.transform(scored_df, params)
        state_log_odds = [
            sum(margins[index :: len(RISK_STATES)]) for index in range(len(RISK_STATES))
        ]
        return scored_df.select(
            *features_df.columns, array(*state_log_odds).alias("_log_odds")
        )

    def _with_weights(self, features_df: DataFrame) -> DataFrame:
        sigmoid_exprs = ", ".join(
            f"1 / (1 + exp(-_log_odds[{index}]))" for index in range(len(RISK_STATES))
        )
        return self.with_log_odds(features_df).withColumn(
            "_weights", expr(f"array({sigmoid_exprs})")
        )


def _with_class_index(data: TrainingData) -> DataFrame:
    """Map labels to indices 0 to 4, declaring five classes in the metadata so absent states keep their index."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(RISK_STATES)}}
    return data.vectors().select(
        FEATURES_COLUMN, (col("label") - 1.0).alias("label", metadata=label_metadata)
    )


def fit_logistic(data: TrainingData) -> MulticlassModel:
    """Fit a multinomial logistic regression as the interpretable baseline."""
    estimator = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=50, tol=1e-4
    )
    return MulticlassModel(data.preparation, (estimator.fit(_with_class_index(data)),))


def fit_forest(
    data: TrainingData, max_depth: int = 6, tree_count: int = 20, leaf_rows: int = 5
) -> MulticlassModel:
    """Fit a random forest. All trees are trained in the same few passes, which suits searches with many fits."""
    estimator = RandomForestClassifier(
        maxDepth=max_depth,
        numTrees=tree_count,
        minInstancesPerNode=leaf_rows,
        seed=SEED,
    )
    return MulticlassModel(data.preparation, (estimator.fit(_with_class_index(data)),))


def fit_boosted(
    data: TrainingData,
    max_depth: int = 3,
    tree_count: int = 12,
    leaf_rows: int = _MIN_ROWS_PER_LEAF,
    step_size: float = 0.5,
) -> BoostedModel:
    """Fit the main gradient-boosted model, training the five one-vs-rest classifiers concurrently."""
    features_df = data.vectors()

    def fit_state(state: int) -> GBTClassificationModel:
        estimator = GBTClassifier(
            maxDepth=max_depth,
            maxIter=tree_count,
            stepSize=step_size,
            minInstancesPerNode=leaf_rows,
            seed=SEED,
        )
        return estimator.fit(
            features_df.selectExpr(FEATURES_COLUMN, f"double(label = {state}) AS label")
        )

    return BoostedModel(
        data.preparation, tuple(map_concurrently(fit_state, RISK_STATES))
    )


def continue_boosting(
    model: BoostedModel,
    examples: DataFrame,
    max_depth: int = 3,
    tree_count: int = 3,
    damping: float = 0.5,
) -> BoostedModel:
    """Add trees fitted to the residuals on new examples, leaving the existing trees and feature scaler unchanged.

    The new trees take one damped Newton step on the logistic loss: they regress (y - p) / (p (1 - p)) with
    weights p (1 - p), where p is the current model's predicted probability.
    """
    scored_df = (
        model.with_log_odds(model.preparation.apply(examples))
        .select(FEATURES_COLUMN, "label", "_log_odds")
        .persist()
    )

    def fit_state(state: int) -> Transformer:
        residuals = scored_df.selectExpr(
            FEATURES_COLUMN,
            f"1 / (1 + exp(-_log_odds[{state - 1}])) AS p",
            "greatest(p * (1 - p), 0.01D) AS weight",
            f"{damping}D * (double(label = {state}) - p) / weight AS step",
        )
        estimator = GBTRegressor(
            labelCol="step",
            weightCol="weight",
            maxDepth=max_depth,
            maxIter=tree_count,
            minInstancesPerNode=2 * _MIN_ROWS_PER_LEAF,
            seed=SEED,
        )
        return estimator.fit(residuals)

    try:
        return BoostedModel(
            model.preparation,
            (*model.learners, *map_concurrently(fit_state, RISK_STATES)),
        )
    finally:
        scored_df.unpersist()
