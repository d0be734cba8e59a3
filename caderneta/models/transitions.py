"""Payment state transition probabilities, conditional on the current state, the borrower and the regional outlook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, posexplode

from caderneta.credit.states import ALL_STATES
from caderneta.models.classifiers import FittedModel
from caderneta.models.preparation import FEATURES_COLUMN, training_data

MOVE_PROBABILITIES = tuple(f"p{state}" for state in ALL_STATES)
_INDICATORS = {f"leaves_{state}": state for state in ALL_STATES}


def _with_indicators(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: (col("from_state") == state).cast("int")
            for name, state in _INDICATORS.items()
        }
    )


class TransitionModel(FittedModel):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add columns p0 to p5 with the predicted probability of each to_state."""
        scored = self.learners[0].transform(
            self.preparation.apply(_with_indicators(df))
        )
        prob_cols = [
            vector_to_array("probability")[state].alias(name)
            for state, name in enumerate(MOVE_PROBABILITIES)
        ]
        return scored.select(*df.columns, *prob_cols)


def fit_transitions(df: DataFrame, features: Sequence[str]) -> TransitionModel:
    """Fit a multinomial logistic regression of to_state on the one-hot encoded from_state and `features`."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ALL_STATES)}}
    estimator = LogisticRegression(
        family="multinomial", regParam=0.003, maxIter=60, tol=1e-4
    )
    with training_data(_with_indicators(df), [*_INDICATORS, *features]) as data:
        labelled = data.vectors().select(
            FEATURES_COLUMN,
            col("to_state").cast("double").alias("label", metadata=label_metadata),
        )
        return TransitionModel(data.preparation, (estimator.fit(labelled),))


def predicted_and_observed(predictions: DataFrame) -> DataFrame:
    """Return the borrowers at risk, mean predicted probability and observed rate per quarter and transition."""
    exploded = predictions.select(
        "*", posexplode(array(*MOVE_PROBABILITIES)).alias("target", "chance")
    )
    matrix = exploded.groupBy("quarter_start", "from_state", "target").agg(
        count("*").alias("borrowers"),
        avg("chance").alias("predicted"),
        expr("avg(int(to_state = target)) AS observed"),
    )
    return matrix.withColumnRenamed("target", "to_state")
