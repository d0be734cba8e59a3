"""Regression model for the recovery rate of defaulted loans."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from caderneta.models.classifiers import FittedModel
from caderneta.models.preparation import FEATURES_COLUMN, training_data

CATEGORIES = ("agreement", "product_kind")
_HASH_BUCKETS_PER_CATEGORY = 1024

# Numeric regression terms; monetary amounts are log-transformed.
_TERMS = {
    "contact_count": "contacts",
    "log_contacts": "log1p(contacts)",
    "log_owed": "ln(default_cents)",
    "days_until_default": "days_to_default",
    "log_income": "ln(income)",
}


def _with_terms(loans: DataFrame) -> DataFrame:
    return loans.withColumns({name: expr(sql) for name, sql in _TERMS.items()})


class RecoveryModel(FittedModel):
    def predict(self, loans: DataFrame) -> DataFrame:
        """Add predicted_rate, always between 0 and 1, and predicted_lgd."""
        scored = self.learners[0].transform(self.preparation.apply(_with_terms(loans)))
        return scored.selectExpr(
            *loans.columns,
            "prediction AS predicted_rate",
            "1 - prediction AS predicted_lgd",
        )


def fit_recovery(defaults: DataFrame) -> RecoveryModel:
    """Fit a fractional logit (a binomial GLM on a proportion), which keeps predictions between 0 and 1.

    Categorical features are hashed to avoid collecting a vocabulary. Nulls have no effect, and neither do unseen
    categories unless their hash collides with a known one.
    """
    hashers = [
        FeatureHasher(
            inputCols=[name],
            outputCol=f"_{name}",
            numFeatures=_HASH_BUCKETS_PER_CATEGORY,
        )
        for name in CATEGORIES
    ]
    assembler = VectorAssembler(
        inputCols=[FEATURES_COLUMN, *[h.getOutputCol() for h in hashers]],
        outputCol="_slots",
    )
    # Empty hash buckets and constant terms would make the normal equations singular.
    selector = VarianceThresholdSelector(featuresCol="_slots", outputCol="_terms")
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="_terms",
        labelCol="recovery_rate",
        regParam=0.01,
        tol=1e-3,
    )
    with training_data(_with_terms(defaults), list(_TERMS), key=["loan_id"]) as data:
        pipeline_model = Pipeline(
            stages=[*hashers, assembler, selector, regression]
        ).fit(data.vectors())
    return RecoveryModel(data.preparation, (pipeline_model,))


def recovery_errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the model's RMSE and MAE, and the RMSE of a training-mean baseline."""
    with_mean = predictions.withColumn(
        "training_mean", train_df.agg(avg("recovery_rate")).scalar()
    )
    return with_mean.selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted_rate - recovery_rate, 2))) AS rmse",
        "avg(abs(predicted_rate - recovery_rate)) AS mae",
        "sqrt(avg(pow(training_mean - recovery_rate, 2))) AS rmse_of_mean",
    )
