"""Global (portfolio-level) and local (per-borrower) model explanations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from caderneta.credit.examples import EXAMPLE_KEY
from caderneta.credit.states import RISK_STATES
from caderneta.models.classifiers import SEED, MulticlassModel, StateModel
from caderneta.models.evaluation import log_loss
from caderneta.operators.execution import create_local_table

_ROWS_PER_RING = 100_000


def with_permuted_features(
    examples: DataFrame, features: list[str], seed: int = SEED
) -> DataFrame:
    """Add a `donor` struct with the features of another random example, using each example exactly once.

    One hash splits the examples into roughly equal buckets and another orders each bucket. Each row takes the
    next row's features, wrapping around at the end. This gives a random permutation without a global sort.
    """
    num_buckets = max(1, math.ceil(examples.count() / _ROWS_PER_RING))
    window = Window.partitionBy(
        pmod(xxhash64(lit(seed), *EXAMPLE_KEY), lit(num_buckets))
    ).orderBy(xxhash64(lit(seed + 1), *EXAMPLE_KEY), *EXAMPLE_KEY)
    values = struct(*features)
    return examples.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )


def permutation_importance(
    model: StateModel, examples: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in log loss when each feature's values are permuted across the examples.

    The original examples and all permuted variants are scored in a single pass.
    """
    features = model.preparation.features
    variants = (
        with_permuted_features(examples, features, seed)
        .withColumn("shuffled", explode(lit(["", *features])))
        .selectExpr(
            "shuffled",
            "label",
            *[
                f"if(shuffled = '{name}', donor.{name}, {name}) AS {name}"
                for name in features
            ],
        )
    )
    losses = (
        model.predict(variants)
        .groupBy("shuffled")
        .agg(F.count("*").alias("rows"), log_loss().alias("loss"))
    )
    loss_by_feature = "map_from_entries(collect_list(struct(shuffled, loss)))"
    return (
        losses.selectExpr(
            "zeroifnull(max(rows)) AS test_rows", f"{loss_by_feature} AS loss"
        )
        .withColumn("feature", explode(lit(features)))
        .selectExpr(
            "feature",
            "test_rows",
            "loss[''] AS base_loss",
            "loss[feature] AS shuffled_loss",
            "shuffled_loss - base_loss AS importance",
        )
    )


def linear_coefficients(spark: SparkSession, model: MulticlassModel) -> DataFrame:
    """Return a logistic model's coefficients per state and feature, with each feature's scaling statistics."""
    learner = model.learners[0]
    weights = learner.coefficientMatrix.toArray().tolist()
    intercepts = learner.interceptVector.toArray().tolist()
    rows = [
        (state, name, weight, intercept, 0.0, *model.preparation.moments[name])
        for state, state_weights, intercept in zip(RISK_STATES, weights, intercepts)
        for name, weight in zip(model.preparation.features, state_weights)
    ]
    schema = """payment_state int, feature string, coefficient double, intercept double, feature_mean double,
                raw_mean double, raw_std double"""
    return create_local_table(spark, rows, schema)


def top_factors(
    model: MulticlassModel, examples: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` features by absolute contribution for each logistic model prediction.

    A contribution is the coefficient times the scaled feature's deviation from its training mean. Across all
    features, they sum to the predicted state's linear score minus its score for an average borrower.
    """
    scaler = model.preparation
    weights = model.learners[0].coefficientMatrix.toArray().T.tolist()
    factors = [
        struct(
            lit(name).alias("feature"),
            expr(scaler.scaled(name)).alias("feature_value"),
            element_at(lit(feature_weights), col("predicted_state")).alias(
                "coefficient"
            ),
        )
        for name, feature_weights in zip(scaler.features, weights)
    ]
    abs_contribution = "abs(it.coefficient * it.feature_value)"
    ranked_factors = f"sort_array(transform(factors, it -> struct(-{abs_contribution} AS size, it AS factor)))"
    return (
        model.predict(examples)
        .withColumn("factors", array(*factors))
        .withColumn(
            "total",
            expr(
                "aggregate(factors, 0D, (total, it) -> total + it.coefficient * it.feature_value)"
            ),
        )
        .selectExpr(
            *EXAMPLE_KEY,
            "predicted_state",
            "total",
            f"posexplode(slice({ranked_factors}, 1, {count}).factor)",
        )
        .selectExpr(
            *EXAMPLE_KEY,
            "pos + 1 AS factor_rank",
            "predicted_state",
            "col.feature",
            "col.feature_value",
            "0D AS feature_mean",
            "col.coefficient",
            "col.coefficient * col.feature_value AS contribution",
            "total AS total_contribution",
        )
    )
