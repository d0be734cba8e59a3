"""Plain-language explanations of a borrower's risk score that a credit analyst can share.

Feature effects come from a local linear surrogate (LIME; Ribeiro, Singh and Guestrin, 2016), so they are
model-agnostic. Perturbed samples are copies of a borrower with some features replaced by the training mean.
All borrowers share the same perturbation masks, so the weighted regression is a fixed linear map of the
sample scores and can be fitted for the whole portfolio in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    min_by,
    posexplode,
    printf,
    when,
)

from caderneta.functions.text import lookup
from caderneta.models.classifiers import SEED, StateModel
from caderneta.operators.execution import repartition_for_compute

# Feature name -> (display label, format string, multiplier applied before formatting).
FEATURE_DISPLAY_FORMATS = {
    "instalment_count": ("Number of instalments due in the quarter", "%.1f", 1),
    "due_reais": ("Amount due in the quarter", "R$ %.2f", 1),
    "paid_share": ("Share of the amount due that was paid", "%.0f%%", 100),
    "unpaid_share": ("Share of instalments left unpaid", "%.0f%%", 100),
    "late_mean": ("Average delay", "%.1f days", 1),
    "income": ("Declared monthly income", "R$ %.2f", 1),
    "dependants": ("Number of dependants", "%.1f", 1),
    "age": ("Age", "%.0f years", 1),
    "burden": ("Amount due in the quarter against monthly income", "%.0f%%", 100),
}


def build_perturbation_masks(
    feature_count: int, sample_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the features each sample keeps, and kernel weights that decay as more are replaced.

    The first sample is the unperturbed row. The next ones replace one feature each, which ensures that the
    regression has a unique solution. The rest are random.
    """
    fixed_masks = np.vstack(
        [np.ones(feature_count, bool), ~np.eye(feature_count, dtype=bool)]
    )
    random_masks = (
        np.random.default_rng(SEED).random(
            (max(sample_count - len(fixed_masks), 0), feature_count)
        )
        < 0.5
    )
    masks = np.vstack([fixed_masks, random_masks])
    kernel_width = 0.75 * np.sqrt(feature_count)
    weights = np.exp(-(~masks).sum(axis=1) / kernel_width**2)
    return masks, weights / weights.sum()


def local_effects(
    model: StateModel, df: DataFrame, key: Sequence[str], sample_count: int = 48
) -> DataFrame:
    """Return each row's risk_score, per-feature `effects`, and the surrogate's R-squared as `fidelity`."""
    features = model.preparation.features
    masks, weights = build_perturbation_masks(len(features), sample_count)
    centred = masks - weights @ masks
    covariance_map = centred.T * weights
    slope_map = np.linalg.solve(covariance_map @ centred, covariance_map)
    design = array(
        *[
            _double_array_literal(row)
            for row in np.column_stack([masks, slope_map.T, covariance_map.T, weights])
        ]
    )
    keep_flags, slope_coefs, covariance_coefs = (
        [col("_design")[block * len(features) + i] for i in range(len(features))]
        for block in range(3)
    )
    perturbed_df = (
        repartition_for_compute(df.select(*key, *features), *key)
        .select("*", posexplode(design).alias("_neighbour", "_design"))
        .withColumns(
            {
                name: when(flag == 1, col(name))
                for name, flag in zip(features, keep_flags)
            }
        )
    )
    score = col("risk_score")
    weight = element_at("_design", -1)
    surrogate_df = (
        model.predict(perturbed_df)
        .groupBy(*key)
        .agg(
            *[
                min_by(name, "_neighbour").alias(name)
                for name in (*features, "risk_score")
            ],
            array(*[F.sum(score * coef) for coef in slope_coefs]).alias("effects"),
            array(*[F.sum(score * coef) for coef in covariance_coefs]).alias(
                "_covariances"
            ),
            (F.sum(weight * score * score) - F.sum(weight * score) ** 2).alias(
                "_variance"
            ),
        )
    )
    explained_variance = " + ".join(
        f"effects[{i}] * _covariances[{i}]" for i in range(len(features))
    )
    fidelity = f"if(_variance > 1e-12, least(({explained_variance}) / _variance, 1), 1) AS fidelity"
    return surrogate_df.selectExpr(*key, *features, "risk_score", "effects", fidelity)


def _double_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")


def _reason_text(model: StateModel) -> Column:
    """Format the feature, feature_value and effect columns as a sentence."""
    formats = {
        name: FEATURE_DISPLAY_FORMATS.get(name, (name, "%.2f", 1))
        for name in model.preparation.features
    }
    templates, scales = {}, {}
    for name, (label, value_format, scale) in formats.items():
        average = (value_format % (scale * model.preparation.moments[name][0])).replace(
            "%", "%%"
        )
        templates[name] = (
            f"{label} is {value_format} against an average of {average}, which %s the risk score by %.3f."
        )
        scales[name] = scale
    feature = col("feature")
    effect = col("effect")
    direction = when(effect > 0, "raises").otherwise("lowers")
    value = col("feature_value") * lookup(feature, scales)
    return printf(lookup(feature, templates), value, direction, F.abs(effect))


def top_reasons(
    model: StateModel, df: DataFrame, key: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return each row's `top_n` non-null features by absolute effect on the risk score, with explanation text."""
    factor_structs = ", ".join(
        f"struct(-abs(effects[{i}]) AS size, '{name}' AS feature, double({name}) AS value, effects[{i}] AS effect)"
        for i, name in enumerate(model.preparation.features)
    )
    top_factors = f"slice(sort_array(filter(array({factor_structs}), it -> it.value IS NOT NULL)), 1, {top_n})"
    return (
        local_effects(model, df, key)
        .selectExpr("*", f"posexplode({top_factors})")
        .selectExpr(
            *key,
            "pos + 1 AS reason_rank",
            "risk_score",
            "col.feature",
            "col.value AS feature_value",
            "col.effect",
            "fidelity",
        )
        .withColumn("reason", _reason_text(model))
    )
