"""Exact Shapley values for the boosted trees (tree SHAP; Lundberg, Erion and Lee, 2018).

A tree is a sum over its leaves, and each leaf is defined by bounds on the few features in its decision path.
Its contribution to each of them depends only on which bounds an example satisfies. A small lookup table is
therefore precomputed for each leaf, and explaining an example takes one lookup per leaf.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    element_at,
    expr,
    lit,
    pandas_udf,
    row_number,
)

from caderneta.credit.examples import EXAMPLE_KEY
from caderneta.credit.states import RISK_STATES
from caderneta.models.classifiers import CLASSIFIER_MARGIN_SCALE, BoostedModel
from caderneta.models.versions import ModelVersions
from caderneta.operators.execution import map_concurrently, register_pickle_by_value

register_pickle_by_value(__name__)


class Leaf(NamedTuple):
    """The region above < x <= up_to on `features`, with its expected output and Shapley values per match pattern."""

    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    expected: float
    shapley: np.ndarray


def make_leaf(value: float, conditions: dict[int, tuple[float, float, float]]) -> Leaf:
    """Build a leaf from each feature's (lower bound, upper bound, fraction of training rows passing its splits)."""
    size = len(conditions)
    lower, upper, fractions = np.array(list(conditions.values())).reshape(size, 3).T
    patterns = np.array(list(product((0, 1), repeat=size)), bool).reshape(2**size, size)
    shapley = np.zeros(patterns.shape)
    for coalition in patterns:
        # Expected leaf output with the coalition's features fixed and the rest marginalised over the training data.
        payoff = (
            value * patterns[:, coalition].all(axis=1) * fractions[~coalition].prod()
        )
        for feature in range(size):
            other_count = int(coalition.sum() - coalition[feature])
            shapley[:, feature] += (
                payoff
                * (1 if coalition[feature] else -1)
                / (size * math.comb(size - 1, other_count))
            )
    return Leaf(
        np.array(list(conditions), int), lower, upper, value * fractions.prod(), shapley
    )


def _iter_leaves(
    nodes: dict[int, Row], node: Row, scale: float, conditions: dict
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield make_leaf(scale * node.prediction, conditions)
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    lower, upper, fraction = conditions.get(feature, (-math.inf, math.inf, 1.0))
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    for child, bounds in (
        (left, (lower, min(upper, threshold))),
        (right, (max(lower, threshold), upper)),
    ):
        child_fraction = fraction * child.rawCount / (left.rawCount + right.rawCount)
        yield from _iter_leaves(
            nodes, child, scale, {**conditions, feature: (*bounds, child_fraction)}
        )


def leaves_per_state(
    versions: ModelVersions, version: str, model: BoostedModel
) -> dict[int, list[Leaf]]:
    """Load the leaves that contribute to each state's log-odds from the node tables saved by Spark ML."""

    def load_learner_leaves(learner_index: int) -> list[Leaf]:
        folder = versions.learner_folder(version, learner_index) / "data"
        trees: dict[int, dict[int, Row]] = defaultdict(dict)
        for tree_id, node in (
            folder.spark.read.parquet(folder.uri).select("treeID", "nodeData").collect()
        ):
            trees[tree_id][node.id] = node
        scale = CLASSIFIER_MARGIN_SCALE if learner_index < len(RISK_STATES) else 1.0
        weights = model.learners[learner_index].treeWeights
        return [
            leaf
            for tree_id, nodes in trees.items()
            for leaf in _iter_leaves(nodes, nodes[0], scale * weights[tree_id], {})
        ]

    leaves_by_learner = map_concurrently(
        load_learner_leaves, range(len(model.learners))
    )
    return {
        state: sum(leaves_by_learner[i :: len(RISK_STATES)], [])
        for i, state in enumerate(RISK_STATES)
    }


def shapley_values(leaves: list[Leaf], samples: np.ndarray) -> np.ndarray:
    """Compute Shapley values per sample and feature; a sample's values sum to its output minus the expected output."""
    values = np.zeros(samples.shape)
    for leaf in leaves:
        feature_values = samples[:, leaf.features]
        in_bounds = (feature_values > leaf.above) & (feature_values <= leaf.up_to)
        values[:, leaf.features] += leaf.shapley[
            in_bounds @ (1 << np.arange(len(leaf.features))[::-1])
        ]
    return values


def compute_attributions(
    model: BoostedModel, leaves: dict[int, list[Leaf]], examples: DataFrame
) -> DataFrame:
    """Return one row per example and feature with its contribution to the predicted state's log-odds and its rank.

    base_value plus an example's attributions gives its log_odds.
    """
    features = model.preparation.features

    @pandas_udf("array<double>")
    def explain(states: pd.Series, scaled_features: pd.Series) -> pd.Series:
        samples = np.stack(scaled_features.to_numpy())
        values = np.zeros(samples.shape)
        for state, state_leaves in leaves.items():
            state_mask = states.to_numpy() == state
            values[state_mask] = shapley_values(state_leaves, samples[state_mask])
        return pd.Series(list(values))

    base_values = [
        float(sum(leaf.expected for leaf in leaves[state])) for state in RISK_STATES
    ]
    factor_structs = ", ".join(
        f"struct(-abs(shares[{i}]) AS size, '{name}' AS feature, double({name}) AS value, shares[{i}] AS share)"
        for i, name in enumerate(features)
    )
    scaled_features = array(
        *[expr(model.preparation.scaled(name)) for name in features]
    )
    return (
        model.predict(examples)
        .withColumn("shares", explain("predicted_state", scaled_features))
        .withColumn("base_value", element_at(lit(base_values), col("predicted_state")))
        .withColumn(
            "log_odds",
            expr("aggregate(shares, base_value, (total, share) -> total + share)"),
        )
        .selectExpr("*", f"posexplode(sort_array(array({factor_structs})))")
        .selectExpr(
            *EXAMPLE_KEY,
            "pos + 1 AS factor_rank",
            "predicted_state",
            "col.feature",
            "col.value AS feature_value",
            "col.share AS attribution",
            "base_value",
            "log_odds",
        )
    )


def portfolio_factors(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute attribution, per predicted state and overall (null predicted_state)."""
    group_columns = ["predicted_state", "feature"]
    importance = attributions.groupingSets(
        [group_columns, ["feature"]], *group_columns
    ).agg(
        avg(F.abs("attribution")).alias("mean_abs_attribution"),
        avg("attribution").alias("mean_attribution"),
    )
    rank_window = Window.partitionBy("predicted_state").orderBy(
        desc("mean_abs_attribution"), "feature"
    )
    return importance.withColumn("importance_rank", row_number().over(rank_window))
