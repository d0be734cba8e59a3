"""Feature selection in four stages: filters, forest importance, recursive elimination, particle swarm."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caderneta.models.classifiers import SEED, MulticlassModel, fit_forest
from caderneta.models.evaluation import loss_on
from caderneta.models.preparation import TrainingData
from caderneta.models.tuning import ReadyFold, mean_loss
from caderneta.operators.execution import map_concurrently, run_concurrently

VIF_CAP = 1e6
PARTICLES = 6


class FilterResult(NamedTuple):
    feature: str
    variance: float | None
    vif: float | None
    verdict: str
    drop_round: int | None = None


def _covariance_matrix(examples: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the sample covariance matrix of rows with no missing values; NaN if there are fewer than two.

    Each task computes a partial Gram matrix and Spark sums them. Values are shifted by a reference row,
    so large means do not lose precision and constant features give exactly 0.
    """
    complete_df = examples.select(
        *[col(name).cast("double") for name in features]
    ).dropna()
    offsets = np.array(complete_df.first() or [])
    size = len(features)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A leading column of ones also yields the row count and the column sums.
        gram = np.zeros((size + 1, size + 1))
        for batch in batches:
            shifted = [
                column.to_numpy() - offset
                for column, offset in zip(batch.columns, offsets)
            ]
            values = np.array([np.ones(batch.num_rows), *shifted])
            gram += values @ values.T
        yield pa.record_batch(
            {"position": np.arange(gram.size), "product": gram.ravel()}
        )

    gram_df = (
        complete_df.mapInArrow(compute_partial_gram, "position bigint, product double")
        .groupBy("position")
        .sum("product")
    )
    sums = np.array([value for _, value in sorted(gram_df.collect())])
    if not len(sums) or sums[0] < 2:
        return np.full((size, size), np.nan)
    row_count = sums[0]
    sums = sums.reshape(size + 1, size + 1)
    return (sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / row_count) / (
        row_count - 1
    )


def _variance_inflation_factor(
    covariances: np.ndarray, target: int, predictors: list[int]
) -> float:
    """Return 1 / (1 - R^2) for `target` regressed on `predictors`, which may themselves be collinear."""
    if not predictors:
        return 1.0
    submatrix = covariances[np.ix_([target, *predictors], [target, *predictors])]
    stds = np.sqrt(np.diag(submatrix))
    correlations = submatrix / np.outer(stds, stds)
    slopes = np.linalg.lstsq(correlations[1:, 1:], correlations[1:, 0], rcond=1e-12)[0]
    residual_variance = 1 - slopes @ correlations[1:, 0]
    return VIF_CAP if residual_variance <= 1 / VIF_CAP else float(1 / residual_variance)


def filter_features(
    examples: DataFrame,
    features: Sequence[str],
    min_variance: float = 0.001,
    max_vif: float = 5.0,
) -> list[FilterResult]:
    """Drop low-variance features, then repeatedly drop the highest-VIF feature until none exceeds `max_vif`."""
    features = sorted(features)
    covariances = _covariance_matrix(examples, features)
    variances = [
        None if np.isnan(value) else float(value) for value in np.diag(covariances)
    ]
    remaining = [
        i
        for i, variance in enumerate(variances)
        if variance is not None and variance >= min_variance
    ]
    results = [
        FilterResult(name, variances[i], None, "low_variance")
        for i, name in enumerate(features)
        if i not in remaining
    ]
    for drop_round in range(1, len(remaining) + 1):
        vifs = {
            i: _variance_inflation_factor(
                covariances, i, [j for j in remaining if j != i]
            )
            for i in remaining
        }
        # Treat VIFs that differ only by rounding error as ties, and pick the first feature by name.
        worst = next(i for i in remaining if vifs[i] >= max(vifs.values()) * (1 - 1e-9))
        if vifs[worst] <= max_vif:
            return results + [
                FilterResult(features[i], variances[i], vifs[i], "kept")
                for i in remaining
            ]
        results.append(
            FilterResult(
                features[worst], variances[worst], vifs[worst], "collinear", drop_round
            )
        )
        remaining.remove(worst)
    return results


def _fit_small_forest(data: TrainingData) -> MulticlassModel:
    """Fit the small random forest used to evaluate feature subsets."""
    return fit_forest(data, max_depth=5, tree_count=10)


def rank_by_importance(data: TrainingData) -> list[tuple[str, float, int]]:
    """Return (feature, importance, rank) using random forest impurity importance, breaking ties by name."""
    importances = fit_forest(data, tree_count=30).importances()
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    return [(name, importances[name], rank) for rank, name in enumerate(ranked, 1)]


class EliminationStep(NamedTuple):
    round_no: int
    feature_count: int
    features: str
    dropped: str | None
    log_loss: float
    is_selected: bool


def eliminate_features(
    data: TrainingData, validation: DataFrame, tolerance: float = 0.01
) -> list[EliminationStep]:
    """Run recursive feature elimination, dropping the least important feature until one remains.

    Select the smallest subset whose validation loss is within a relative `tolerance` of the best.
    """
    remaining = sorted(data.preparation.features)
    models, dropped = [], []
    while remaining:
        models.append(_fit_small_forest(data.only(remaining)))
        dropped.append(min(remaining, key=models[-1].importances().get))
        remaining.remove(dropped[-1])
    dropped[-1] = None
    losses = map_concurrently(lambda model: loss_on(model, validation), models)
    selected_index = max(
        i for i, loss in enumerate(losses) if loss <= min(losses) * (1 + tolerance)
    )
    subsets = [model.preparation.features for model in models]
    return [
        EliminationStep(
            i + 1,
            len(subset),
            ",".join(subset),
            dropped[i],
            losses[i],
            i == selected_index,
        )
        for i, subset in enumerate(subsets)
    ]


class Trial(NamedTuple):
    generation: int
    features: str
    feature_count: int
    log_loss: float
    cost: float


def _sample_positions(
    rng: np.random.Generator, velocity: np.ndarray, first_mask: np.ndarray | None = None
) -> np.ndarray:
    """Sample a non-empty feature mask per particle; `first_mask` overrides the first particle's mask."""
    position = rng.random(velocity.shape) < 1 / (1 + np.exp(-velocity))
    if first_mask is not None:
        position[0] = first_mask
    position[~position.any(axis=1), rng.integers(velocity.shape[1])] = True
    return position


def _positions_to_subsets(
    features: Sequence[str], position: np.ndarray
) -> list[tuple[str, ...]]:
    return [tuple(sorted(compress(features, mask))) for mask in position]


def initial_subsets(
    features: Sequence[str], particles: int = PARTICLES
) -> list[tuple[str, ...]]:
    """Return the subsets that `swarm_search` evaluates in its first generation regardless of `start`."""
    position = _sample_positions(
        np.random.default_rng(SEED), np.zeros((particles, len(features)))
    )
    return sorted(set(_positions_to_subsets(features, position[1:])))


def swarm_search(
    features: Sequence[str],
    validation_loss: Callable[[Sequence[str]], float],
    particles: int = PARTICLES,
    patience: int = 2,
    cost_per_feature: float = 0.001,
    start: Sequence[str] | None = None,
) -> list[Trial]:
    """Search feature subsets with binary particle swarm optimisation (Kennedy and Eberhart, 1997).

    A particle's velocity holds the log-odds of including each feature, and is updated towards its personal
    best and the global best. One particle is initialised to `start` (all features by default), so the result is
    never worse than that subset. Each generation's new subsets are evaluated concurrently, and only once each.
    The search stops early after `patience` consecutive generations without a lower cost.
    """
    inertia = 0.7
    acceleration = 2.0
    max_velocity = 4.0
    rng = np.random.default_rng(SEED)
    shape = (particles, len(features))
    velocity = np.zeros(shape)
    personal_best = np.zeros(shape)
    personal_best_cost = np.full(particles, np.inf)
    trials: dict[tuple[str, ...], Trial] = {}
    for generation in count(1):
        position = _sample_positions(
            rng,
            velocity,
            np.isin(features, start or features) if generation == 1 else None,
        )
        subsets = _positions_to_subsets(features, position)
        new_subsets = sorted(set(subsets) - trials.keys())
        for subset, loss in zip(
            new_subsets, map_concurrently(validation_loss, new_subsets)
        ):
            size = len(subset)
            trials[subset] = Trial(
                generation, ",".join(subset), size, loss, loss + cost_per_feature * size
            )
        if generation - best_trial(trials.values()).generation >= patience:
            return list(trials.values())
        cost = np.array([trials[subset].cost for subset in subsets])
        improved = cost < personal_best_cost
        personal_best[improved], personal_best_cost[improved] = (
            position[improved],
            cost[improved],
        )
        cognitive_term = rng.random(shape) * (2 * personal_best - 1)
        social_term = rng.random(shape) * (
            2 * personal_best[personal_best_cost.argmin()] - 1
        )
        velocity = np.clip(
            inertia * velocity + acceleration * (cognitive_term + social_term),
            -max_velocity,
            max_velocity,
        )


def subset_loss(folds: Sequence[ReadyFold], subset: Sequence[str]) -> float:
    """Return the mean validation loss across folds using only the features in `subset`."""
    return mean_loss(folds, lambda data: _fit_small_forest(data.only(subset)))


def best_trial(trials: Iterable[Trial]) -> Trial | None:
    return min(trials, key=lambda trial: (trial.cost, trial.features), default=None)


class SelectionOutcome(NamedTuple):
    feature: str
    vif: float | None
    importance: float | None
    survives_elimination: bool
    verdict: str


def select_features(
    folds: Sequence[ReadyFold], min_importance: float = 0.005
) -> list[SelectionOutcome]:
    """Chain the four selection stages and return the outcome for every feature.

    The swarm starts from the recursive feature elimination (RFE) subset but searches all important features, so it
    can restore one that helps only in combination. RFE fits one forest at a time, so the swarm's other
    initial subsets are evaluated concurrently with it.
    """
    data = folds[-1].data
    validation = folds[-1].validation
    filter_results = filter_features(
        data.preparation.fill(data.examples), data.preparation.features
    )
    candidates = [
        result.feature for result in filter_results if result.verdict == "kept"
    ]
    importances = (
        {name: score for name, score, _ in rank_by_importance(data.only(candidates))}
        if candidates
        else {}
    )
    important = sorted(
        name for name, score in importances.items() if score >= min_importance
    )
    rfe_features, selected = [], []
    if important:
        cached_loss = cache(partial(subset_loss, folds))
        steps, _ = run_concurrently(
            lambda: eliminate_features(data.only(important), validation),
            lambda: [cached_loss(subset) for subset in initial_subsets(important)],
        )
        rfe_features = next(step.features for step in steps if step.is_selected).split(
            ","
        )
        selected = best_trial(
            swarm_search(important, cached_loss, start=rfe_features)
        ).features.split(",")
    verdicts = {result.feature: result.verdict for result in filter_results}
    for names, verdict in (
        (candidates, "unimportant"),
        (important, "dispensable"),
        (selected, "selected"),
    ):
        verdicts.update(dict.fromkeys(names, verdict))
    return [
        SelectionOutcome(
            name, vif, importances.get(name), name in rfe_features, verdicts[name]
        )
        for name, _, vif, *_ in filter_results
    ]
