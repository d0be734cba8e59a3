import math
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr

from caderneta.credit.examples import EXAMPLE_KEY, FEATURES
from caderneta.models import explanation_jobs as jobs
from caderneta.models import explanations, reasons, shapley
from caderneta.models.preparation import Preparation
from caderneta.models.training_jobs import portfolio_risk_scoring
from caderneta.models.versions import ModelVersions
from caderneta.models.workbench import BASELINE, BOOSTED
from caderneta.operators.execution import create_local_table
from tests.support import collect_sorted_rows


def get_scaled_test_features(model, examples):
    """Return the test split's features, standardized with the model's scaler and indexed by example key."""
    features_pdf = (
        examples[examples.split == "test"]
        .set_index(list(EXAMPLE_KEY))[list(FEATURES)]
        .astype(float)
    )
    means, stds = np.array([model.preparation.moments[name] for name in FEATURES]).T
    return ((features_pdf - means) / stds).fillna(0)


def test_feature_permutation_uses_each_value_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(explanations, "_ROWS_PER_RING", 100)
    df = spark.range(2000).selectExpr(
        "id AS borrower_id", "DATE '2024-01-01' AS quarter_start", "nullif(id, 5) AS x"
    )
    permuted_pdf = (
        explanations.with_permuted_features(df, ["x"])
        .selectExpr("x", "donor.x AS taken")
        .toPandas()
    )
    assert sorted(permuted_pdf.x.fillna(-1)) == sorted(permuted_pdf.taken.fillna(-1))
    assert abs(permuted_pdf.x.corr(permuted_pdf.taken)) < 0.1


def test_payment_feature_has_highest_permutation_importance(
    spark, sample_dir, sample_examples
):
    result_pdf = (
        jobs.permutation_importance(spark, sample_dir).toPandas().set_index("feature")
    )
    assert (
        set(result_pdf.index) == set(FEATURES) and result_pdf.base_loss.nunique() == 1
    )
    assert set(result_pdf.test_rows) == {(sample_examples.split == "test").sum()}
    assert (
        result_pdf.importance.idxmax() in ("paid_share", "unpaid_share", "late_mean")
        and result_pdf.importance.max() > 0.02
    )


def test_linear_contributions_sum_to_score_change(
    spark, sample_dir, sample_examples, out_dir, store
):
    factors_pdf = (
        jobs.borrower_top_factors(spark, sample_dir, out_dir)
        .toPandas()
        .sort_values("factor_rank")
    )
    versions = ModelVersions(store, BASELINE)
    model = versions.load(versions.active())
    train_pdf = sample_examples[sample_examples.split == "train"]
    means = [model.preparation.moments[name][0] for name in FEATURES]
    assert means == pytest.approx(list(train_pdf[list(FEATURES)].mean()))
    scaled_pdf = get_scaled_test_features(model, sample_examples)
    weights = model.learners[0].coefficientMatrix.toArray()
    assert (
        len(factors_pdf) == 5 * len(scaled_pdf)
        and store.read(f"{BASELINE}_coefficients").count() == weights.size
    )
    for example_key, group_pdf in factors_pdf.groupby(list(EXAMPLE_KEY)):
        contributions = (
            scaled_pdf.loc[example_key] * weights[group_pdf.predicted_state.iloc[0] - 1]
        )
        assert list(group_pdf.feature) == list(contributions.abs().nlargest(5).index)
        assert np.allclose(group_pdf.contribution, contributions[group_pdf.feature])
        assert np.allclose(group_pdf.total_contribution, contributions.sum())


def test_attributions_sum_to_model_log_odds(
    spark, sample_dir, sample_examples, boosted_store
):
    attributions_pdf = jobs.boosted_model_attributions(
        spark, sample_dir, boosted_store.root.uri
    ).toPandas()
    versions = ModelVersions(boosted_store, BOOSTED)
    model = versions.load(versions.active())
    scaled_pdf = get_scaled_test_features(model, sample_examples)
    assert len(attributions_pdf) == scaled_pdf.size
    for example_key, group_pdf in list(
        attributions_pdf.sort_values("factor_rank").groupby(list(EXAMPLE_KEY))
    )[::10]:
        margin = model.learners[group_pdf.predicted_state.iloc[0] - 1].predictRaw(
            Vectors.dense(scaled_pdf.loc[example_key])
        )[1]
        assert group_pdf.base_value.iloc[
            0
        ] + group_pdf.attribution.sum() == pytest.approx(2 * margin)
        assert group_pdf.attribution.abs().is_monotonic_decreasing
    top_factor_df = boosted_store.read(f"{BOOSTED}_portfolio_factors").where(
        "predicted_state IS NULL AND importance_rank = 1"
    )
    assert (
        top_factor_df.first().feature
        == attributions_pdf.attribution.abs()
        .groupby(attributions_pdf.feature)
        .mean()
        .idxmax()
    )


def test_leaf_shapley_values_match_average_over_all_permutations():
    conditions = {
        2: (0.0, math.inf, 0.3),
        0: (-1.0, 1.0, 0.5),
        3: (-math.inf, 0.5, 0.8),
    }
    points = np.random.default_rng(2).normal(size=(40, 4))

    def compute_coalition_value(point, coalition) -> float:
        probabilities = [
            low < point[i] <= high if i in coalition else share
            for i, (low, high, share) in conditions.items()
        ]
        return 7.0 * math.prod(probabilities)

    expected = np.zeros(points.shape)
    for row_idx, point in enumerate(points):
        for order in permutations(range(4)):
            for position, feature in enumerate(order):
                contribution = compute_coalition_value(
                    point, order[: position + 1]
                ) - compute_coalition_value(point, order[:position])
                expected[row_idx, feature] += contribution / math.factorial(4)
    assert np.allclose(
        shapley.shapley_values([shapley.make_leaf(7.0, conditions)], points), expected
    )


def make_formula_model(formula: str) -> SimpleNamespace:
    """Build a stub model whose risk score is a formula over paid_share (mean 0.8) and age (mean 40)."""
    scaler = Preparation({"paid_share": (0.8, 1.0), "age": (40.0, 1.0)})
    score = expr(
        formula.format(**{name: scaler.scaled(name) for name in scaler.features})
    )
    return SimpleNamespace(
        preparation=scaler, predict=lambda df: df.withColumn("risk_score", score)
    )


def test_linear_score_reasons_are_exact_and_skip_nulls(spark):
    df = create_local_table(
        spark,
        [(1, 0.3, 50), (2, None, 20)],
        "borrower_id int, paid_share double, age int",
    )
    reasons_df = reasons.top_reasons(
        make_formula_model("0.3 - 0.4 * {paid_share} - 0.001 * {age}"),
        df,
        ["borrower_id"],
    )
    assert [
        reason
        for *_, reason in collect_sorted_rows(
            reasons_df, "borrower_id", "reason_rank", "reason"
        )
    ] == [
        "Share of the amount due that was paid is 30% against an average of 80%, which raises the risk score by 0.200.",
        "Age is 50 years against an average of 40 years, which lowers the risk score by 0.010.",
        "Age is 20 years against an average of 40 years, which raises the risk score by 0.020.",
    ]


def test_local_surrogate_matches_weighted_least_squares_on_perturbations(spark):
    df = create_local_table(
        spark, [(1, 0.3, 42)], "borrower_id int, paid_share double, age int"
    )
    explanation = reasons.local_effects(
        make_formula_model("{paid_share} * {age} + {age}"), df, ["borrower_id"]
    ).first()
    masks, weights = reasons.build_perturbation_masks(2, 48)
    paid_share, age = (masks * [-0.5, 2.0]).T
    scores = paid_share * age + age
    design = np.column_stack([masks, np.ones(len(masks))])
    sqrt_weights = np.sqrt(weights)
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design * sqrt_weights[:, None], scores * sqrt_weights, rcond=None
    )
    assert (explanation.risk_score, *explanation.effects) == pytest.approx(
        (scores[0], *coefficients[:2])
    )
    assert explanation.fidelity == pytest.approx(
        1 - rss / (weights @ (scores - weights @ scores) ** 2)
    )


def test_reasons_are_consistent_with_portfolio_risk_scores(
    spark, sample_dir, boosted_store
):
    reasons_pdf = jobs.borrower_risk_reasons(
        spark, sample_dir, boosted_store.root.uri
    ).toPandas()
    scores_pdf = (
        portfolio_risk_scoring(spark, sample_dir, boosted_store.root.uri)
        .toPandas()
        .set_index("borrower_id")
    )
    assert len(reasons_pdf) == 3 * len(scores_pdf) and np.allclose(
        reasons_pdf.risk_score, scores_pdf.risk_score[reasons_pdf.borrower_id]
    )
    top_reasons_pdf = reasons_pdf[reasons_pdf.reason_rank == 1]
    assert (
        top_reasons_pdf.fidelity.median() > 0.8
        and top_reasons_pdf.effect.corr(top_reasons_pdf.risk_score) > 0.8
    )
