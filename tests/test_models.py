"""Tests for training jobs, evaluated on holdout data against a baseline that predicts the training class priors."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col, lit

from caderneta.credit.examples import FEATURES
from caderneta.models import training_jobs as jobs
from caderneta.models.classifiers import (
    PROBABILITIES,
    fit_boosted,
    fit_forest,
    fit_logistic,
)
from caderneta.models.preparation import FEATURES_COLUMN, Preparation, training_data
from caderneta.models.versions import ModelVersions
from caderneta.models.workbench import BASELINE, BOOSTED, Workbench
from caderneta.operators.execution import create_local_table
from caderneta.plain_sql import build_standalone_sql
from caderneta.sources.store import Store
from tests.support import (
    assert_same_rows,
    validate_and_compute_relative_loss,
    compute_baseline_log_loss,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


def test_cached_features_are_reused_until_inputs_or_as_of_date_change(
    spark, tmp_path, out_dir
):
    def get_feature_files(as_of: date) -> list[str]:
        return Workbench(spark, data_dir, out_dir, as_of).features.inputFiles()

    instalment = (1, 1, 1, 1, date(2024, 1, 5), 1000, None, None, datetime(2024, 1, 1))
    data_dir = write_inputs(tmp_path, instalments=[instalment], borrowers=[])
    initial_files = get_feature_files(date(2024, 6, 30))
    assert get_feature_files(date(2024, 6, 30)) == initial_files
    write_inputs(tmp_path, instalments=[instalment, instalment])
    assert (
        initial_files
        != get_feature_files(date(2024, 6, 30))
        != get_feature_files(date(2024, 9, 30))
    )


def test_scaler_outputs_dense_vector_with_size_metadata(spark):
    df = create_local_table(
        spark, [(None, 1, 1.0, 5.0)], "a double, b int, c double, d double"
    )
    scaled_df = Preparation(dict.fromkeys("abcd", (1.0, 2.0))).apply(df)
    vector = scaled_df.first()[FEATURES_COLUMN]
    assert isinstance(vector, DenseVector) and list(vector) == [0, 0, 0, 2]
    assert scaled_df.schema[FEATURES_COLUMN].metadata["ml_attr"]["num_attrs"] == 4


def test_baseline_model_outperforms_class_priors(
    spark, sample_dir, sample_examples, out_dir, store
):
    predictions = jobs.state_baseline_model(spark, sample_dir, out_dir).toPandas()
    assert validate_and_compute_relative_loss(predictions, sample_examples) < 0.90
    assert ModelVersions(store, BASELINE).active()
    metrics = store.read(f"{BASELINE}_class_metrics").toPandas()
    assert (
        metrics.hits.sum() == (predictions.label == predictions.predicted_state).sum()
    )
    assert store.read(f"{BASELINE}_confusion").toPandas().scores.sum() == len(
        predictions
    )


def test_boosted_model_outperforms_class_priors(boosted_store, sample_examples):
    assert (
        validate_and_compute_relative_loss(
            boosted_store.read(f"{BOOSTED}_predictions").toPandas(), sample_examples
        )
        < 0.85
    )
    report = boosted_store.read(f"{BOOSTED}_gain").first()
    assert report.gain == pytest.approx(1 - report.log_loss / report.baseline_log_loss)


def test_two_stage_model_uses_only_forecasts_available_at_cutoff(
    spark, sample_dir, sample_examples, out_dir, store
):
    predictions = jobs.two_stage_state_model(spark, sample_dir, out_dir)
    assert (
        validate_and_compute_relative_loss(predictions.toPandas(), sample_examples)
        < 0.88
    )
    expected_sql = f"""
        WITH macro_payloads AS (FROM main.macro_payloads WHERE fetched_at < '2025-01-01'),
        outlook AS (
            SELECT localidade, avg(forecast) AS mean FROM ({build_standalone_sql("macro_ar2_forecast")})
            WHERE variavel = 'IPCA' GROUP BY ALL
        )
        SELECT borrower_id, coalesce(mean, (SELECT mean FROM outlook WHERE localidade = 'Brasil')) AS inflation_forecast
        FROM ({build_standalone_sql("credit_training_set")})
        LEFT JOIN (
            SELECT DISTINCT ON (borrower_id) * FROM borrowers WHERE updated_at < '2025-01-01' ORDER BY updated_at DESC
        ) USING (borrower_id)
        LEFT JOIN municipalities USING (municipality_id)
        LEFT JOIN outlook ON localidade = state_name
        WHERE quarter_start = '2024-10-01'"""
    forecasts = predictions.where("quarter_start = '2024-10-01'").select(
        "borrower_id", "inflation_forecast"
    )
    assert_same_rows(forecasts, run_sql(expected_sql, sample_dir))
    versions = ModelVersions(store, "two_stage")
    assert Store(spark, versions.folder(versions.active()).uri).exists(
        "inflation_forecasts"
    )


def test_scoring_uses_saved_model_and_overwrites_only_scored_quarter(
    spark, sample_dir, boosted_store
):
    out_dir = boosted_store.root.uri
    q1_count = jobs.portfolio_risk_scoring(
        spark, sample_dir, out_dir, as_of=date(2025, 3, 31)
    ).count()
    for _ in range(2):
        scores = jobs.portfolio_risk_scoring(spark, sample_dir, out_dir).toPandas()
    active_borrowers = run_sql(
        f"FROM ({build_standalone_sql('payment_states')}) WHERE quarter_start = '2025-04-01'",
        sample_dir,
    )
    assert sorted(scores.borrower_id) == sorted(
        active_borrowers["borrower_id"].to_pylist()
    )
    assert (
        scores.band == np.digitize(scores.risk_score, [0.2, 0.4, 0.6, 0.8]) + 1
    ).all()
    defaulters = scores[scores.payment_state >= 4]
    on_time_payers = scores[scores.payment_state == 1]
    assert defaulters.risk_score.mean() > on_time_payers.risk_score.mean() + 0.1
    version = ModelVersions(boosted_store, BOOSTED).active()
    stored_counts = (
        boosted_store.read("portfolio_scores")
        .groupBy("quarter_start", "model_version")
        .count()
    )
    assert collect_sorted_rows(stored_counts) == [
        (date(2025, 1, 1), version, q1_count),
        (date(2025, 4, 1), version, len(scores)),
    ]


def test_incremental_update_preserves_saved_trees_and_improves_stale_model(
    spark, sample_dir, out_dir, store
):
    jobs.portfolio_risk_scoring(spark, sample_dir, out_dir, as_of=date(2023, 3, 31))
    versions = ModelVersions(store, BOOSTED)
    stale_version = versions.active()
    saved, updated = (
        jobs.incremental_model_update(spark, sample_dir, out_dir)
        .orderBy("candidate")
        .collect()
    )
    assert (
        updated.log_loss < saved.log_loss and updated.is_active and not saved.is_active
    )
    assert (
        updated.fit_rows == saved.fit_rows + updated.new_rows
        and updated.tree_count > saved.tree_count
    )
    old_model = versions.load(stale_version)
    new_model = versions.load(versions.active())
    assert [learner.toDebugString for learner in new_model.learners[:5]] == [
        learner.toDebugString for learner in old_model.learners
    ]
    assert collect_sorted_rows(
        jobs.incremental_model_update(spark, sample_dir, out_dir),
        "candidate",
        "log_loss",
    ) == [("saved", pytest.approx(updated.log_loss))]


def test_drift_triggers_retraining_that_can_be_rolled_back(
    spark, sample_dir, sample_examples, out_dir, store
):
    result = jobs.drift_triggered_retrain(
        spark, sample_dir, out_dir, incumbent_before=date(2022, 7, 1)
    )
    incumbent, retrained = result.orderBy("candidate").collect()
    quarter = sample_examples.quarter_start
    train = sample_examples[
        (quarter >= date(2023, 7, 1)) & (quarter <= date(2024, 10, 1))
    ]
    holdout = sample_examples[quarter == date(2025, 1, 1)]
    assert (retrained.fit_rows, retrained.holdout_rows) == (len(train), len(holdout))
    assert retrained.log_loss < min(
        incumbent.log_loss, 0.9 * compute_baseline_log_loss(train, holdout)
    )
    assert retrained.max_psi > 0.15 and retrained.is_active and not incumbent.is_active
    versions = ModelVersions(store, "state_retrained")
    assert versions.facts(versions.active())["fitted_from"] == "2023-07-01"
    assert versions.facts(versions.roll_back())["log_loss"] == incumbent.log_loss
    with pytest.raises(ValueError, match="no earlier active version"):
        versions.roll_back()


def test_incumbent_stays_active_without_drift_or_examples(spark, tmp_path):
    empty_data_dir = write_inputs(
        tmp_path, model_scores=[], instalments=[], borrowers=[]
    )
    assert collect_sorted_rows(jobs.drift_triggered_retrain(spark, empty_data_dir)) == [
        ("incumbent", 0, 0, None, None, True)
    ]
    with pytest.raises(ValueError, match="no examples"):
        jobs.state_baseline_model(spark, empty_data_dir)


def test_recovery_model_outperforms_mean_and_handles_unseen_values(
    spark, sample_dir, out_dir, store
):
    predictions = jobs.recovery_rate_model(spark, sample_dir, out_dir).toPandas()
    errors = store.read("recovery_rate_errors").first()
    assert errors.rmse == pytest.approx(
        np.sqrt(((predictions.predicted_rate - predictions.recovery_rate) ** 2).mean())
    )
    assert errors.rmse < 0.8 * errors.rmse_of_mean
    versions = ModelVersions(store, "recovery_rate")
    schema = """contacts int, agreement string, product_kind string, default_cents long, days_to_default int,
                income double"""
    unseen_df = create_local_table(
        spark, [(None,) * 6, (-4, "new", "", 10**15, -9, 1e-9)], schema
    )
    assert all(
        0 <= row.predicted_rate <= 1
        for row in versions.load(versions.active()).predict(unseen_df).collect()
    )


@pytest.mark.parametrize(
    "fit", [fit_logistic, fit_forest, lambda data: fit_boosted(data, tree_count=2)]
)
@pytest.mark.parametrize("label", ["2", "1 + int(id % 2)"])
def test_predicts_five_probabilities_with_missing_classes_and_null_features(
    spark, fit, label
):
    df = spark.range(100).selectExpr(
        "id AS borrower_id", "DATE '2024-01-01' AS quarter_start", f"{label} AS label"
    )
    df = df.withColumns(
        dict.fromkeys(FEATURES, lit(None).cast("double"))
        | {"paid_share": col("label") / 2}
    )
    with training_data(df) as data:
        predictions = fit(data).predict(df).toPandas()
    assert np.allclose(predictions[list(PROBABILITIES)].sum(axis=1), 1)
    assert (predictions.predicted_state == predictions.label).all()
