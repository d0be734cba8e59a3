"""Tests that the model stage comparison starts training early and limits concurrent copies of the training data."""

from threading import Event
from time import sleep
from types import SimpleNamespace

from caderneta.credit.examples import FEATURES
from caderneta.models import training_jobs


def test_basic_stages_do_not_wait_for_hybrid_inputs_and_boosted_stages_run_sequentially(
    spark, monkeypatch
):
    groups = {
        "basic": list(FEATURES),
        "engineered": ["debt"],
        "embedding": ["habit"],
        "forecasts": ["outlook"],
    }
    features = [name for group in groups.values() for name in group]
    df = spark.range(4).selectExpr(
        "id AS borrower_id",
        "DATE '2024-01-01' AS quarter_start",
        *[f"id AS {name}" for name in features],
    )
    basic_fit_done = Event()
    active_fits = []
    concurrent_fit_counts = []

    def fake_fit_boosted(data) -> float:
        active_fits.append(data)
        sleep(0.3)
        concurrent_fit_counts.append(len(active_fits))
        active_fits.pop()
        basic_fit_done.set()
        return 1 / len(data.preparation.features)

    def fake_hybrid_inputs(workbench) -> SimpleNamespace:
        assert basic_fit_done.wait(10)
        return SimpleNamespace(
            train=df, test=df, features=features, feature_groups=groups
        )

    monkeypatch.setattr(training_jobs, "Workbench", lambda *args: fake_workbench)
    monkeypatch.setattr(training_jobs, "hybrid_inputs", fake_hybrid_inputs)
    monkeypatch.setattr(training_jobs, "fit_boosted", fake_fit_boosted)
    monkeypatch.setattr(training_jobs, "fit_logistic", lambda data: 1.0)
    monkeypatch.setattr(training_jobs, "loss_on", lambda loss, test: loss)
    fake_workbench = SimpleNamespace(
        train=df, test=df, store=SimpleNamespace(write=lambda name, table: table)
    )
    stages = training_jobs.model_stage_gains(spark, "").select(
        "stage_no", "stage", "feature_count", "log_loss"
    )
    expected_boosted = [
        (2 + index, f"boosted_{group}", 9 + index, 1 / (9 + index))
        for index, group in enumerate(groups)
    ]
    assert sorted(stages.collect()) == [
        (1, "logistic_basic", 9, 1.0),
        *expected_boosted,
    ]
    assert concurrent_fit_counts == [1] * 4
