"""Tests for jobs that apply and audit saved models. The jobs share a directory so each model is trained only once."""

from datetime import date
from functools import partial

import numpy as np
import pytest

from caderneta.credit.examples import EXAMPLE_KEY
from caderneta.models import training_jobs
from caderneta.models.transitions import fit_transitions
from caderneta.models.versions import ModelVersions
from caderneta.models.workbench import RETRAINED
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


def test_promoted_model_stays_active_after_run_without_drift(
    spark, sample_dir, out_dir, store
):
    versions = ModelVersions(store, RETRAINED)
    incumbent_cutoff = date(2022, 7, 1)
    retrain = partial(
        training_jobs.drift_triggered_retrain,
        spark,
        sample_dir,
        out_dir,
        incumbent_before=incumbent_cutoff,
    )
    retrain()
    promoted_version = versions.active()
    no_drift_result = retrain(as_of=date(2021, 12, 31))
    assert collect_sorted_rows(no_drift_result, "candidate") == [("incumbent",)]
    assert (
        versions.active() == promoted_version
        and versions.facts(promoted_version)["fitted_from"]
    )


def test_transition_model_learns_synthetic_effect_of_state_and_outlook(spark):
    transitions_df = spark.range(600).selectExpr(
        "id AS borrower_id",
        "DATE '2024-01-01' AS quarter_start",
        "int(id % 3) AS from_state",
        "double(id % 2) AS outlook",
        "if(outlook = 1 AND from_state = 2, 5, from_state) AS to_state",
    )
    predictions = fit_transitions(transitions_df, ["outlook"]).predict(transitions_df)
    assert (
        predictions.selectExpr("min(array(p0, p1, p2, p3, p4, p5)[to_state])").first()[
            0
        ]
        > 0.8
    )
