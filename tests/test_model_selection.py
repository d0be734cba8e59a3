from datetime import date

import numpy as np
import pytest
from caderneta.credit.ledger import CLOSING_DATE
from caderneta.models import selection
from caderneta.models.preparation import fit_partitions, training_data
from caderneta.models.workbench import Workbench
from caderneta.operators.execution import create_local_table
from tests.support import compute_baseline_log_loss

PAYMENT_FEATURES = {"paid_share", "unpaid_share", "late_mean"}
VALIDATION_QUARTERS = [
    date(2023, 10, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
]


def compute_fold_baseline_loss(examples, quarter: date) -> float:
    return compute_baseline_log_loss(
        examples[examples.quarter_start < quarter],
        examples[examples.quarter_start == quarter],
    )


def test_collinear_features_have_capped_vif_and_are_dropped_alphabetically(spark):
    df = create_local_table(
        spark,
        [(n, 2.0 * n, 7.0 - n, 1.0) for n in range(9)],
        "c int, b double, a double, flat double",
    )
    results = selection.filter_features(df, df.columns)
    assert [
        (result.feature, result.vif, result.verdict, result.drop_round)
        for result in results
    ] == [
        ("flat", None, "low_variance", None),
        ("a", 1e6, "collinear", 1),
        ("b", 1e6, "collinear", 2),
        ("c", 1.0, "kept", None),
    ]
    (single_row_result,) = selection.filter_features(df.limit(1), ["a"])
    assert (single_row_result.variance, single_row_result.verdict) == (
        None,
        "low_variance",
    )


def test_swarm_search_finds_known_optimal_feature_subset(spark):
    evaluated_subsets = []

    def compute_loss(subset):
        evaluated_subsets.append(subset)
        return 0.5 if {"b", "g"} <= set(subset) else 1.0

    trials = selection.swarm_search(
        list("abcdefghij"), compute_loss, particles=10, patience=8
    )
    assert min(trials, key=lambda trial: trial.cost).features == "b,g"
    assert len(evaluated_subsets) == len(set(evaluated_subsets)) < 2**10 / 5


def test_random_forest_uses_configured_partitions_regardless_of_input_partitioning(
    spark, tiny_dir
):
    train_df = Workbench(spark, tiny_dir, None, CLOSING_DATE).train
    rankings = []
    for num_partitions in (1, 7):
        with training_data(train_df.repartition(num_partitions)) as data:
            assert data.rows.rdd.getNumPartitions() == fit_partitions(spark) > 1
            rankings.append([name for name, _, _ in selection.rank_by_importance(data)])
    assert rankings[0] == rankings[1]
