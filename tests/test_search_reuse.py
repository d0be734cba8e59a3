"""Tests for preprocessing that runs once per model search and is shared by all candidate models."""

import numpy as np
import pytest

from caderneta.credit.examples import EXPANDING, build_folds
from caderneta.models import selection
from caderneta.models.preparation import FEATURES_COLUMN, Preparation

LAST_FOLD = build_folds(EXPANDING)[-1]


@pytest.fixture
def examples(spark):
    return spark.range(0, 200, 1, 2).selectExpr(
        "id AS borrower_id",
        "add_months(DATE '2023-07-01', int(3 * (id % 5))) AS quarter_start",
        "1 + int(id % 2) AS label",
        "if(id % 11 = 0, NULL, id % 2 * 5 + id % 7) AS age",
        "sin(id) AS income",
    )


def test_prescaled_rows_produce_same_feature_vectors(spark):
    feature_names = [f"x{i}" for i in range(20)]
    df = spark.range(30).selectExpr(
        *[
            f"nullif(id, {n}) * {n} - 7 AS {name}"
            for n, name in enumerate(feature_names)
        ]
    )
    (scaler, row_count), raw_pdf = Preparation.learn(df, feature_names), df.toPandas()
    assert row_count == 30 and [
        mean for mean, _ in scaler.moments.values()
    ] == pytest.approx(list(raw_pdf.mean()))
    subset_scaler = scaler.only(["x19", "x0", "x9"])
    assert (
        subset_scaler.apply(scaler.scale(df)).select(FEATURES_COLUMN).collect()
        == subset_scaler.apply(df).select(FEATURES_COLUMN).collect()
    )


def test_covariance_is_numerically_stable_with_large_means_nulls_and_constants(spark):
    df = spark.range(0, 500, 1, 3).selectExpr(
        "1e9 + sin(id) AS large", "nullif(id % 7, 3) AS gaps", "0.1D AS flat"
    )
    covariances = selection._covariance_matrix(df, df.columns)
    assert covariances[:2, :2] == pytest.approx(
        df.toPandas().dropna().cov().to_numpy()[:2, :2], rel=1e-9
    )
    assert not covariances[2].any()
    assert all(
        np.isnan(selection._covariance_matrix(df.limit(size), df.columns)).all()
        for size in (0, 1)
    )
