"""Cluster payment behaviour with k-means as an unsupervised check on the rule-based labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, count, expr, lit, row_number, struct

from caderneta.credit.examples import EXAMPLE_KEY
from caderneta.credit.states import StateThresholds, payment_states
from caderneta.models.classifiers import SEED
from caderneta.models.preparation import FEATURES_COLUMN, repartition_for_training
from caderneta.operators.execution import map_concurrently, materialize

_DELAY = "if(paid_cents > 0, datediff(paid_on, due_on), NULL)"
_TIMINGS = {
    "on_time_share": f"{_DELAY} <= {StateThresholds.grace_days}",
    "late_share": f"{_DELAY} BETWEEN {StateThresholds.grace_days + 1} AND {StateThresholds.late_days}",
    "very_late_share": f"{_DELAY} > {StateThresholds.late_days}",
    "unpaid_share": f"{_DELAY} IS NULL",
}
SHARES = (*_TIMINGS, "paid_share")


def payment_shares(instalments: DataFrame, as_of: date) -> DataFrame:
    """Compute the payment state, instalment shares by timing and paid-to-due ratio per borrower and quarter."""
    timing_flags = {
        name: expr(f"if({condition}, 1, 0)") for name, condition in _TIMINGS.items()
    }
    return payment_states(instalments, as_of, also_sum=timing_flags).selectExpr(
        *EXAMPLE_KEY,
        "payment_state",
        *[f"{name} / instalment_count AS {name}" for name in _TIMINGS],
        "least(paid_cents / due_cents, 1) AS paid_share",
    )


def _with_clusters(df: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    """Add `cluster` from the lowest-cost k-means run, collapsing duplicate feature vectors into weighted points."""
    assembler = VectorAssembler(inputCols=list(SHARES), outputCol=FEATURES_COLUMN)
    points = assembler.transform(
        repartition_for_training(materialize(df.groupBy(*SHARES).count()), SHARES)
    )
    if (distinct_count := points.count()) < 2:
        return df.withColumn("cluster", lit(0))
    # Use the row solver: the block solver fails when initialisation finds fewer than k centroids.
    params = {
        "k": min(num_clusters, distinct_count),
        "solver": "row",
        "maxIter": 100,
        "tol": 0.0,
    }
    params |= {"weightCol": "count", "predictionCol": "cluster"}
    models = map_concurrently(
        lambda run: KMeans(seed=SEED + run, **params).fit(points), range(num_runs)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(assembler.transform(df)).drop(FEATURES_COLUMN)


def with_patterns(df: DataFrame, num_clusters: int = 5, num_runs: int = 8) -> DataFrame:
    """Add each row's `pattern` (its cluster, numbered from 1 by descending size) and `distance` to the centroid."""
    clustered_df = _with_clusters(df, num_clusters, num_runs)
    centroids = clustered_df.groupBy("cluster").agg(
        row_number()
        .over(Window.orderBy(count("*").desc(), "cluster"))
        .alias("pattern"),
        struct(*[avg(name).alias(name) for name in SHARES]).alias("mean"),
    )
    distance_expr = (
        "sqrt("
        + " + ".join(f"pow({name} - mean.{name}, 2)" for name in SHARES)
        + ") AS distance"
    )
    return clustered_df.join(broadcast(centroids), "cluster").selectExpr(
        *df.columns, "pattern", distance_expr
    )
