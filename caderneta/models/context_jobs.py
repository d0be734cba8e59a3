"""Jobs that model a borrower's next payment state using regional economic features."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from caderneta.credit.examples import EXAMPLE_KEY, FEATURES
from caderneta.credit.ledger import CLOSING_DATE
from caderneta.models import outlook
from caderneta.models.classifiers import PREDICTION, fit_boosted
from caderneta.models.evaluation import log_loss, loss_on
from caderneta.models.hybrid import FORECAST_FEATURES
from caderneta.models.preparation import training_data
from caderneta.models.regional import REGIONAL_FEATURES, with_regional_features
from caderneta.models.transitions import (
    MOVE_PROBABILITIES,
    fit_transitions,
    predicted_and_observed,
)
from caderneta.models.workbench import Workbench
from caderneta.operators.execution import run_concurrently, materialize
from caderneta.prices.panel import RegionalSources, regional_panel
from caderneta.sources.tables import read_table, read_tables


def conditional_transition_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Predict held-out payment state transitions from the origin state, borrower features and regional forecasts."""
    payloads, municipalities = read_tables(
        spark, data_dir, "macro_payloads", "municipalities"
    )
    workbench, forecasts = run_concurrently(
        lambda: Workbench(spark, data_dir, out_dir, as_of),
        lambda: materialize(
            outlook.vintage_forecasts(
                payloads, municipalities, list(FORECAST_FEATURES), as_of
            )
        ),
    )
    transitions = workbench.features.withColumnsRenamed(
        {"payment_state": "from_state", "next_state": "to_state"}
    )
    transitions = materialize(
        outlook.with_outlook(
            transitions.dropna(subset="to_state"),
            municipalities,
            forecasts,
            FORECAST_FEATURES,
        )
    )
    is_test = col("quarter_start") >= workbench.first_test_quarter
    model = fit_transitions(
        transitions.filter(~is_test), [*FEATURES, *FORECAST_FEATURES.values()]
    )
    predictions = model.predict(transitions.filter(is_test))
    run_concurrently(
        lambda: workbench.save_and_activate(
            "conditional_transitions", model, tables={"forecasts": forecasts}
        ),
        lambda: workbench.store.write(
            "conditional_transition_matrices", predicted_and_observed(predictions)
        ),
    )
    return predictions.select(
        *EXAMPLE_KEY,
        "from_state",
        "to_state",
        *FORECAST_FEATURES.values(),
        *MOVE_PROBABILITIES,
    )


def regional_state_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    first_month: date = date(2022, 1, 1),
) -> DataFrame:
    """Add fuel price, food basket and HDI features to the boosted model and measure the log loss improvement."""
    workbench, sources = run_concurrently(
        lambda: Workbench(spark, data_dir, out_dir, as_of),
        lambda: RegionalSources.from_raw(partial(read_table, spark, data_dir)),
    )
    panel = regional_panel(sources, first_month, as_of)
    examples = with_regional_features(workbench.examples, sources.municipalities, panel)
    examples = workbench.store.write("regional_examples", examples)
    with training_data(
        examples.filter("split = 'train'"), [*FEATURES, *REGIONAL_FEATURES]
    ) as data:
        model, baseline_loss = run_concurrently(
            lambda: fit_boosted(data),
            lambda: loss_on(fit_boosted(data.only(FEATURES)), workbench.test),
        )
    predictions = model.predict(examples.filter("split = 'test'"))
    losses = predictions.agg(
        log_loss().alias("log_loss"),
        lit(baseline_loss).cast("double").alias("log_loss_without"),
    )
    gain_df = losses.withColumn(
        "gain", expr("1 - try_divide(log_loss, log_loss_without)")
    )
    run_concurrently(
        lambda: workbench.save_and_activate(
            "state_regional", model, fit_rows=data.count
        ),
        lambda: workbench.store.write("state_regional_gain", gain_df),
    )
    return predictions.select(*EXAMPLE_KEY, "label", *REGIONAL_FEATURES, *PREDICTION)
