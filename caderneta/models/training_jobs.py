"""Jobs that train, save, apply and update models. Models are saved under `<out_dir>/models`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from caderneta.credit.examples import EXAMPLE_KEY, FEATURES
from caderneta.credit.ledger import CLOSING_DATE
from caderneta.credit.recovery import build_recovery_dataset
from caderneta.credit.states import score_band
from caderneta.functions.dates import get_quarter_start, shift_months
from caderneta.macro.series import INFLATION
from caderneta.models import outlook, sequences
from caderneta.models.classifiers import (
    PREDICTION,
    PROBABILITIES,
    continue_boosting,
    fit_boosted,
    fit_logistic,
)
from caderneta.models.evaluation import (
    is_lower_loss,
    log_loss,
    loss_on,
    validation_tables,
)
from caderneta.models.hybrid import hybrid_inputs
from caderneta.models.preparation import TrainingData, training_data
from caderneta.models.recovery import fit_recovery, recovery_errors
from caderneta.models.versions import ModelVersions
from caderneta.models.workbench import (
    BASELINE,
    BOOSTED,
    HYBRID,
    RECOVERY,
    RETRAINED,
    SELECTED_FEATURES,
    FitFunction,
    Workbench,
)
from caderneta.monitoring import drift
from caderneta.operators.execution import (
    map_concurrently,
    run_concurrently,
    create_local_table,
    materialize,
)
from caderneta.sources.store import Store
from caderneta.sources.tables import read_table, read_tables

_PREDICTION_COLUMNS = (*EXAMPLE_KEY, "label", *PREDICTION)


def state_baseline_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Fit the multinomial logistic regression baseline and predict on the holdout set (the last six months)."""
    bench = Workbench(spark, data_dir, out_dir, as_of)
    model = bench.versions(BASELINE).load(
        bench.train_and_activate(BASELINE, fit_logistic)
    )
    predictions = bench.store.write(
        f"{BASELINE}_predictions",
        model.predict(bench.test).select(*_PREDICTION_COLUMNS),
    )
    bench.store.write_all(validation_tables(BASELINE, predictions))
    return predictions


def state_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Fit the main gradient-boosted tree model, predict on the holdout set and compare with the baseline."""
    bench = Workbench(spark, data_dir, out_dir, as_of)
    with training_data(bench.train) as data:
        model, baseline_loss = run_concurrently(
            lambda: fit_boosted(data), lambda: loss_on(fit_logistic(data), bench.test)
        )
    predictions, _ = run_concurrently(
        lambda: bench.store.write(
            f"{BOOSTED}_predictions",
            model.predict(bench.test).select(*_PREDICTION_COLUMNS),
        ),
        lambda: bench.save_and_activate(BOOSTED, model, fit_rows=data.count),
    )
    gain = predictions.agg(
        log_loss().alias("log_loss"),
        lit(baseline_loss).cast("double").alias("baseline_log_loss"),
    )
    gain = gain.withColumn("gain", expr("1 - try_divide(log_loss, baseline_log_loss)"))
    bench.store.write_all(
        {**validation_tables(BOOSTED, predictions), f"{BOOSTED}_gain": gain}
    )
    return predictions


def two_stage_state_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Forecast regional inflation, then predict the next payment state from borrower features and the forecast."""
    payloads, municipalities = read_tables(
        spark, data_dir, "macro_payloads", "municipalities"
    )
    bench, forecasts = run_concurrently(
        lambda: Workbench(spark, data_dir, out_dir, as_of),
        lambda: materialize(
            outlook.vintage_forecasts(payloads, municipalities, [INFLATION], as_of)
        ),
    )
    examples = materialize(
        outlook.with_outlook(
            bench.examples, municipalities, forecasts, {INFLATION: "inflation_forecast"}
        )
    )
    with training_data(
        examples.filter("split = 'train'"), [*FEATURES, "inflation_forecast"]
    ) as data:
        model = fit_boosted(data)
    bench.save_and_activate(
        "two_stage",
        model,
        tables={"inflation_forecasts": forecasts},
        fit_rows=data.count,
    )
    return model.predict(examples.filter("split = 'test'")).select(
        *_PREDICTION_COLUMNS, "inflation_forecast"
    )


def hybrid_state_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    selected_only: bool = False,
) -> DataFrame:
    """Fit the final model on all inputs: basic and engineered features, sequence embedding, macro forecasts.

    Returns the holdout predictions and writes scores for currently active borrowers.
    With `selected_only`, uses only the features that feature_selection_run has stored in `out_dir`.
    """
    bench = Workbench(spark, data_dir, out_dir, as_of)
    selected_features = (
        [row.feature for row in bench.store.read(SELECTED_FEATURES).collect()]
        if selected_only
        else None
    )
    inputs = hybrid_inputs(bench)
    with training_data(inputs.train, selected_features or inputs.features) as data:
        model = fit_boosted(data)
    first_stage_artifacts = {
        "tables": {"forecasts": inputs.forecasts},
        "network_hidden": inputs.network.hidden,
        "network_weights": inputs.network.weights.tolist(),
    }
    predictions, version = run_concurrently(
        lambda: bench.store.write(
            f"{HYBRID}_predictions",
            model.predict(inputs.test).select(*_PREDICTION_COLUMNS),
        ),
        lambda: bench.save_and_activate(
            HYBRID, model, fit_rows=data.count, **first_stage_artifacts
        ),
    )
    run_concurrently(
        lambda: bench.store.write_all(validation_tables(HYBRID, predictions)),
        lambda: _store_scores(
            bench, f"{HYBRID}_portfolio_scores", model.predict(inputs.current), version
        ),
    )
    return predictions


def model_stage_gains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Measure the holdout gain of each increase in complexity, from the baseline to the final model.

    Gain is the relative reduction in log loss. A stage without a positive gain is not worth maintaining.
    The basic stages run while the hybrid inputs are built, using the cores left idle by the neural network.
    """
    bench = Workbench(spark, data_dir, out_dir, as_of)

    def evaluate(
        fit: FitFunction,
        data: TrainingData,
        features: Sequence[str],
        test_df: DataFrame,
    ) -> tuple[int, float | None]:
        return len(features), loss_on(fit(data.only(features)), test_df)

    def evaluate_basic_stages() -> dict[str, tuple[int, float | None]]:
        fit_fns = {"logistic_basic": fit_logistic, "boosted_basic": fit_boosted}
        with training_data(bench.train) as data:
            return dict(
                zip(
                    fit_fns,
                    map_concurrently(
                        lambda fit: evaluate(fit, data, FEATURES, bench.test),
                        fit_fns.values(),
                    ),
                )
            )

    def evaluate_hybrid_stages() -> dict[str, tuple[int, float | None]]:
        inputs = hybrid_inputs(bench)
        _, *steps = zip(
            inputs.feature_groups, accumulate(inputs.feature_groups.values())
        )
        # Run the stages sequentially, since each caches a binned copy of the examples for every state.
        with training_data(inputs.train, inputs.features) as data:
            return {
                f"boosted_{group}": evaluate(fit_boosted, data, features, inputs.test)
                for group, features in steps
            }

    basic_results, hybrid_results = run_concurrently(
        evaluate_basic_stages, evaluate_hybrid_stages
    )
    stages = basic_results | hybrid_results
    losses = [loss for _, loss in stages.values()]

    def compute_gain(loss: float | None, reference_loss: float | None) -> float | None:
        return 1 - loss / reference_loss if reference_loss else None

    rows = [
        (
            stage_no,
            stage,
            stages[stage][0],
            loss,
            compute_gain(loss, previous_loss),
            compute_gain(loss, losses[0]),
        )
        for stage_no, (stage, loss, previous_loss) in enumerate(
            zip(stages, losses, [None, *losses]), 1
        )
    ]
    schema = "stage_no int, stage string, feature_count int, log_loss double, step_gain double, total_gain double"
    return bench.store.write(
        "model_stage_gains", create_local_table(spark, rows, schema)
    )


def portfolio_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Score the borrowers active in the quarter of `as_of` with the saved boosted model, and assign risk bands.

    Trains a model first if none is saved. Scores for other quarters are left unchanged.
    """
    bench = Workbench(spark, data_dir, out_dir, as_of)
    version, model = bench.active_model(BOOSTED, fit_boosted)
    return _store_scores(
        bench,
        "portfolio_scores",
        model.predict(bench.features.filter(bench.is_current)),
        version,
    )


def _store_scores(
    bench: Workbench, table: str, predictions: DataFrame, version: str
) -> DataFrame:
    """Assign risk bands to the predictions and overwrite the current quarter's partition of `table`."""
    scores = predictions.select(
        "borrower_id",
        "payment_state",
        *PROBABILITIES,
        "risk_score",
        score_band(col("risk_score")).alias("band"),
        lit(version).alias("model_version"),
        "quarter_start",
    )
    stored = bench.store.amend(
        table, scores, "quarter_start", replacing=[get_quarter_start(bench.as_of)]
    )
    return stored.drop("model_version", "quarter_start")


def recovery_rate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Fit a recovery rate regression on defaults before `test_from` and predict on those from that date onwards."""
    store = Store(spark, out_dir)
    defaults = materialize(
        build_recovery_dataset(*read_tables(spark, data_dir, "loans", "borrowers"))
    )
    train_df = defaults.filter(col("default_on") < test_from)
    model = fit_recovery(train_df)
    predictions = model.predict(defaults.filter(col("default_on") >= test_from))
    versions = ModelVersions(store, RECOVERY)
    run_concurrently(
        lambda: versions.activate(versions.save(model, fitted_before=test_from)),
        lambda: store.write(
            "recovery_rate_errors", recovery_errors(predictions, train_df)
        ),
    )
    return predictions.select(
        "loan_id", "recovery_rate", "predicted_rate", "predicted_lgd"
    )


def drift_triggered_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    incumbent_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Retrain on the last 18 months if inputs have drifted; promote the new model only if its loss is lower.

    Both models are evaluated on the latest labelled quarter. The active version, which an earlier run may have
    promoted, is replaced only by one with a lower loss on that quarter, and is retained for rollback.
    """

    def compute_max_drift() -> Row:
        psi_df = drift.population_stability(
            drift.input_samples(read_table(spark, data_dir, "model_scores"), as_of)
        )
        return psi_df.selectExpr(
            "max(psi) AS max_psi", "bool_or(drifted) AS drifted"
        ).first()

    bench, drift_summary = run_concurrently(
        lambda: Workbench(spark, data_dir, out_dir, as_of), compute_max_drift
    )
    holdout_quarter = bench.last_labelled_quarter
    holdout = bench.quarters(holdout_quarter)
    train_windows = {"incumbent": (None, incumbent_before)}
    if drift_summary.drifted:
        train_windows["retrained"] = (
            shift_months(holdout_quarter, -drift.BASELINE_MONTHS),
            holdout_quarter,
        )
    versions = bench.versions(RETRAINED)

    def fit_and_evaluate(candidate: str):
        with training_data(bench.quarters(*train_windows[candidate])) as data:
            model = fit_logistic(data) if data.count else None
        return model, data.count, loss_on(model, holdout) if model else None

    results = dict(
        zip(train_windows, map_concurrently(fit_and_evaluate, train_windows))
    )
    losses = [loss for _, _, loss in results.values() if loss is not None]
    best_candidate = (
        "retrained" if len(losses) == 2 and losses[1] < losses[0] else "incumbent"
    )
    active_version = versions.active()
    active_loss = (
        loss_on(versions.load(active_version), holdout) if active_version else None
    )
    holdout_rows, rows = holdout.count(), []
    for candidate, (model, fit_rows, loss) in results.items():
        rows.append(
            (
                candidate,
                fit_rows,
                holdout_rows,
                drift_summary.max_psi,
                loss,
                candidate == best_candidate,
            )
        )
        if model:
            start, end = train_windows[candidate]
            version = versions.save(
                model,
                fitted_from=start,
                fitted_before=end,
                fit_rows=fit_rows,
                log_loss=loss,
            )
            if (
                is_lower_loss(loss, active_loss)
                or candidate == "incumbent"
                and not active_version
            ):
                versions.activate(version)
                active_loss = loss
    schema = """candidate string, fit_rows bigint, holdout_rows bigint, max_psi double, log_loss double,
                is_active boolean"""
    return create_local_table(spark, rows, schema)


def incremental_model_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Add trees to the saved boosted model for the quarters labelled since it was fitted.

    Returns a row for the 'saved' model and, if there are new examples, one for the 'updated' model. Both are
    evaluated on the latest labelled quarter, held out from training; the update is activated if its loss is lower.
    """
    bench = Workbench(spark, data_dir, out_dir, as_of)
    versions = bench.versions(BOOSTED)
    version, model = bench.active_model(BOOSTED, fit_boosted)
    metadata = versions.facts(version)
    new_examples = bench.quarters(
        date.fromisoformat(metadata["fitted_before"]), bench.last_labelled_quarter
    )
    holdout = bench.quarters(bench.last_labelled_quarter)
    new_rows, holdout_rows, loss = run_concurrently(
        new_examples.count, holdout.count, lambda: loss_on(model, holdout)
    )
    rows = [
        (
            "saved",
            model.tree_count,
            metadata["fit_rows"],
            0,
            holdout_rows,
            loss,
            version,
        )
    ]
    if new_rows:
        updated_model = continue_boosting(model, new_examples)
        new_loss = loss_on(updated_model, holdout)
        fit_rows = metadata["fit_rows"] + new_rows
        new_version = versions.save(
            updated_model,
            parent=version,
            fitted_before=bench.last_labelled_quarter,
            fit_rows=fit_rows,
            log_loss=new_loss,
        )
        if holdout_rows and new_loss < loss:
            versions.activate(new_version)
        rows.append(
            (
                "updated",
                updated_model.tree_count,
                fit_rows,
                new_rows,
                holdout_rows,
                new_loss,
                new_version,
            )
        )
    active_version = versions.active()
    return create_local_table(
        spark,
        [(*row, row_version == active_version) for *row, row_version in rows],
        """candidate string, tree_count int, fit_rows bigint, new_rows bigint, holdout_rows bigint,
           log_loss double, is_active boolean""",
    )


def payment_sequence_embedding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = CLOSING_DATE,
    dimensions: int = 8,
    retrain: bool = True,
) -> DataFrame:
    """Learn a fixed-length embedding of each borrower's sequence of amounts and delays with an LSTM.

    If `retrain` is false, reuse the network saved in `out_dir` so new embeddings are comparable with earlier ones.
    """
    store = Store(spark, out_dir)
    histories = materialize(
        sequences.monthly_sequences(read_table(spark, data_dir, "instalments"), as_of)
    )
    if retrain:
        network, losses = sequences.train_network(histories, dimensions)
        sequences.save_network(store, network, epoch_losses=losses, fitted_until=as_of)
    return store.write(
        "payment_embeddings",
        sequences.final_embeddings(histories, sequences.load_network(store)),
    )
