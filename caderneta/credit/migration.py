"""Migration between payment states as a Markov chain whose transition matrix varies with time and inflation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    lit,
    struct,
    when,
)

from caderneta.credit.states import ALL_STATES, DEFAULT_STATES
from caderneta.macro.regimes import HIGH, LOW, with_regime

OVERALL = "all"
SCENARIOS = (OVERALL, HIGH, LOW)

_TRANSITION_KEY = ["from_state", "to_state"]


def with_next_state(states: DataFrame) -> DataFrame:
    """Add next_state, the borrower's state in the next calendar quarter; null if that quarter has no row.

    Each borrower has one row per quarter, so window partition size is bounded by the number of quarters.
    """
    borrower_window = Window.partitionBy("borrower_id").orderBy("quarter_start")
    is_consecutive = lead("quarter_start").over(borrower_window) == add_months(
        "quarter_start", 3
    )
    return states.withColumn(
        "next_state", when(is_consecutive, lead("payment_state").over(borrower_window))
    )


def count_quarterly_transitions(states: DataFrame) -> DataFrame:
    """Count `borrowers` per quarter and state transition; to_state is null if there is no next state.

    The result is sufficient to build the transition matrices and has at most 42 rows per quarter.
    """
    transitions = with_next_state(states).withColumnsRenamed(
        {"payment_state": "from_state", "next_state": "to_state"}
    )
    return transitions.groupBy("quarter_start", *_TRANSITION_KEY).agg(
        count("*").alias("borrowers")
    )


def _sum_transitions_over(*partition_columns: str) -> Column:
    return F.sum("transitions").over(Window.partitionBy(*partition_columns))


def _compute_matrices(transitions: DataFrame, group_key: str) -> DataFrame:
    counts = (
        transitions.filter("to_state IS NOT NULL")
        .groupBy(group_key, *_TRANSITION_KEY)
        .agg(F.sum("borrowers").alias("transitions"))
    )
    return counts.withColumn(
        "probability",
        col("transitions") / _sum_transitions_over(group_key, "from_state"),
    )


def compute_transition_matrices(transitions: DataFrame) -> DataFrame:
    """Compute the empirical transition matrix per starting quarter ('YYYY-Qn') and overall ('all')."""
    labels_sql = f"array(format_string('%04d-Q%d', year(quarter_start), quarter(quarter_start)), '{OVERALL}')"
    return _compute_matrices(
        transitions.selectExpr("*", f"explode({labels_sql}) AS period_label"),
        "period_label",
    )


def _with_next_quarter_regime(transitions: DataFrame, regimes: DataFrame) -> DataFrame:
    return with_regime(transitions, add_months("quarter_start", 3), regimes)


def compute_matrices_by_regime(transitions: DataFrame, regimes: DataFrame) -> DataFrame:
    """Compute the matrix per inflation regime and each transition's `lift` over its overall probability."""
    overall_probability = _sum_transitions_over(
        *_TRANSITION_KEY
    ) / _sum_transitions_over("from_state")
    return _compute_matrices(
        _with_next_quarter_regime(transitions, regimes), "regime"
    ).withColumn("lift", col("probability") / overall_probability)


def project_state_distribution(
    transitions: DataFrame, regimes: DataFrame, steps: int = 8
) -> DataFrame:
    """Project the latest state distribution `steps` quarters ahead, holding each scenario's matrix constant.

    A state with no observed outgoing transitions under a scenario is treated as absorbing.
    """
    scenario_transitions = _with_next_quarter_regime(transitions, regimes).withColumn(
        "scenario", explode(lit(list(SCENARIOS)))
    )
    is_latest = col("quarter_start") == F.max("quarter_start").over(
        Window.partitionBy("scenario")
    )
    is_scenario_transition = (
        col("scenario").isin(lit(OVERALL), col("regime")) & col("to_state").isNotNull()
    )
    matrix_entry = struct(*_TRANSITION_KEY, "starting", "probability")
    matrices = (
        scenario_transitions.withColumn(
            "starting", when(is_latest, col("borrowers")).otherwise(0)
        )
        .groupBy("scenario", *_TRANSITION_KEY)
        .agg(
            F.sum("starting").alias("starting"),
            F.sum(when(is_scenario_transition, col("borrowers"))).alias("transitions"),
        )
        .withColumn(
            "probability",
            col("transitions") / _sum_transitions_over("scenario", "from_state"),
        )
        .groupBy("scenario")
        .agg(
            collect_list(matrix_entry).alias("cells"), F.sum("starting").alias("total")
        )
    )
    initial_shares_sql = f"""transform(sequence(0, {ALL_STATES[-1]}), state ->
        aggregate(cells, 0D, (held, it) -> held + if(it.from_state = state, it.starting, 0)) / total)"""
    next_shares_sql = """transform(mix, (share, state) -> aggregate(
        cells,
        if(exists(cells, it -> it.from_state = state AND it.probability IS NOT NULL), 0D, share),
        (inflow, it) -> inflow + zeroifnull(if(it.to_state = state, mix[it.from_state] * it.probability, 0))))"""
    return matrices.selectExpr(
        "*", f"explode(sequence(0, {steps})) AS step"
    ).selectExpr(
        "scenario",
        "step",
        f"posexplode(aggregate(array_repeat(1, step), {initial_shares_sql}, (mix, quarter) -> {next_shares_sql})) AS (payment_state, share)",
    )


def expected_loss(
    states: DataFrame,
    exposures: DataFrame,
    loss_given_default: DataFrame,
    quarter: date,
) -> DataFrame:
    """Compute expected loss per borrower active in `quarter`: next-quarter default probability * LGD * exposure.

    `loss_given_default` must have one column and at most one row.
    """
    default_count = F.sum(
        when(col("to_state").isin(*DEFAULT_STATES), col("borrowers")).otherwise(0)
    )
    default_probabilities = (
        count_quarterly_transitions(states)
        .filter("to_state IS NOT NULL")
        .groupBy(col("from_state").alias("payment_state"))
        .agg((default_count / F.sum("borrowers")).alias("default_probability"))
    )
    return (
        states.filter(col("quarter_start") == quarter)
        .join(broadcast(default_probabilities), "payment_state", "left")
        .join(exposures, "borrower_id")
        .withColumn("lgd", loss_given_default.scalar())
        .select(
            "borrower_id", "payment_state", "default_probability", "lgd", "exposure"
        )
        .withColumn("expected_loss", expr("default_probability * lgd * exposure"))
    )
