import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from caderneta.llm.jobs import language_model_scores
from caderneta.llm.language_model import LanguageModel
from caderneta.llm.log_bilinear import LogBilinear, Hyperparameters
from caderneta.llm.tables import read_corpus_table
from caderneta.plain_sql import build_standalone_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_SETTINGS = Hyperparameters(context=2, dimensions=4, classes=3, noise_samples=3)


def make_random_network():
    rng = np.random.default_rng(1)
    network = LogBilinear(rng.integers(1, 50, 12).astype(float), SMALL_SETTINGS)
    return network, {
        name: rng.normal(size=weight.shape)
        for name, weight in network.initial_weights().items()
    }


def add_one_scores(docs_df):
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs_df.select("doc_id", "text", "held_out").toArrow()
        )
        return pa.table(connection.sql(build_standalone_sql("add_one_scores")))


def test_probabilities_sum_to_one_in_any_context():
    network, weights = make_random_network()
    for context in ([0, 0], [3, 11]):
        log_probs = network.log_probabilities(
            weights, np.tile(context, (12, 1)), np.arange(12)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contexts_do_not_cross_document_boundaries():
    contexts = make_random_network()[0].contexts(
        np.array([5, 6, 7, 8]), np.array([0, 3, 4])
    )
    assert contexts.tolist() == [[0, 0], [5, 0], [6, 5], [0, 0]]


def test_gradients_match_finite_differences_of_contrastive_loss():
    network = LogBilinear(np.ones(12), SMALL_SETTINGS)
    weights = make_random_network()[1]
    contexts = np.array([[1, 2], [2, 2], [0, 7], [9, 1]])
    symbols = np.array([3, 3, 11, 5])
    noise = {
        "symbols": np.array([[0, 3, 3], [8, 1, 2]]),
        "classes": np.array([[0, 1, 2], [2, 2, 0]]),
    }

    def compute_loss(params):
        total = 0
        for i, (context, symbol) in enumerate(zip(contexts, symbols)):
            predicted = np.append(
                params["inputs"][context].ravel() @ params["positions"], 1
            )
            for name, target in (("symbols", symbol), ("classes", symbol // 4)):
                odds = np.exp(params[name] @ predicted) / 3
                total += (
                    np.log1p(1 / odds[target])
                    + np.log1p(odds[noise[name][i // 2]]).sum()
                )
        return total

    for name, gradient in network.gradients(weights, contexts, symbols, noise).items():
        step = 1e-6 * np.random.default_rng(2).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + sign * step})
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_fit_learns_word_order_and_exact_counts_regardless_of_partitioning(spark):
    phrases = [prose(i, 4) for i in range(12)]
    texts = [" ".join(random.Random(i).choices(phrases, k=40)) for i in range(300)]
    docs_df = documents(spark, enumerate(texts + EDGE_CASE_TEXTS * 2)).withColumn(
        "held_out", col("doc_id") % 7 == 2
    )
    # With this common_share, most distinct words are looked up through the join.
    options = {
        "settings": Hyperparameters(batch=256),
        "shard_tokens": 20_000,
        "common_share": 0.002,
    }
    model, repartitioned_model = (
        LanguageModel.fit(df, ~col("held_out"), **options)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert all(
        np.allclose(model.weights[name], repartitioned_model.weights[name], atol=1e-6)
        for name in model.weights
    )
    assert (
        model.vocabulary.frequencies.sum()
        == model.vocabulary.n_tokens + model.vocabulary.n_distinct + 1024
    )
    assert_same_rows(
        model.score(docs_df, carry=["doc_id", "held_out"]).drop("score"),
        add_one_scores(docs_df),
    )

    rows = make_edge_case_rows(texts[2], " ".join(reversed(texts[2].split())))
    scored_rows = collect_sorted_rows(
        model.score(documents(spark, rows), carry=["doc_id", "score"]),
        "doc_id",
        "base_score",
        "score",
    )
    assert len(scored_rows) == len(rows) and all(
        -math.inf < score < 0 for *_, score in scored_rows
    )
    (_, forward_base, forward_score), (_, reversed_base, reversed_score) = scored_rows[
        1:3
    ]
    assert (
        forward_base == pytest.approx(reversed_base)
        and forward_score > 0.6 * forward_base
        and forward_score > 0.6 * reversed_score
    )


def test_model_fitted_on_empty_corpus_still_scores_documents(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    [row] = model.score(documents(spark, [(1, "a b")])).collect()
    assert row[1:5] == (3, 0, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(1025)
    )


def test_job_matches_sql_and_outperforms_count_baseline_on_held_out_documents(
    spark, tiny_dir
):
    scored_df = language_model_scores(spark, tiny_dir)
    docs_df = read_corpus_table(spark, tiny_dir, "documents").selectExpr(
        "*", "crc32(string(doc_id)) % 7 = 2 AS held_out"
    )
    assert_same_rows(scored_df.drop("score"), add_one_scores(docs_df))
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )
