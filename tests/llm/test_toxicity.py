"""Tests for toxicity scoring. The abusive texts and the stem 'zorg' are synthetic test data."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from caderneta.llm.jobs import toxicity_scores
from caderneta.llm.label_model import LabelModel
from caderneta.llm.toxicity import THRESHOLD, ToxicityModel
from caderneta.llm.voters import PATTERNS, LabelingFunctions
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def test_labeling_functions_fire_on_term_frequency_and_patterns():
    labeling_functions = LabelingFunctions(
        {"rude": ["fool", "zorg*"]}, {"threat": PATTERNS["threat"]}
    )
    texts = [
        "foolish",
        "A FOOL!",
        "zorgy, zorgish " + prose(1, 500),
        "fool fool",
        "I will hurt you",
    ]
    names = np.array(labeling_functions.names)
    fired = [
        [name for name in names[row] if "pooled" not in name]
        for row in labeling_functions.vote(pa.array(texts))
    ]
    frequency_levels = ["rude_once", "rude_repeatedly", "rude_densely"]
    assert fired == [
        [],
        frequency_levels[:1],
        frequency_levels[:2],
        frequency_levels,
        ["threat"],
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(60_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.6, 0.5],
        [0.02, 0.03, 0.01, 0.02, 0.03, 0.15],
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, -1] ^ (rng.random(len(votes)) < 0.01)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies() == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.04
    )
    assert model.correlations()[5, 6] > 0.9 and abs(model.correlations()[0, 1]) < 0.1
    assert model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_model_learns_terms_from_labels_and_generalizes_beyond_labeling_functions(
    spark,
):
    def make_toxic_phrase(i):
        # 'blargh' never occurs in labelled documents; it only co-occurs with known insults in unlabelled ones.
        english_phrase = "idiot, moron" + " blargh" * 2 * (i >= 200)
        return (
            f"zorg{'aeiou'[i % 5]}n zorg{'klmnprs'[i % 7]}a"
            if i % 8
            else english_phrase
        )

    texts = [
        f"{prose(i)} {make_toxic_phrase(i)}" if i % 4 == 0 else prose(i)
        for i in range(1, 401)
    ]
    labels = [(i - 1, int(i % 4 == 0)) for i in range(1, 200)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (777, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, make_edge_case_rows(*texts)),
        create_local_table(spark, labels, "doc_id bigint, toxic int"),
    )
    assert not any(term.startswith("bla") for term in model.voters.lexicon.terms)

    toxic_texts = [
        f"{prose(900)} {phrase}"
        for phrase in ("Zorgixx! zorgull", "blargh blargh", "you are pathetic scum")
    ]
    rows = make_edge_case_rows(*toxic_texts, prose(901, 5000) + " stupid loser" * 50)
    docs_df = documents(spark, rows)
    scores = collect_sorted_rows(model.score(docs_df, carry=["doc_id", "score"]))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= THRESHOLD] == [0, 1, 2, 3]
    assert collect_sorted_rows(
        model.drop_toxic(docs_df), "doc_id", "text", "score"
    ) == sort_rows((*row, "extra") for row in rows[4:])


def test_precision_and_recall_on_held_out_labels(spark, sample_dir):
    scored_pdf = toxicity_scores(spark, sample_dir).toPandas()
    assert (
        scored_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id]
    ).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
