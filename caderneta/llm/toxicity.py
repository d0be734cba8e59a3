"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every document, and Spark counts each combination of votes. From these
counts, a label model estimates the functions' accuracies and correlations. Its posteriors provide soft labels for
a sample of the corpus, which is used to train a linear classifier. The classifier learns its own vocabulary, so it
also detects words that no labeling function covers. Final scores come from the classifier alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct

from caderneta.llm.batches import Columns, map_texts, named, sanitize_text
from caderneta.llm.label_model import LabelModel
from caderneta.llm.learning import Adam, sigmoid
from caderneta.llm.lexicons import Lexicon, learn_terms
from caderneta.llm.ragged import to_list_array, row_indices, pack, unpack
from caderneta.llm.rows import bounded_sample
from caderneta.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, pattern_votes
from caderneta.llm.words import tokenize_words
from caderneta.operators.execution import materialize

THRESHOLD = 0.7
SAMPLE_SIZE = 20_000

# Rates are per this many words. It is also added to each word count, so a single word cannot dominate a short text.
_RATE_WORDS = 100


@dataclass(frozen=True)
class _Features:
    """Classifier features: an intercept, lexicon hit statistics, pattern matches and per-term rates."""

    lexicon: Lexicon
    patterns: Mapping[str, str]

    @property
    def size(self) -> int:
        return 4 + len(self.patterns) + len(self.lexicon.terms)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features in COO format (text index, feature index, value), sorted by text index."""
        words = tokenize_words(texts)
        rate_scale = _RATE_WORDS / (np.diff(words.offsets) + _RATE_WORDS)
        (text_idx, term_idx), hits = np.unique(
            self.lexicon.hits(words), axis=1, return_counts=True
        )
        n_hits = np.bincount(text_idx, hits, len(texts))
        n_terms = np.bincount(text_idx, minlength=len(texts))
        hit_stats = np.sqrt(
            np.minimum(
                1,
                [
                    n_hits * rate_scale,
                    np.maximum(n_hits - 1, 0) * rate_scale,
                    n_terms / 4,
                ],
            )
        )
        dense = np.column_stack(
            [np.ones(len(texts)), *hit_stats, pattern_votes(texts, self.patterns)]
        )
        rows, columns = np.nonzero(dense)
        rates = np.sqrt(np.minimum(1, hits * rate_scale[text_idx]))
        entries = [
            (rows, text_idx),
            (columns, dense.shape[1] + term_idx),
            (dense[rows, columns], rates),
        ]
        order = np.argsort(np.concatenate(entries[0]), kind="stable")
        return tuple(np.concatenate(parts)[order] for parts in entries)

    def as_columns(self, texts: pa.Array) -> Columns:
        text_idx, feature_idx, values = self.of(texts)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return to_list_array(feature_idx, offsets), to_list_array(values, offsets)


def _fit_linear(
    examples: pa.Table, n_features: int, l2_penalty: float = 0.1, steps: int = 400
) -> np.ndarray:
    """Fit a logistic regression on soft labels.

    All weights except the intercept are constrained to be non-negative, so no term can offset abusive content.
    """
    feature_lists, value_lists, labels = (
        examples[name].combine_chunks() for name in ("features", "values", "label")
    )
    text_idx = row_indices(feature_lists.offsets.to_numpy())
    feature_idx = feature_lists.values.to_numpy()
    values = value_lists.values.to_numpy()
    prior_mean = np.zeros(n_features)
    prior_mean[0] = -4
    weights = prior_mean.copy()
    optimizer = Adam({"weights": weights})
    for step in range(steps):
        errors = (
            sigmoid(np.bincount(text_idx, weights[feature_idx] * values, len(labels)))
            - labels.to_numpy()
        )
        gradient = np.bincount(
            feature_idx, errors[text_idx] * values, n_features
        ) + l2_penalty * (weights - prior_mean)
        optimizer.step({"weights": gradient}, 0.3 * (1 - step / steps))
        np.maximum(weights[1:], 0, out=weights[1:])
    return weights


def _fit_label_model(
    docs: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    def pack_votes(texts: pa.Array) -> Columns:
        packed = np.packbits(labeling_functions.vote(texts), axis=1)
        return [pack(packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1])]

    # Only distinct vote combinations are collected to the driver, regardless of the number of documents.
    votes = map_texts(docs, "text", pack_votes, "votes binary", ["label"])
    vote_counts = (
        votes.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([(column, "ascending") for column in votes.columns])
    )
    packed = unpack(vote_counts["votes"].combine_chunks())[0].reshape(
        len(vote_counts), -(-len(labeling_functions.names) // 8)
    )
    vote_matrix = np.unpackbits(
        packed, axis=1, count=len(labeling_functions.names)
    ).astype(bool)
    return LabelModel.fit(
        vote_matrix, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    features: _Features
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        lexicons: Mapping[str, Sequence[str]] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        sample_size: int = SAMPLE_SIZE,
    ) -> ToxicityModel:
        """Fit the model on `docs`, given 0/1 `labels` for a possibly empty subset of them.

        Up to `sample_size` labeled documents are used to learn an extra lexicon and to supervise the label model,
        which is fit on vote counts from all documents. The classifier trains on up to `sample_size` documents,
        labeled or not. Labels that are null, non-binary, conflicting or have no matching document are ignored.
        Without toxic examples, as with empty input, every score is near 0.
        """
        texts = docs.select(
            named(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        raw_labels = labels.select(
            named(id_column).alias("id"),
            named(label_column).cast("double").alias("label"),
        )
        mean_labels = (
            raw_labels.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        gold_labels = broadcast(
            materialize(
                bounded_sample(mean_labels.filter("label IN (0, 1)"), "id", sample_size)
            )
        )
        labeled_texts = (
            texts.join(gold_labels, "id")
            .groupBy("text")
            .agg(avg("label").alias("label"))
        )
        labeling_functions = LabelingFunctions(
            {**lexicons, "learned": learn_terms(materialize(labeled_texts))}, patterns
        )
        label_model = _fit_label_model(
            texts.join(gold_labels, "id", "left"), labeling_functions
        )

        def compute_posteriors(chunk: pa.Array) -> Columns:
            return [label_model.posterior(labeling_functions.vote(chunk))]

        sample = bounded_sample(texts, "text", sample_size)
        examples = materialize(
            map_texts(sample, "text", compute_posteriors, "label double", ["text"])
        )
        features = _Features(
            Lexicon(
                tuple(
                    dict.fromkeys(
                        labeling_functions.lexicon.terms + learn_terms(examples)
                    )
                )
            ),
            patterns,
        )
        featurized = map_texts(
            examples,
            "text",
            features.as_columns,
            "features array<int>, values array<double>",
            ["label"],
        )
        return cls(
            labeling_functions,
            label_model,
            features,
            _fit_linear(featurized.toArrow(), features.size),
        )

    def score(
        self,
        docs: DataFrame,
        text_column: str = "text",
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return each row's `carry` columns and a score from 0 to 1 that depends only on its full text.

        Null and empty texts get the lowest possible score. Duplicate rows each get a result, and a `carry` column
        named score is replaced.
        """
        features, weights = self.features, self.weights

        def compute_scores(texts: pa.Array) -> Columns:
            text_idx, feature_idx, values = features.of(texts)
            return [
                sigmoid(
                    np.bincount(text_idx, weights[feature_idx] * values, len(texts))
                )
            ]

        return map_texts(docs, text_column, compute_scores, "score double", carry)

    def drop_toxic(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with all their columns."""
        wrapped = docs.select(
            struct("*").alias("doc"), named(text_column).alias("text")
        )
        return (
            self.score(wrapped, carry=["doc"])
            .filter(col("score") < threshold)
            .select("doc.*")
        )
