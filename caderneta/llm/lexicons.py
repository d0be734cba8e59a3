"""Lexicons of words and stems: matching them in text and learning them from labelled examples in any language."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import endswith, expr, lit

from caderneta.llm.batches import Batches, Columns, chunks, map_batches
from caderneta.llm.ragged import row_indices
from caderneta.llm.words import Words, tokenize_words

STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 8)
MAX_TERMS = 20_000


@dataclass(frozen=True)
class Lexicon:
    """A collection of lowercase `terms`. A term ending in STEM_WILDCARD matches any word with that prefix."""

    terms: tuple[str, ...]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and term index of each matching word, preferring an exact match, then the longest stem."""
        lowercased = pc.utf8_lower(words.distinct)
        word_to_term = np.full(len(lowercased), -1)
        lengths = np.array(
            [
                len(term) - 1 if term.endswith(STEM_WILDCARD) else math.inf
                for term in self.terms
            ]
        )
        for length in np.unique(lengths):
            term_ids = np.flatnonzero(lengths == length)
            search_terms = pa.array(
                [self.terms[i].removesuffix(STEM_WILDCARD) for i in term_ids],
                pa.large_string(),
            )
            prefixes = (
                lowercased
                if length == math.inf
                else pc.utf8_slice_codeunits(lowercased, 0, int(length))
            )
            match_indices = pc.index_in(prefixes, search_terms).fill_null(-1).to_numpy()
            word_to_term[match_indices >= 0] = term_ids[
                match_indices[match_indices >= 0]
            ]
        positions = np.flatnonzero((word_to_term >= 0)[words.codes])
        return (
            np.searchsorted(words.offsets, positions, "right") - 1,
            word_to_term[words.codes[positions]],
        )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Yield the count, label-weighted count and positive document frequency of each word and stem.

    Words are deduplicated within each text, so repeated lines do not inflate the counts. Distinct words that share
    a stem each count towards that stem.
    """
    for chunk in chunks(batches, "text"):
        words, labels = tokenize_words(chunk["text"]), chunk["label"].to_numpy()
        lowercased = pc.utf8_lower(words.distinct).cast(pa.string())
        word_ids, text_ids = np.divmod(
            pd.unique(words.codes * len(labels) + row_indices(words.offsets)),
            len(labels),
        )
        counts, positive_counts = (
            np.bincount(word_ids, weights, len(lowercased))
            for weights in (None, labels[text_ids])
        )
        word_ids, text_ids = (
            word_ids[labels[text_ids] > 0.5],
            text_ids[labels[text_ids] > 0.5],
        )
        for length in (0, *STEM_LENGTHS):
            encoded = (
                pc.utf8_slice_codeunits(lowercased, 0, length) if length else lowercased
            ).dictionary_encode()
            terms = encoded.dictionary
            term_ids = encoded.indices.to_numpy().astype(np.intp)
            doc_freqs = np.bincount(
                pd.unique(term_ids[word_ids] * len(labels) + text_ids) // len(labels),
                minlength=len(terms),
            )
            valid_ids = np.flatnonzero(
                pc.and_(
                    pc.greater_equal(pc.utf8_length(terms), length),
                    pc.utf8_is_alpha(terms),
                )
            )
            patterns = pc.binary_join_element_wise(
                terms.take(valid_ids), STEM_WILDCARD if length else "", ""
            )
            yield patterns, np.bincount(term_ids, counts)[valid_ids], np.bincount(
                term_ids, positive_counts
            )[valid_ids], doc_freqs[valid_ids]


def _get_stems(term: str) -> list[str]:
    word = term.removesuffix(STEM_WILDCARD)
    return [
        stem
        for n in STEM_LENGTHS
        if n <= len(word) and (stem := word[:n] + STEM_WILDCARD) != term
    ]


def _remove_redundant_terms(
    ranked_terms: Sequence[tuple[str, float, float]], min_positive_rate: float
) -> Iterator[str]:
    """Drop terms covered by a higher-ranked stem, and stems predictive only due to higher-ranked terms they cover."""
    selected = set()
    covered_counts = Counter()
    covered_positive_counts = Counter()
    for term, count, positive_count in ranked_terms:
        count = count - covered_counts[term]
        positive_count = positive_count - covered_positive_counts[term]
        if selected.isdisjoint(_get_stems(term)) and positive_count >= max(
            1, min_positive_rate * count
        ):
            selected.add(term)
            covered_counts.update(dict.fromkeys(_get_stems(term), count))
            covered_positive_counts.update(
                dict.fromkeys(_get_stems(term), positive_count)
            )
            yield term


def learn_terms(examples: DataFrame, min_odds_ratio: float = 25.0) -> tuple[str, ...]:
    """Select up to MAX_TERMS words and stems that predict the positive class in `examples` (text, label in [0, 1]).

    A term must occur in at least two positive texts and raise the odds by a factor of at least `min_odds_ratio`.
    Its likelihood ratio must also exceed the estimated total word count, so that few terms pass by chance.
    """
    sizes_df = examples.selectExpr("octet_length(text) / 6 AS words", "label")
    total_words, positive_words = sizes_df.selectExpr(
        "sum(words)", "sum(words * label)"
    ).first()
    if not total_words or not 0 < (base_rate := positive_words / total_words) < 1:
        return ()
    min_positive_rate = 1 / (1 + (1 - base_rate) / (base_rate * min_odds_ratio))
    counts_df = map_batches(
        examples,
        _count_terms,
        "term string, uses double, positive double, texts bigint",
    )
    totals_df = counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
    )
    log_likelihood_ratio = expr(
        f"round(positive * ln(positive / uses / {base_rate:.9e})"
        f" + coalesce((uses - positive) * ln((1 - positive / uses) / {1 - base_rate:.9e}), 0), 4)"
    )
    significant_df = totals_df.where(
        f"texts >= 2 AND positive >= uses * {min_positive_rate:.9e}"
    ).where(log_likelihood_ratio > math.log(total_words + 1))
    ranked_df = significant_df.orderBy(
        log_likelihood_ratio.desc(),
        endswith("term", lit(STEM_WILDCARD)),
        F.length("term").desc(),
        "term",
    )
    return tuple(
        _remove_redundant_terms(
            ranked_df.select("term", "uses", "positive").take(MAX_TERMS),
            min_positive_rate,
        )
    )
