"""Document scoring with a neural language model trained on the corpus itself.

Training texts are hash-partitioned into shards of roughly equal size. The first shard is used to warm-start the
weights. The remaining shards are trained from those weights in parallel, and the results are averaged. Every
training token is used, and the model does not depend on core count, partitioning or input batch size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from caderneta.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    named,
    sanitize_text,
)
from caderneta.llm.learning import Weights
from caderneta.llm.log_bilinear import LogBilinear, Hyperparameters
from caderneta.llm.ragged import to_list_array, lengths_to_offsets, pack, row_sums
from caderneta.llm.vocabulary import COMMON_SHARE, CommonTokens, Vocabulary, tokens
from caderneta.operators.execution import repartition_for_compute, materialize

SHARD_TOKENS = 2**20

# Weights are shuffled and aggregated in slices of this many values.
_SLICE_SIZE = 4096

# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
_CHUNK_SIZE = 4 * 2**20


def _iter_shards(
    batches: Batches, max_tokens: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (shard ID, encoded texts), splitting shards that are oversized due to duplicate rows into chunks."""
    for shard, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["shard"],
    ):
        chunk, n_tokens = [], 0
        for row in rows:
            if n_tokens >= max_tokens:
                yield shard, chunk
                chunk, n_tokens = [], 0
            chunk.append(row["symbols"])
            n_tokens += len(row["symbols"]) // 2
        yield shard, chunk


def _average_slices(batches: Batches) -> Iterator[Columns]:
    sums, counts = {}, {}
    for slice_id, count, values in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(values)
        counts[slice_id] = counts.get(slice_id, 0) + count
    yield list(sums), [
        (total / counts[slice_id]).astype(np.float32).tobytes()
        for slice_id, total in sums.items()
    ]


def _train(
    shards_df: DataFrame,
    network: LogBilinear,
    initial_weights: Weights,
    shard_tokens: int,
) -> Weights:
    """Train on each shard from `initial_weights` and average the results, weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        weighted_sum, n_tokens = 0, 0
        for shard, texts in _iter_shards(batches, 2 * shard_tokens):
            symbols = np.frombuffer(b"".join(texts), np.uint16)
            trained = network.train(
                initial_weights,
                symbols,
                lengths_to_offsets(list(map(len, texts))) // 2,
                shard,
            )
            weighted_sum += len(symbols) * np.concatenate(
                [w.ravel() for w in trained.values()], dtype=np.float64
            )
            n_tokens += len(symbols)
        if n_tokens:
            slices = pack(
                weighted_sum,
                np.append(
                    np.arange(0, len(weighted_sum), _SLICE_SIZE), len(weighted_sum)
                ),
            )
            yield np.arange(len(slices)), np.full(len(slices), n_tokens), slices

    sorted_df = (
        repartition_for_compute(shards_df, "shard")
        .sortWithinPartitions("shard", "draw")
        .select("shard", "symbols")
    )
    partial_df = map_batches(
        sorted_df, train_partition, "slice int, tokens bigint, values binary"
    )
    slices = sorted(
        map_batches(
            partial_df.repartition("slice"), _average_slices, "slice int, values binary"
        ).collect()
    )
    if not slices:
        return initial_weights
    flat_weights = np.frombuffer(b"".join(values for _, values in slices), np.float32)
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in initial_weights.values()])
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(initial_weights.items(), parts)
    }


def _compute_partial_scores(
    texts: pa.Array,
    common_tokens: CommonTokens,
    frequencies: np.ndarray,
    network: LogBilinear,
    weights: Weights,
) -> Columns:
    """Return per-text sums that treat rare tokens as unseen, along with the rare tokens for a later lookup join."""
    tokenized = tokens(texts)
    token_symbols, token_counts = common_tokens.look_up(tokenized.distinct)
    symbols = token_symbols[tokenized.codes]
    log_probs = network.log_probabilities(
        weights, network.contexts(symbols, tokenized.offsets), symbols
    ) / math.log(10)
    rare_indices = np.flatnonzero((token_counts < 0)[tokenized.codes])
    return (
        np.diff(tokenized.offsets),
        row_sums((token_counts > 0)[tokenized.codes], tokenized.offsets).astype(
            np.int64
        ),
        row_sums(
            np.log10(np.maximum(token_counts, 0) + 1)[tokenized.codes],
            tokenized.offsets,
        ),
        row_sums(log_probs - np.log10(frequencies)[symbols], tokenized.offsets),
        to_list_array(
            tokenized.distinct.take(tokenized.codes[rare_indices]),
            np.searchsorted(rare_indices, tokenized.offsets),
        ),
    )


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: LogBilinear
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        train_filter: Column | bool = True,
        id_column: str = "doc_id",
        text_column: str = "text",
        settings: Hyperparameters = Hyperparameters(),
        shard_tokens: int = SHARD_TOKENS,
        common_share: float = COMMON_SHARE,
    ) -> LanguageModel:
        """Count tokens and train on the full text of rows matching `train_filter`, including duplicates.

        The other rows only help determine which token counts are sent to every task. If there is no training
        data, all symbols are equally likely.
        """
        is_train = coalesce(lit(train_filter), lit(False)).alias("learn")
        texts_df = docs.select(
            named(id_column).alias("id"),
            sanitize_text(text_column).alias("text"),
            is_train,
        )
        vocabulary = Vocabulary.count(texts_df.drop("id"), common_share)
        common_tokens = vocabulary.common
        network = LogBilinear(vocabulary.frequencies, settings)

        def encode_symbols(chunk: pa.Array) -> Columns:
            tokenized = tokens(chunk)
            return [
                pack(
                    common_tokens.look_up(tokenized.distinct)[0][tokenized.codes],
                    tokenized.offsets,
                )
            ]

        train_df = texts_df.filter("learn").withColumn("draw", xxhash64("id", "text"))
        shard = pmod("draw", lit(vocabulary.n_tokens // shard_tokens + 1))
        symbols_df = map_texts(
            train_df, "text", encode_symbols, "symbols binary", ["draw"], _CHUNK_SIZE
        )
        shards_df = materialize(symbols_df.withColumn("shard", shard))
        weights = _train(
            shards_df.filter("shard = 0"),
            network,
            network.initial_weights(),
            shard_tokens,
        )
        return cls(
            vocabulary,
            network,
            _train(shards_df.filter("shard > 0"), network, weights, shard_tokens),
        )

    def score(
        self,
        docs: DataFrame,
        text_column: str = "text",
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Score each row, returning the `carry` columns plus n_tokens, n_known, train_tokens, base_score and score.

        score is the log10 probability of the full text under the network. Words that map to the same symbol split
        its probability in proportion to their add-one smoothed training counts. base_score is the log10
        probability under an add-one smoothed unigram model, and n_known counts the tokens seen in training.

        Null or empty text is scored as a single end token. Duplicate rows are preserved, and output columns
        replace any `carry` columns with the same name.
        """
        vocabulary = self.vocabulary
        model = (vocabulary.common, vocabulary.frequencies, self.network, self.weights)
        schema = "n_tokens bigint, n_known bigint, log_counts double, log_shares double, rare array<binary>"
        nested_df = docs.select(
            struct(*map(named, carry), lit(0)).alias("doc"),
            named(text_column).alias("text"),
        )
        partial_df = map_texts(
            nested_df,
            "text",
            lambda texts: _compute_partial_scores(texts, *model),
            schema,
            ["doc"],
            _CHUNK_SIZE,
        )
        partial_df = materialize(
            partial_df.withColumn("row", monotonically_increasing_id())
        )
        rare_counts_df = partial_df.select("row", explode("rare").alias("token")).join(
            vocabulary.rare, "token"
        )
        corrections_df = rare_counts_df.groupBy("row").agg(
            F.count("*").alias("known"), expr("sum(log10(count + 1)) AS gain")
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0))
        metrics = {
            "n_tokens": col("n_tokens"),
            "n_known": col("n_known") + coalesce("known", lit(0)),
            "train_tokens": lit(vocabulary.n_tokens).cast("bigint"),
            "base_score": log_counts
            - col("n_tokens")
            * math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1),
            "score": log_counts + col("log_shares"),
        }
        columns = {
            name: col("doc")[name] for name in carry if name.lower() not in metrics
        } | metrics
        return partial_df.join(corrections_df, "row", "left").select(
            *[value.alias(name) for name, value in columns.items()]
        )
