"""Exact corpus token counts, and a mapping from tokens to a fixed-size symbol set for a neural network.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most frequent words get
a dedicated symbol. All other words, including unseen ones, are hashed by prefix into shared symbols.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length

from caderneta.llm.batches import CHUNK_BYTES, Batches, Columns, chunks, map_batches
from caderneta.llm.ragged import unpack
from caderneta.llm.words import Words, split_on_whitespace
from caderneta.operators.execution import materialize

SHORTLIST_SIZE = 7168
PREFIX_BUCKETS = 1024

# Tokens that exceed this share of the corpus are sent to every task. The threshold limits them to fewer than 2**21,
# of at most _MAX_KEY_LENGTH bytes each, and ensures that no remaining token can be a hot key.
COMMON_SHARE = 2.0**-21
_MAX_KEY_LENGTH = 33


def tokens(texts: pa.Array) -> Words:
    """Tokenize texts into binary keys. The end token is empty, and long words become a space plus their SHA-256."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    keys = words.distinct.cast(pa.large_binary())
    is_long = pc.greater(pc.binary_length(keys), _MAX_KEY_LENGTH)
    digests = [
        b" " + hashlib.sha256(word).digest()
        for word in keys.filter(is_long).to_pylist()
    ]
    keys = (
        pc.replace_with_mask(keys, is_long, pa.array(digests, keys.type))
        if digests
        else keys
    )
    codes = np.insert(words.codes, words.offsets[1:], len(keys))
    return Words(
        pa.concat_arrays([keys, pa.array([b""], keys.type)]),
        codes,
        words.offsets + np.arange(len(texts) + 1),
    )


def prefix_buckets(keys: pa.Array) -> np.ndarray:
    """Bucket tokens by a hash of their first three bytes, which are a good indicator of language and token type."""
    data, offsets = unpack(keys)
    data = np.append(data, [0, 0, 0])
    hashes = np.zeros(len(keys), np.int64)
    for i in range(3):
        hashes = (
            (hashes + data[offsets[:-1] + i] * (np.diff(offsets) > i))
            * 40_503
            % 1_000_003
        )
    return hashes % PREFIX_BUCKETS


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches, "text", 8 * CHUNK_BYTES):
        tokenized = tokens(chunk["text"])
        train_mask = np.repeat(
            chunk["learn"].to_numpy(zero_copy_only=False), np.diff(tokenized.offsets)
        )
        train_counts = np.bincount(
            tokenized.codes[train_mask], minlength=len(tokenized.distinct)
        )
        yield tokenized.distinct, prefix_buckets(
            tokenized.distinct
        ), train_counts, np.bincount(tokenized.codes)


@dataclass(frozen=True)
class CommonTokens:
    """Lookup table of common tokens: the end token first, then the rest by descending training count.

    The first `own` tokens have a dedicated symbol.
    """

    keys: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and training count. The count is -1 for tokens that are not common."""
        indices = pc.index_in(keys, self.keys).fill_null(len(self.keys)).to_numpy()
        symbols = np.where(indices < self.own, indices, self.own + prefix_buckets(keys))
        return symbols.astype(np.uint16), np.append(self.counts, -1)[indices]


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts. `rare` holds (token, count) for tokens not in `common` and always stays distributed."""

    common: CommonTokens
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    # Sum of add-one smoothed token counts per symbol, including one unseen word for each shared symbol.
    frequencies: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, common_share: float = COMMON_SHARE) -> Vocabulary:
        """Count the tokens in the (text, learn) rows where `learn` is true."""
        partial_counts = map_batches(
            texts,
            _count_tokens,
            "token binary, spelling smallint, count bigint, uses bigint",
        )
        counts = materialize(
            partial_counts.groupBy("token", "spelling").agg(
                *[F.sum(column).alias(column) for column in ("count", "uses")]
            )
        )
        bucket_rows = (
            counts.groupBy("spelling")
            .agg(F.sum("count"), count_if(col("count") > 0), F.sum("uses"))
            .collect()
        )
        train_counts, distinct_counts, total_counts = bucket_stats = np.zeros(
            (3, PREFIX_BUCKETS), np.int64
        )
        for bucket, *values in bucket_rows:
            bucket_stats[:, bucket] = values

        is_common = (col("uses") > float(common_share * total_counts.sum())) | (
            length("token") == 0
        )
        common_tokens = counts.filter(is_common).select("token", "count").toArrow()
        words = common_tokens.filter(pc.field("token") != b"").sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        end_count = (pc.sum(common_tokens["count"]).as_py() or 0) - (
            pc.sum(words["count"]).as_py() or 0
        )
        keys = pa.concat_arrays(
            [pa.array([b""]), *words["token"].cast(pa.binary()).chunks]
        ).cast(pa.large_binary())
        common_counts = np.append(end_count, words["count"].to_numpy())
        n_dedicated = 1 + np.count_nonzero(common_counts[1:SHORTLIST_SIZE])

        dedicated_mass = common_counts[:n_dedicated] + (common_counts[:n_dedicated] > 0)
        shared_mass = (
            train_counts
            + distinct_counts
            + 1
            - np.bincount(
                prefix_buckets(keys[:n_dedicated]), dedicated_mass, PREFIX_BUCKETS
            )
        )
        return cls(
            CommonTokens(keys, common_counts, n_dedicated),
            counts.filter(~is_common & (col("count") > 0)).select("token", "count"),
            int(train_counts.sum()),
            int(distinct_counts.sum()),
            np.concatenate([common_counts[:n_dedicated] + 1, shared_mass]),
        )
