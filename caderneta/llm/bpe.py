"""Byte-level BPE using speculative encoding and verification.

Greedy longest match proposes tokens for all words at once. A proposal is the correct encoding if and only if
every pair of adjacent tokens, encoded on its own, yields the same two tokens. This check is vectorised over all
pairs, and only the words that fail it fall back to rank-ordered merging.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from caderneta.llm.batches import (
    Batches,
    Columns,
    WorkerSingleton,
    map_batches,
    map_texts,
    named,
)
from caderneta.llm.pieces import ENCODING_CHUNK_BYTES, Encoded, PieceEncoder
from caderneta.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    pack,
    unpack,
)

_NO_MERGE_RANK = 2**31 - 1


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "the vocabulary must be plain byte-level BPE, without normalisation or word markers"
        )


class MergeRules:
    """A vocabulary's merge rules, used to encode words by greedy proposal, verification and exact fallback."""

    def __init__(self, tokens: dict[int, bytes], rules: Sequence[tuple[int, int, int]]):
        """Build the lookup tables from `rules`, a sequence of (left, right, result) token ids in rank order."""
        self._size = vocab_size = max(tokens) + 1
        self._byte_ids = {
            token_bytes[0]: token
            for token, token_bytes in tokens.items()
            if len(token_bytes) == 1
        }
        self._rules = rules
        self._rank = {
            left * vocab_size + right: rank
            for rank, (left, right, _) in enumerate(rules)
        }
        self._pairs, self._pair_ranks = pd.Index(list(self._rank)), np.array(
            [*self._rank.values(), _NO_MERGE_RANK]
        )
        self._born, self._left, self._right = np.full((3, vocab_size), -1)
        for rank, (left, right, result) in reversed(list(enumerate(rules))):
            self._born[result], self._left[result], self._right[result] = (
                rank,
                left,
                right,
            )
        self._build_trie({token: tokens[token] for token in self._reachable()})

    def _reachable(self) -> set[int]:
        """Return the tokens whose own bytes merge back into that token. Only these are ever proposed."""
        merged = np.argsort(self._born)[(self._born < 0).sum() :]
        left = self._left[merged]
        right = self._right[merged]
        merge_ranks = self._born[merged]
        is_ordered = (self._born[left] < merge_ranks) & (
            self._born[right] < merge_ranks
        )
        is_valid = is_ordered & self.compatible(left, right, merge_ranks)
        reachable = set(self._byte_ids.values())
        for token, *children in np.column_stack([merged, left, right])[
            is_valid
        ].tolist():
            if reachable.issuperset(children):
                reachable.add(token)
        return reachable

    def _build_trie(self, tokens: dict[int, bytes]) -> None:
        """Build the token trie. Edge n in `_edges` is encoded as 256 * parent + byte and leads to node n + 1."""
        nodes, edges = {b"": 0}, []
        for token_bytes in tokens.values():
            for length in range(1, len(token_bytes) + 1):
                if token_bytes[:length] not in nodes:
                    edges.append(
                        256 * nodes[token_bytes[: length - 1]] + token_bytes[length - 1]
                    )
                    nodes[token_bytes[:length]] = len(edges)
        self._edges, self._token_at = pd.Index(edges), np.full(len(nodes), -1)
        self._token_at[[nodes[token_bytes] for token_bytes in tokens.values()]] = list(
            tokens
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Tokenize by greedy longest match. Each iteration advances all unfinished words one byte in the trie."""
        ids = np.full(len(data), -1, np.int32)
        start, stop = offsets[:-1], offsets[1:]
        cursor, match_end, node = start, start, np.zeros(len(start), np.intp)
        while len(start):
            in_bounds = cursor < stop
            node = (
                self._edges.get_indexer(256 * node + data[np.minimum(cursor, stop - 1)])
                + 1
            ) * in_bounds
            token = self._token_at[node]
            is_token, no_match = token >= 0, node == 0
            ids[start[is_token]] = token[is_token]
            match_end = np.where(is_token, cursor + 1, match_end)
            start, cursor = np.where(no_match, match_end, start), np.where(
                no_match, match_end, cursor + 1
            )
            if not (active := start < stop).all():
                start, stop, cursor, match_end, node = (
                    arr[active] for arr in (start, stop, cursor, match_end, node)
                )
        starts = np.flatnonzero(ids >= 0)
        return ids[starts], np.searchsorted(starts, offsets)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the pairs where no rule with rank < `rank_limit` merges across the token boundary.

        The merges that formed the two tokens are undone in reverse rank order. A pair is incompatible if, at any
        step, the two boundary tokens have a rule that takes priority over the merge that consumed one of them.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left, right, limit = (
            left.astype(np.int64),
            right.astype(np.int64),
            np.broadcast_to(rank_limit, len(left)),
        )
        while len(pair_indices):
            crosses_boundary = (
                self._pair_ranks[self._pairs.get_indexer(left * self._size + right)]
                < limit
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            pending = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_indices = pair_indices[pending]
            left = left[pending]
            right = right[pending]
            undo_left = self._born[left] > self._born[right]
            # Equal ranks merge leftmost first, so the boundary pair wins a tie with the right token's merge.
            limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_exactly(self, word: bytes) -> list[int]:
        """Apply the merge rules in rank order, leftmost first, in O(n log n) time."""
        vocab_size = self._size
        get_rank = self._rank.get
        end = len(word)
        ids = [self._byte_ids[byte] for byte in word]
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = [
            (rank, i)
            for i in range(end - 1)
            if (rank := get_rank(ids[i] * vocab_size + ids[i + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            left, right, result = self._rules[rank]
            if ids[i] != left or ids[next_index[i]] != right:
                continue
            ids[i], ids[next_index[i]] = result, None
            successor = next_index[i] = next_index[next_index[i]]
            prev_index[successor] = i
            if (
                successor < end
                and (rank := get_rank(result * vocab_size + ids[successor])) is not None
            ):
                heapq.heappush(heap, (rank, i))
            if (
                i
                and (rank := get_rank(ids[prev_index[i]] * vocab_size + result))
                is not None
            ):
                heapq.heappush(heap, (rank, prev_index[i]))
        return [token for token in ids if token is not None]

    def encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed 32-bit token ids of each word. Words must be non-empty."""
        ids, offsets = self.propose(*unpack(words))
        word_indices = row_indices(offsets)
        boundaries = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        pair_codes, pairs = pd.factorize(
            ids[boundaries].astype(np.int64) * self._size + ids[boundaries + 1]
        )
        failed = np.zeros(len(words), bool)
        failed[
            word_indices[
                boundaries[~self.compatible(*np.divmod(pairs, self._size))[pair_codes]]
            ]
        ] = True
        exact_ids = list(
            map(
                self.merge_exactly,
                words.filter(failed).cast(pa.large_binary()).to_pylist(),
            )
        )
        corrected = pack(
            np.fromiter(chain.from_iterable(exact_ids), np.int32),
            lengths_to_offsets(list(map(len, exact_ids))),
        )
        return pc.replace_with_mask(pack(ids, offsets), pa.array(failed), corrected)


class ByteBpe:
    """Encoder and decoder built from a tokenizer JSON file. Produces the same ids as that tokenizer."""

    # The merge tables already take over 40 MB per worker, so keep the cache of encoded words small.
    CACHE_BYTES = 24 * 2**20

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            i: text.translate(char_to_byte).encode("latin-1")
            for text, i in vocab.items()
            if text not in self._added
        }
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeRules(
            tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )
        tokens |= {token: content.encode() for content, token in self._added.items()}
        self._spelled = pa.array(
            [tokens.get(token, b"") for token in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._splitter = ByteLevel(add_prefix_space=False)
        self._pieces = PieceEncoder(self._encode_pieces, self.CACHE_BYTES)

    def _words(self, piece: str) -> list[str]:
        """Pre-tokenize with the tokenizer's own Unicode tables, leaving added tokens and alphabetic words intact."""
        words = []
        for part in self._split_added(piece):
            if part.removeprefix(" ").isalpha() or part in self._added:
                words.append(part)
            else:
                words += [
                    part[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(part)
                ]
        return words

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        words_by_piece = list(map(self._words, pieces))
        words = pa.array(list(chain.from_iterable(words_by_piece)), pa.large_string())
        added_ids = pack(
            np.array(list(self._added.values()), np.int32),
            np.arange(len(self._added) + 1),
        )
        added_matches = added_ids.take(
            pc.index_in(words, pa.array(list(self._added), pa.large_string()))
        )
        ids, offsets = unpack(
            pc.coalesce(added_matches, self.merges.encode_words(words)), np.int32
        )
        return ids, offsets[lengths_to_offsets(list(map(len, words_by_piece)))]

    def encode(self, texts: pa.Array) -> Encoded:
        return self._pieces.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes the replacement character."""
        empty_id = len(self._spelled) - 1
        data, byte_offsets = unpack(
            self._spelled.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        return [
            text.decode(errors="replace")
            for text in pack(data, byte_offsets[offsets]).to_pylist()
        ]


def _load_codec(spark: SparkSession, path: str) -> WorkerSingleton[ByteBpe]:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_byte_level_bpe(json.loads(tokenizer_json))
    return WorkerSingleton(spark, ByteBpe, tokenizer_json)


def encode_texts(
    docs: DataFrame,
    path: str,
    text_column: str = "text",
    carry: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full with the vocabulary file at `path`, returning the `carry` columns and `ids`.

    No special tokens are inserted, but one that appears in the text is encoded to its id. With `round_trip`, the
    ids are also decoded into a `decoded` column. Null and empty texts produce no ids, duplicate rows each get a
    result, and `carry` columns that share a name with an output column are replaced.
    """
    codec = _load_codec(docs.sparkSession, path)

    def encode(texts: pa.Array) -> Columns:
        encoded = codec.get().encode(texts)
        return (
            [to_list_array(*encoded), codec.get().decode(*encoded)]
            if round_trip
            else [to_list_array(*encoded)]
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, text_column, encode, schema, carry, ENCODING_CHUNK_BYTES)


def decode_ids(
    df: DataFrame,
    path: str,
    ids_column: str = "ids",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns and `decoded` text. Null arrays, null ids and unknown ids yield empty text."""
    codec = _load_codec(df.sparkSession, path)
    passthrough_columns = [name for name in carry if name.lower() != "decoded"]
    input_df = df.select(
        *[
            named(name).alias(f"_{i}")
            for i, name in enumerate([*passthrough_columns, ids_column])
        ]
    )

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                *passthrough, id_lists = batch.slice(start, 1024).columns
                offsets = lengths_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
                yield [
                    *passthrough,
                    codec.get().decode(
                        id_lists.flatten().fill_null(-1).to_numpy(), offsets
                    ),
                ]

    schema = StructType(input_df.schema.fields[:-1]).add("decoded", "string")
    return map_batches(input_df, decode, schema).toDF(*passthrough_columns, "decoded")
