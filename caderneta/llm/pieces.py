"""Cached tokenisation that avoids re-encoding repeated words.

Subword tokenizers pre-tokenise text into words before applying merges, so a text's token IDs are the concatenated
IDs of its pieces. Because words repeat, a bounded cache serves most lookups.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caderneta.llm.batches import WorkerSingleton
from caderneta.llm.ragged import lengths_to_offsets, pack, unpack
from caderneta.llm.words import is_letter, is_space

# Flattened token IDs and the offsets at which each text or piece starts.
Encoded = tuple[np.ndarray, np.ndarray]

# Encoding uses many times the input size in working memory, so texts are processed in small chunks.
ENCODING_CHUNK_BYTES = 2**20
CACHE_BYTES = 80 * 2**20
_ENTRY_OVERHEAD = 120

# Punctuation that ends a word. Excludes apostrophes and characters used in special tokens.
_WORD_ENDS = '.,;:!?"()#$%&*+-/=@'
_IS_WORD_END = np.isin(np.arange(256), list(_WORD_ENDS.encode()))

# Pieces with leading but no trailing whitespace are safe to concatenate, since they split again at the same boundaries.
_JOINABLE = r"(?s)\A[\t-\r ].*[^\pZ\pC]\z"
_PIECES_PER_CALL = 512

_PROBE_TEXT = "It's  a Test,of 12.5 pieces.\n\n\tÉ ΟΔΟΣ. a\u00a0 b \u0301c,'d end. "
_PROBE_TEXT += "".join(f"the{mark}s é{mark} " for mark in _WORD_ENDS)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / file_name)


def _piece_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: text boundaries, the start of whitespace runs, and punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > ord(" "))
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes and may form a single run with what follows.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    punct_indices = np.flatnonzero(_IS_WORD_END.take(data[1:])) + 1
    # Characters with lead byte 0xC3 are accented letters, except for the multiplication and division signs.
    after_accent = (data[punct_indices - 2] == 0xC3) & (
        data[punct_indices - 1] | 0x20 != 0xB7
    )
    is_boundary[punct_indices] = is_letter(data[punct_indices - 1]) | after_accent
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class PieceEncoder:
    """Encodes texts piece by piece, passing only cache misses to `encode_pieces`."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Encoded],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._cache_bytes = cache_bytes
        self._cache: dict[bytes, bytes] = {}
        self._used = 0

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = unpack(texts)
        starts = _piece_starts(data, text_offsets)
        pieces = pack(data, starts).dictionary_encode()
        packed = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = unpack(
            pa.array(packed, pa.large_binary()).take(pieces.indices), np.int32
        )
        return ids, offsets[np.searchsorted(starts, text_offsets)]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        packed = list(map(self._cache.get, pieces))
        if self._used > self._cache_bytes:
            self._forget_newer_half()
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        ids, offsets = self._encode_pieces([pieces[i].decode() for i in cache_misses])
        id_bytes = ids.astype(np.int32).tobytes()
        for i, (start, stop) in zip(cache_misses, pairwise((4 * offsets).tolist())):
            packed[i] = self._cache[pieces[i]] = id_bytes[start:stop]
        self._used += len(id_bytes) + sum(
            _ENTRY_OVERHEAD + len(pieces[i]) for i in cache_misses
        )
        return packed

    def _forget_newer_half(self) -> None:
        """Evict the newest entries until the cache is half full. The oldest tend to be the most frequent pieces."""
        while self._used > self._cache_bytes // 2:
            piece, ids = self._cache.popitem()
            self._used -= _ENTRY_OVERHEAD + len(piece) + len(ids)


def _encode_separately(tokenizer: Tokenizer, pieces: list[str]) -> pa.Array:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
    ]
    return pack(
        np.fromiter(chain.from_iterable(encoded), np.int32),
        lengths_to_offsets(list(map(len, encoded))),
    )


def _encode_concatenated(tokenizer: Tokenizer, pieces: list[str]) -> pa.Array:
    """Encode the pieces as one string, then map tokens back to pieces by start offset.

    The library encodes one long string at half the cost of many short ones.
    """
    encoding = tokenizer.encode("".join(pieces), add_special_tokens=False)
    starts = [start for start, _ in encoding.offsets]
    return pack(
        np.array(encoding.ids, np.int32),
        np.searchsorted(starts, lengths_to_offsets(list(map(len, pieces)))),
    )


def _encode_with_library(tokenizer: Tokenizer, pieces: list[str]) -> Encoded:
    is_joinable = np.asarray(
        pc.match_substring_regex(pa.array(pieces, pa.large_string()), _JOINABLE)
    )
    rows_by_encoder = {
        _encode_concatenated: np.flatnonzero(is_joinable),
        _encode_separately: np.flatnonzero(~is_joinable),
    }
    encoded_batches = [
        encode(
            tokenizer,
            [pieces[row] for row in rows[start : start + _PIECES_PER_CALL].tolist()],
        )
        for encode, rows in rows_by_encoder.items()
        for start in range(0, len(rows), _PIECES_PER_CALL)
    ]
    packed = pa.chunked_array(encoded_batches, pa.large_binary()).combine_chunks()
    return unpack(
        packed.take(np.argsort(np.concatenate(list(rows_by_encoder.values())))),
        np.int32,
    )


def _build_library_encoder(definition: str, match_special: bool) -> PieceEncoder:
    # Disable tokenizer parallelism by default, since each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not match_special
    encoder = PieceEncoder(partial(_encode_with_library, tokenizer))
    probe = _PROBE_TEXT.join(
        [
            "",
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "",
        ]
    )
    if not np.array_equal(
        encoder.encode(pa.array([probe]))[0],
        tokenizer.encode(probe, add_special_tokens=False).ids,
    ):
        raise ValueError(
            "the tokenizer must split texts at white space and punctuation before it merges"
        )
    return encoder


def library_encoder(
    spark: SparkSession, path: str, match_special: bool = True
) -> WorkerSingleton[PieceEncoder]:
    """Create a per-worker encoder from the `tokenizers` file at `path`. It does not add tokens, truncate or pad.

    If `match_special` is false, special token strings are encoded as ordinary text.
    """
    return WorkerSingleton(
        spark,
        _build_library_encoder,
        Path(path).read_text(encoding="utf-8"),
        match_special,
    )


def append_end_id(encoded: Encoded, end_id: int) -> Encoded:
    """Append `end_id` to each text."""
    ids, offsets = encoded
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
