"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from caderneta.llm.ragged import pack, unpack

# UTF-8 lead bytes of the blocks containing punctuation, symbols and emoji, mapped to character length in bytes.
_SYMBOL_LEADS = {0xC2: 2, 0xE2: 3, 0xE3: 3, 0xEF: 3, 0xF0: 4}


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text i are distinct[codes[offsets[i]:offsets[i + 1]]]."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = unpack(texts)
    return _extract_word_runs(data, offsets, ~is_space(data), offsets)


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into words, dropping punctuation.

    A number such as 1,250.5 or 3/4 is a single word, and is split from any letters that follow it.
    """
    data, offsets = unpack(texts)
    digits, letters = is_digit(data), is_letter(data)
    word_mask = letters | digits | (data >= 0x80)
    _clear_symbols(data, word_mask)
    after_digit = np.setdiff1d(
        np.flatnonzero(digits[:-1] & ~digits[1:]) + 1, offsets, assume_unique=True
    )
    separators = np.setdiff1d(
        after_digit[np.isin(data[after_digit], list(b".,:/"))],
        offsets - 1,
        assume_unique=True,
    )
    word_mask[separators] = digits[separators + 1]
    return _extract_word_runs(
        data,
        offsets,
        word_mask,
        np.concatenate([offsets, after_digit[letters[after_digit]]]),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def _clear_symbols(data: np.ndarray, word_mask: np.ndarray) -> None:
    for lead_byte, length in _SYMBOL_LEADS.items():
        positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
        characters, inverse = np.unique(
            data[positions].view(f"S{length}").ravel(), return_inverse=True
        )
        word_mask[positions] = np.array(
            [char.decode().isalnum() for char in characters], bool
        )[inverse, None]


def _extract_word_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray,
) -> Words:
    """Extract contiguous runs of bytes selected by `word_mask` as words, also splitting at `split_points`."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[split_points] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    boundaries = np.zeros(2 * len(starts) + 1, np.int64)
    boundaries[1::2], boundaries[2::2] = starts, ends
    encoded = (
        pack(data, boundaries)
        .take(np.arange(1, len(boundaries), 2))
        .dictionary_encode()
    )
    distinct = encoded.dictionary.view(pa.large_string())
    return Words(
        distinct,
        encoded.indices.to_numpy().astype(np.intp),
        np.searchsorted(starts, offsets),
    )
