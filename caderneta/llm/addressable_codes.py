"""File format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank, which is split into bytes. Level 0 holds the lowest byte of every token,
level 1 the next byte of those that have one, and so on. Each level has a continuation bitmap and a rank directory
holding the cumulative count of set bits every RANK_STEP tokens. The number of set bits before a token is its index
in the next level, so any token can be fetched with a few small reads, without decoding the others.

The header is followed by these little-endian sections: document ids, their validity mask, document offsets, the
rank-to-id table, and each level's bytes, bitmap and directory. The last level has only bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

RANK_STEP = 512

_MAGIC = b"TOKDAC\x00\x01"
# Magic bytes, document count, distinct id count, and the byte count of each of the four levels.
_HEADER_FORMAT = "<8s6Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _iter_sections(
    n_documents: int, n_distinct: int, level_sizes: Sequence[int]
) -> Iterator[tuple[str, str, int]]:
    """Yield the name, dtype and length of each section, in file order."""
    yield from [
        ("doc_ids", "<i8", n_documents),
        ("has_id", "?", n_documents),
        ("offsets", "<i8", n_documents + 1),
    ]
    yield "alphabet", "<u4", n_distinct
    for level, size in enumerate(level_sizes):
        yield f"bytes{level}", "u1", size
        if level + 1 < len(level_sizes):
            yield f"bitmap{level}", "u1", -(-size // 8)
            yield f"directory{level}", "<i8", -(-size // RANK_STEP)


def write_codes(
    file: pa.NativeFile, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Encode and write the documents; document i consists of token_ids[offsets[i]:offsets[i + 1]]."""
    counts = np.bincount(token_ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.uint32)
    id_to_rank[alphabet] = np.arange(len(alphabet))
    sections = [doc_ids.fill_null(0), doc_ids.is_valid(), offsets, alphabet]
    level_sizes = []
    remaining = id_to_rank[token_ids]
    while len(remaining):
        level_sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        if (has_next_byte := remaining > 0xFF).any():
            bitmap = np.packbits(has_next_byte, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            sections += [
                bitmap,
                (np.cumsum(popcounts, dtype=np.int64) - popcounts)[:: RANK_STEP // 8],
            ]
        remaining = remaining[np.flatnonzero(has_next_byte)] >> 8
    file.write(
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(doc_ids),
            len(alphabet),
            *level_sizes,
            *[0] * (4 - len(level_sizes)),
        )
    )
    for (_, dtype, _), section in zip(
        _iter_sections(len(doc_ids), len(alphabet), level_sizes), sections, strict=True
    ):
        file.write(np.ascontiguousarray(section, dtype).tobytes())


class CodeFileReader:
    """Random-access reader for an open code file. Reads only the bytes each request needs."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0)
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("not a file of directly addressable codes")
        _, self.n_documents, n_distinct, *level_sizes = struct.unpack(
            _HEADER_FORMAT, header
        )
        self.n_tokens = level_sizes[0]
        self._file = file
        self._places = {}
        offset = _HEADER_BYTES
        for name, dtype, length in _iter_sections(
            self.n_documents, n_distinct, list(filter(None, level_sizes))
        ):
            self._places[name] = offset, np.dtype(dtype)
            offset += length * np.dtype(dtype).itemsize
        if offset != file.size():
            raise ValueError(
                f"the file should have {offset} bytes but has {file.size()}"
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and offsets."""
        doc_ids, has_id = (
            self._read(name, 0, self.n_documents) for name in ("doc_ids", "has_id")
        )
        return pa.array(doc_ids, mask=~has_id), self._read(
            "offsets", 0, self.n_documents + 1
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the index range [start, stop)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"the file has {self.n_tokens} tokens, and none from {start} to {stop}"
            )
        if start == stop:
            return np.empty(0, "<u4")
        ranks = self._ranks(0, int(start), int(stop))
        min_rank = int(ranks.min())
        max_rank = int(ranks.max())
        return self._read("alphabet", min_rank, max_rank + 1)[ranks - min_rank]

    def __getitem__(self, index: int) -> int:
        return int(self.tokens(index, index + 1)[0])

    def _ranks(self, level: int, start: int, stop: int) -> np.ndarray:
        ranks = self._read(f"bytes{level}", start, stop).astype(np.intp)
        if f"bitmap{level}" in self._places and start < stop:
            block, bit_offset = divmod(start, RANK_STEP)
            bitmap = self._read(f"bitmap{level}", block * RANK_STEP // 8, -(-stop // 8))
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            next_start = int(
                self._read(f"directory{level}", block, block + 1)[0]
                + bits[:bit_offset].sum()
            )
            continued_indices = np.flatnonzero(
                bits[bit_offset : bit_offset + stop - start]
            )
            ranks[continued_indices] |= (
                self._ranks(level + 1, next_start, next_start + len(continued_indices))
                << 8
            )
        return ranks

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        offset, dtype = self._places[section]
        return np.frombuffer(
            self._file.read_at(
                (stop - start) * dtype.itemsize, offset + start * dtype.itemsize
            ),
            dtype,
        )
