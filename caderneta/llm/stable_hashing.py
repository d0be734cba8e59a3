"""Locality-sensitive hashing for Euclidean distance using quantized Gaussian projections (Datar et al., 2004)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caderneta.llm.ragged import pack, unpack

QUANTIZATION_STEP = 2.0**-24
_BLOCK_ROWS = 256


def unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and an L2-normalized matrix per vector dimension. Vectors must be finite and non-zero."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), dim)
        )
        # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantize(vectors: np.ndarray) -> np.ndarray:
    """Round unit vectors to multiples of QUANTIZATION_STEP.

    This makes dot products exact, and therefore deterministic across machines and task attempts.
    """
    return np.round(vectors / QUANTIZATION_STEP) * QUANTIZATION_STEP


@dataclass(frozen=True)
class StableHash:
    """LSH with `tables` hash tables, each keyed by `projections` values floor((a . x + b) / width) with Gaussian a.

    With the defaults, unit vectors collide in at least one table with probability 0.997 at cosine similarity 0.95
    and 0.99998 at 0.97. Orthogonal vectors collide in a given table with probability 2e-6. More projections reduce
    these false positives, but require more tables for the same `recall`.
    """

    tables: int = 64
    projections: int = 20
    width: float = 2.2
    seed: int = 1

    def recall(self, cosine: float) -> float:
        """Return the probability that two unit vectors with similarity `cosine` (< 1) collide in any table."""
        ratio = self.width / math.sqrt(2 - 2 * cosine)
        p_collision = math.erf(ratio / math.sqrt(2)) - math.sqrt(
            2 / math.pi
        ) / ratio * (1 - math.exp(-(ratio**2) / 2))
        return 1 - (1 - p_collision**self.projections) ** self.tables

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket id of each unit vector in each table.

        Buckets are not shared between tables or between vectors of different dimensions.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.projections)
        # Fixed-point values make the sums exact, so bucket assignment is deterministic across machines.
        directions = (
            np.round(
                rng.normal(size=(vectors.shape[1], math.prod(shape)))
                / self.width
                * 2**14
            )
            / 2**14
        )
        shifts = rng.random(math.prod(shape))
        multipliers = rng.integers(-(2**63), 2**63, shape) | 1
        table_salts = rng.integers(-(2**63), 2**63, self.tables)
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = quantize(vectors[start : start + _BLOCK_ROWS])
            cells = (
                np.floor(block @ directions + shifts)
                .astype(np.int64)
                .reshape(-1, *shape)
            )
            buckets[start : start + _BLOCK_ROWS] = (
                np.einsum("ntp,tp->nt", cells, multipliers) + table_salts
            )
        return buckets


@dataclass(frozen=True)
class SignSketch:
    """Signs of `bits` extra random projections, used to filter a bucket's false positives without the full vectors.

    Each sign differs between two vectors with probability angle / pi (Charikar, 2002), regardless of dimension.
    """

    bits: int = 256
    seed: int = 2

    def of(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's projection signs, packed into bytes."""
        directions = np.random.default_rng([self.seed, vectors.shape[1]]).normal(
            size=(vectors.shape[1], self.bits)
        )
        packed = np.packbits(vectors @ directions > 0, axis=1)
        return pack(packed.ravel(), np.arange(len(vectors) + 1) * packed.shape[1])

    def signs(self, sketches: pa.Array) -> np.ndarray:
        """Unpack each sketch into a row of -1 and 1 values."""
        packed = unpack(sketches)[0].reshape(len(sketches), -1)
        return 2 * np.unpackbits(packed, axis=1, count=self.bits).astype(np.float32) - 1

    def least_product(self, cosine: float, false_negative_rate: float = 1e-9) -> int:
        """Return a lower bound on the dot product of the `signs` of two vectors with similarity `cosine`.

        The bound fails with probability at most `false_negative_rate`.
        """
        p_flip = math.acos(cosine) / math.pi
        pmf = [
            math.comb(self.bits, n) * (1 - p_flip) ** n * p_flip ** (self.bits - n)
            for n in range(self.bits + 1)
        ]
        min_matching_bits = int(
            np.searchsorted(np.cumsum(pmf), false_negative_rate, "right")
        )
        return 2 * min_matching_bits - self.bits
