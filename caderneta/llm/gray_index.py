"""A hierarchical index of 64-bit fingerprints for Hamming distance search (Tang et al., 2015).

Fingerprints are sorted by Gray code rank, which places those with many common bits next to each other. Each node
of a binary tree over that order stores the bits shared by its whole subtree that no ancestor already stores.
A search counts differing bits once per node, accumulates the distance as it descends, and prunes a subtree as
soon as the distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ALL_BITS = 2**64 - 1

# Maximum number of (query, node) pairs processed in one search step.
_MAX_FRONTIER_SIZE = 2**15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _mask_below_highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values >> np.uint64(1)


def compute_gray_ranges(
    sample: np.ndarray, max_per_range: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the Gray code order into ranges and return their bit patterns and masks.

    Ranges are bisected until they hold at most `max_per_range` sampled values, so dense regions get narrower ranges.
    """
    patterns, masks = [], []

    def split_range(low: int, width: int, ranks: np.ndarray) -> None:
        if len(ranks) > max_per_range and width > 1:
            middle = low + width // 2
            split_idx = np.searchsorted(ranks, np.uint64(middle))
            split_range(low, width // 2, ranks[:split_idx])
            split_range(middle, width // 2, ranks[split_idx:])
        else:
            masks.append(ALL_BITS ^ (width - 1))
            patterns.append((low ^ low >> 1) & masks[-1])

    split_range(0, 2**64, np.sort(gray_rank(sample)))
    return np.array(patterns, np.uint64), np.array(masks, np.uint64)


class GrayIndex:
    """A search tree over one or more distinct `entries`. With `masks`, only bits set in an entry's mask are compared."""

    def __init__(self, entries: np.ndarray, masks: np.ndarray | None = None):
        ranks = gray_rank(entries)
        order = np.argsort(ranks)
        first, self._left, levels = self._shape(ranks[order])
        self._entry = order[first]
        self._pattern = entries[self._entry]
        shared = (
            np.full(len(first), ALL_BITS, np.uint64)
            if masks is None
            else masks[self._entry]
        )
        self._own_bits = shared.copy()
        for parents in reversed(levels):
            left = self._left[parents]
            shared[parents] = (
                shared[left]
                & shared[left + 1]
                & ~(self._pattern[left] ^ self._pattern[left + 1])
            )
            for child in (left, left + 1):
                self._own_bits[child] = shared[child] & ~shared[parents]
        self._own_bits[0] = shared[0]

    @staticmethod
    def _shape(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each node's first entry and left child (0 for a leaf), and the internal nodes at each level.

        Each node is split on the most significant bit in which its ranks differ.
        """
        first, left = np.zeros((2, 2 * len(ranks) - 1), np.intp)
        last = np.full(len(first), len(ranks) - 1)
        level, levels, n_nodes = np.array([0]), [], 1
        while len(parents := level[first[level] < last[level]]):
            low = ranks[first[parents]]
            high = ranks[last[parents]]
            split_idx = np.searchsorted(
                ranks, high & ~_mask_below_highest_bit(low ^ high)
            )
            level = np.arange(n_nodes, n_nodes + 2 * len(parents))
            left[parents] = level[::2]
            first[level[::2]], last[level[::2]] = first[parents], split_idx - 1
            first[level[1::2]], last[level[1::2]] = split_idx, last[parents]
            levels.append(parents)
            n_nodes += len(level)
        return first, left, levels

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, entry index, distance) for all pairs within Hamming distance `radius`."""
        stack = [
            (
                np.arange(len(queries)),
                np.zeros(len(queries), np.intp),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.extend(zip(*[np.array_split(array, 2) for array in frontier]))
                continue
            query, node, distance = frontier
            distance = distance + np.bitwise_count(
                (queries[query] ^ self._pattern[node]) & self._own_bits[node]
            )
            within_radius = distance <= radius
            left = self._left[node]
            if len(matches := np.flatnonzero(within_radius & (left == 0))):
                yield query[matches], self._entry[node[matches]], distance[matches]
            if len(to_expand := np.flatnonzero(within_radius & (left > 0))):
                children = np.concatenate([left[to_expand], left[to_expand] + 1])
                stack.append(
                    (
                        np.tile(query[to_expand], 2),
                        children,
                        np.tile(distance[to_expand], 2),
                    )
                )
