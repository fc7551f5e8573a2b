"""A hierarchical index of 64-bit codes for Hamming search (based on Tang et al., EDBT 2015).

In Gray order, neighbouring codes differ in few of their leading bits. Consecutive nodes are grouped
under a parent that stores their common bits, so each bit of a code is stored and compared at
exactly one node on its path. A search accumulates the Hamming distance as it descends and prunes
a subtree as soon as the distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_FRONTIER_SIZE = 1 << 14


class _Level(NamedTuple):
    """A tree level. Node ``i`` stores bits ``masks[i]`` of ``patterns[i]`` for ``span`` codes."""

    patterns: np.ndarray
    masks: np.ndarray
    span: int


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index over a non-empty array of unsigned 64-bit ``codes``."""

    def __init__(self, codes: np.ndarray, fanout: int = 4) -> None:
        self._order = np.argsort(gray_rank(codes))
        self._codes = codes[self._order]
        self._fanout = fanout
        self._levels: list[_Level] = []
        patterns = self._codes
        masks = ~np.zeros_like(codes)
        span = 1
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), fanout)
            parents = np.arange(len(patterns)) // fanout
            matching_bits = ~(patterns ^ patterns[starts][parents])
            parent_masks = np.bitwise_and.reduceat(masks & matching_bits, starts)
            self._levels.insert(
                0, _Level(patterns, masks & ~parent_masks[parents], span)
            )
            patterns = patterns[starts]
            masks = parent_masks
            span = span * fanout
        self._levels.insert(0, _Level(patterns, masks, span))

    def close_pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all codes within Hamming distance ``radius``.

        Each code is compared only with those preceding it in the tree. Queries are processed
        together, depth first, so memory use is bounded by the tree height.
        """
        count = len(self._codes)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            level = self._levels[depth]
            diff_bits = self._codes[queries] ^ level.patterns.take(nodes, mode="clip")
            diff_bits &= level.masks.take(nodes, mode="clip")
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= radius) & (nodes * level.span < queries)
            )
            if level.span == 1:
                yield self._order[queries[candidates]], self._order[nodes[candidates]]
                continue
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                children = (
                    nodes[batch, None] * self._fanout + np.arange(self._fanout)
                ).ravel()
                batch = np.repeat(batch, self._fanout)
                stack.append((depth + 1, queries[batch], children, distances[batch]))
