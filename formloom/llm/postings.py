"""Encoding and intersection of the positional posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formloom.llm import arrays
from formloom.llm.words import TokenizedTexts

_SENTINEL_POSITION = 1 << 62


class Matches(NamedTuple):
    """Parallel arrays: phrase ``phrase[i]`` matches from ``start[i]`` to ``end[i]`` (exclusive)."""

    phrase: np.ndarray
    start: np.ndarray
    end: np.ndarray


def encode_postings(words: TokenizedTexts) -> pa.Array:
    """Delta-encode each term's positions as 32-bit integers: the first position, then the gaps."""
    keys = np.sort((words.codes.astype(np.int64) << 32) + np.arange(len(words.codes)))
    positions = keys.astype("<u4")
    offsets = arrays.lengths_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return arrays.to_binary_array(gaps, offsets)


class Postings:
    """Decoded posting lists, as one sorted array of ``term << 32 | position`` for binary search."""

    def __init__(self, encoded: pa.Array | pa.ChunkedArray) -> None:
        data, byte_offsets = arrays.flat_bytes(encoded)
        self._offsets = byte_offsets // 4
        self._counts = np.diff(self._offsets)
        prefix_sums = arrays.lengths_to_offsets(data.view("<u4"))
        bases = (np.arange(len(self._counts)) << 32) - prefix_sums[self._offsets[:-1]]
        self._keys = np.concatenate(
            [
                [-_SENTINEL_POSITION],
                prefix_sums[1:] + np.repeat(bases, self._counts),
                [_SENTINEL_POSITION],
            ]
        )

    def _nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest occurrence in ``direction``, including the given position.

        The result is an out-of-range position if there is no such occurrence.
        """
        keys = (terms << 32) + positions
        if direction > 0:
            return self._keys[np.searchsorted(self._keys, keys)] - (terms << 32)
        return self._keys[np.searchsorted(self._keys, keys, "right") - 1] - (
            terms << 32
        )

    def find(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[Matches]:
        """Match phrases given as ragged rows of posting list indices, with -1 for unknown terms.

        With ``slop``, a match is a minimal span containing the words in order, with at most that
        many other words between them. Phrases are batched to bound the number of candidates.
        """
        terms = terms.astype(np.int64)
        lengths = np.diff(offsets)
        counts = np.append(self._counts, 0)[terms]
        candidates = np.flatnonzero(
            (arrays.row_sums(counts == 0, offsets) == 0) & (lengths > 0)
        )
        term_indices = arrays.concat_ranges(offsets[candidates], lengths[candidates])
        rarity_order = np.zeros(len(terms), np.int64)
        rarity_order[term_indices] = term_indices[
            np.lexsort(
                (
                    counts[term_indices],
                    arrays.lengths_to_row_indices(lengths[candidates]),
                )
            )
        ]
        for batch_slice in arrays.slices_by_weight(
            counts[rarity_order[offsets[candidates]]], 1 << 19
        ):
            batch = candidates[batch_slice]
            phrases, term_indices, positions = self._intersect(
                terms, offsets, rarity_order, batch, slop
            )
            if slop == 0:
                starts = positions - (term_indices - offsets[phrases])
                yield Matches(phrases, starts, starts + lengths[phrases])
            else:
                yield self._tighten(
                    terms, offsets, phrases, term_indices, positions, slop
                )

    def _intersect(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        rarity_order: np.ndarray,
        phrases: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find occurrences of each phrase's rarest term where the others align within ``slop``.

        The other posting lists are probed rarest first, each shifted by its distance in the phrase.
        """
        rarest_terms = terms[rarity_order[offsets[phrases]]]
        counts = self._counts[rarest_terms]
        positions = (
            self._keys[1 + arrays.concat_ranges(self._offsets[rarest_terms], counts)]
            & 0xFFFFFFFF
        )
        phrases = np.repeat(phrases, counts)
        anchors = rarity_order[offsets[phrases]]
        is_valid = np.ones(len(phrases), bool)
        active, rank = np.arange(len(phrases)), 1
        while len(active := active[np.diff(offsets)[phrases[active]] > rank]):
            term_indices = rarity_order[offsets[phrases[active]] + rank]
            shift = term_indices - anchors[active]
            lower_bound = positions[active] + shift - slop * (shift < 0)
            is_valid[active] = (
                self._nearest(terms[term_indices], lower_bound, 1) <= lower_bound + slop
            )
            active, rank = active[is_valid[active]], rank + 1
        return phrases[is_valid], anchors[is_valid], positions[is_valid]

    def _tighten(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        phrases: np.ndarray,
        term_indices: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ) -> Matches:
        """Find minimal spans by greedy scans to the last word, back to the first, then forward."""
        first = offsets[phrases]
        last = offsets[phrases + 1] - 1
        is_valid = np.ones(len(phrases), bool)

        def scan(
            term_indices: np.ndarray,
            positions: np.ndarray,
            target_indices: np.ndarray,
            step: int,
        ) -> np.ndarray:
            term_indices = term_indices.copy()
            positions = positions.copy()
            while len(
                active := np.flatnonzero(is_valid & (term_indices != target_indices))
            ):
                term_indices[active] += step
                next_positions = self._nearest(
                    terms[term_indices[active]], positions[active] + step, step
                )
                is_valid[active] = abs(next_positions - positions[active]) <= slop + 1
                positions[active] = next_positions
            return positions

        starts = scan(last, scan(term_indices, positions, last, 1), first, -1)
        ends = scan(first, starts, last, 1)
        is_valid &= ends - starts <= last - first + slop
        return Matches(
            *np.unique(np.stack([phrases, starts, ends + 1])[:, is_valid], axis=1)
        )
