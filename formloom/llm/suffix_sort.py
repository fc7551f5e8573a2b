"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Multikey quicksort partitions the suffixes into groups with a common prefix of ``shallow_depth``
bytes. Blind tries then sort each group, reading only the bits at which its members differ.
Quicksort keeps splitting any group that is too large for a trie until it is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    sliding_uint64_view,
)

# The quicksort compares this many bytes as one symbol.
SYMBOL_BYTES = 8

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def _multikey_quicksort(
    text: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int, trie_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's group rank, and the members and sizes of groups that need trie sorting.

    Each pass does a three-way partition of every unsorted group around a random pivot symbol. Only
    the suffixes equal to the pivot advance to their next symbol.
    """
    symbols = sliding_uint64_view(text, ">")
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    deep_members, deep_sizes = [], []
    members = np.arange(len(starts))
    keys = symbols[starts].astype(np.uint64)
    sizes, first_rank, prefix_len = np.array([[len(starts)], [0], [0]])
    while len(members):
        group_starts = lengths_to_offsets(sizes)[:-1]
        pivots = np.repeat(
            keys[group_starts + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int32) for mask in masks[:2]
        )
        less, equal, greater = map(np.flatnonzero, masks)
        next_symbol = np.minimum(prefix_len + SYMBOL_BYTES, depth - SYMBOL_BYTES)
        keys[equal] = symbols[starts[members[equal]] + np.repeat(next_symbol, n_equal)]

        order = np.concatenate([less, equal, greater])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        pivot_rank = first_rank + n_less
        first_rank = np.concatenate([first_rank, pivot_rank, pivot_rank + n_equal])
        prefix_len = np.concatenate([prefix_len, prefix_len + SYMBOL_BYTES, prefix_len])

        unsorted = (sizes > 1) & (prefix_len < depth)
        needs_trie = unsorted & (prefix_len >= shallow_depth) & (sizes <= trie_size)
        group_done = needs_trie | ~unsorted
        member_done = np.repeat(group_done, sizes)
        finished = members[order[member_done]]
        finished_sizes = sizes[group_done]
        ranks[finished] = np.repeat(first_rank[group_done], finished_sizes)
        deep_members.append(finished[np.repeat(needs_trie[group_done], finished_sizes)])
        deep_sizes.append(sizes[needs_trie])

        order = order[~member_done]
        active = np.flatnonzero(~group_done)
        members, keys = members[order], keys[order]
        sizes = sizes[active]
        first_rank = first_rank[active]
        prefix_len = prefix_len[active]
    return ranks, np.concatenate(deep_members), np.concatenate(deep_sizes)


class BlindTries:
    """One binary Patricia trie for each group of consecutive ``starts``.

    An internal node stores only the bit position at which its subtrees differ. Given ``n``
    suffixes, suffix ``i`` is leaf ``i`` and may add the internal node ``n + i``. A node's children
    are stored in slots ``2 * node`` and ``2 * node + 1``. Leaves have no children, so a group's
    root is stored in the first slot of its first member.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ) -> None:
        count = len(starts)
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._text = text
        self._starts = starts
        self._depth = depth
        self._root_slot = 2 * group_starts[lengths_to_row_indices(sizes)]
        self._branch_bit = np.full(2 * count, 8 * depth)
        self._slots = np.zeros(4 * count, np.int64)
        self._slots[2 * group_starts] = group_starts
        for offset in range(1, sizes.max(initial=0)):
            self._insert(group_starts[sizes > offset] + offset)

    def _bit(self, members: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[members] + (position >> 3)] >> (7 - (position & 7))
        ) & 1

    def _steps(
        self, members: np.ndarray, stop_bit: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level, the indices and next slots of members branching before ``stop_bit``."""
        active = np.arange(len(members))
        slots = self._root_slot[members]
        while len(active):
            nodes = self._slots[slots]
            can_descend = self._branch_bit[nodes] < stop_bit[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots = 2 * nodes + self._bit(members[active], self._branch_bit[nodes])
            yield active, slots

    def _descend(self, members: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        final_slots = self._root_slot[members]
        for active, slots in self._steps(members, stop_bit):
            final_slots[active] = slots
        return final_slots

    def _insert(self, members: np.ndarray) -> None:
        """Insert one suffix per trie: descend to a leaf and branch at the first differing bit."""
        leaves = self._slots[
            self._descend(members, np.full(len(members), 8 * self._depth))
        ]
        prefixes = sliding_window_view(self._text, self._depth)
        difference = prefixes[self._starts[members]] ^ prefixes[self._starts[leaves]]
        mismatch_byte = (difference != 0).argmax(axis=1)
        bits = difference[np.arange(len(members)), mismatch_byte]
        members = members[bits > 0]
        mismatch_bit = (8 * mismatch_byte + _LEADING_ZEROS[bits])[bits > 0]
        slots = self._descend(members, mismatch_bit)
        side = self._bit(members, mismatch_bit)
        internal_nodes = len(self._starts) + members
        self._branch_bit[internal_nodes] = mismatch_bit
        self._slots[2 * internal_nodes + side] = members
        self._slots[2 * internal_nodes + 1 - side] = self._slots[slots]
        self._slots[slots] = internal_nodes

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group by counting the suffixes to its left."""
        count = len(self._starts)
        ranks = np.zeros(count, np.int64)
        for active, slots in self._steps(
            np.arange(count), np.full(count, 8 * self._depth)
        ):
            is_right_child = slots & 1 == 1
            ranks[active[is_right_child]] += np.bincount(slots)[
                slots[is_right_child] - 1
            ]
        return ranks


def rank_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
    trie_size: int = 32,
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, comparing ``depth`` bytes.

    A suffix's rank is the number of smaller suffixes, so suffixes with a common prefix of ``depth``
    bytes share a rank. Every suffix must be at least ``depth`` bytes long.
    """
    if depth < SYMBOL_BYTES:
        raise ValueError(f"depth must be at least {SYMBOL_BYTES}")
    if len(starts) == 0:
        return np.empty(0, np.int64)
    ranks, deep_members, sizes = _multikey_quicksort(
        text, starts, depth, shallow_depth, trie_size
    )
    ranks[deep_members] += BlindTries(text, starts[deep_members], sizes, depth).ranks()
    return ranks
