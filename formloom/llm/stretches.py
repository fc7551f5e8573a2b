"""Segment texts so that identical byte windows can be co-located without shuffling every window.

A window's *anchor* is its minimizer, the minimum hash of its fixed-length substrings, so identical
windows have the same anchor regardless of position. Consecutive windows usually share an anchor,
and each such run of windows is a *segment*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formloom.llm import arrays

# ``size`` is in bytes. A ``repeated`` segment is known to occur in full in an earlier document.
SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("tag", "<i4"),
        ("repeated", "?"),
    ]
)

_BLOCK_WINDOWS = 1 << 15
_GATHER_BYTES = 1 << 17
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _window_minimizers(block: np.ndarray, length: int) -> np.ndarray:
    """Return each ``length``-byte window's minimum hash over substrings about half that long."""
    n_words = max(1, length // 16)
    words = arrays.sliding_uint64_view(block) * _GOLDEN_RATIO
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(block) - 8 * n_words + 1, np.uint64)
    for offset in range(0, 8 * n_words, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
    width, target_width = 1, length - 8 * n_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        minimizers = _window_minimizers(
            data[offset : offset + _BLOCK_WINDOWS + length - 1], length
        )
        run_starts = arrays.run_offsets(minimizers)[:-1]
        starts.append(offset + run_starts)
        anchors.append(arrays.mix64(minimizers[run_starts]))
    return np.concatenate(starts), np.concatenate(anchors)


def min_doc_id_per_group(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum ``doc_id`` in each row's group. Group ids must be below the row count."""
    min_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, np.ascontiguousarray(doc_ids))
    return min_ids[group_ids]


def is_duplicate_content(doc_ids: np.ndarray, contents: pa.Array) -> np.ndarray:
    """Return a mask of the rows whose content also occurs under a smaller ``doc_id``."""
    return (
        min_doc_id_per_group(doc_ids, contents.dictionary_encode().indices.to_numpy())
        < doc_ids
    )


@dataclass(frozen=True)
class TextSegments:
    """Segments of the texts in ``data``, starting at the byte offsets in ``positions``."""

    data: np.ndarray
    positions: np.ndarray
    anchors: np.ndarray
    records: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array, length: int) -> TextSegments:
        """Split texts so that each ``length``-byte window of a text is in exactly one segment."""
        data, offsets = arrays.flat_bytes(texts)
        run_starts, run_anchors = _anchor_runs(data, length)
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([run_starts, offsets, window_ends]), kind="stable"
        )
        rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        valid = np.flatnonzero(
            boundaries[:-1] < np.minimum(boundaries[1:], window_ends[rows])
        )
        positions, rows = boundaries[valid], rows[valid]
        anchors = run_anchors[np.searchsorted(run_starts, positions, "right") - 1]
        records = np.zeros(len(valid), SEGMENT_DTYPE)
        records["doc_id"], records["start"] = doc_ids[rows], positions - offsets[rows]
        records["size"] = boundaries[valid + 1] - positions + length - 1
        records["tag"] = anchors.astype(np.int32)
        return cls(data, positions, anchors, records)

    def __getitem__(self, mask: np.ndarray) -> TextSegments:
        records = self.records.compress(mask)
        return TextSegments(
            self.data, self.positions[mask], self.anchors[mask], records
        )

    def contents(self) -> pa.Array:
        sizes = self.records["size"].astype(np.int64)
        buffers = [
            self.data[arrays.concat_ranges(self.positions[chunk], sizes[chunk])]
            for chunk in arrays.slices_by_weight(sizes, _GATHER_BYTES)
        ]
        return arrays.to_binary_array(
            np.concatenate([self.data[:0], *buffers]), arrays.lengths_to_offsets(sizes)
        )

    def single_windows(self, length: int) -> TextSegments:
        """Explode into one segment per window, anchored by a hash of the full window."""
        counts = self.records["size"] - length + 1
        rows = arrays.lengths_to_row_indices(counts)
        window_offsets = arrays.concat_ranges(np.zeros_like(counts), counts)
        positions = self.positions[rows] + window_offsets
        records = self.records.take(rows)
        words = arrays.sliding_uint64_view(self.data)
        anchors = np.zeros(len(rows), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            anchors = arrays.mix64(anchors + words[positions + offset])
        records["start"] += window_offsets
        records["size"], records["tag"] = length, anchors.astype(np.int32)
        return TextSegments(self.data, positions, anchors, records)
