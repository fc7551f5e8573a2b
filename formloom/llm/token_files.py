"""File format for token ids, bit-packed at the smallest fixed width that fits them.

All integers are little-endian, and ids are packed into 64-bit words, least significant bit first::

    blocks          BLOCK_IDS ids each; the last block may be shorter
    block offsets   int64 byte offset of each block, plus the end offset
    document ids    int64 per document, ascending
    token offsets   int64 token offset of each document, plus the end offset
    trailer         magic, bits per id, ids per block, number of blocks, number of documents
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from formloom.llm.arrays import lengths_to_offsets

MAGIC = b"FLTOKEN1"
BLOCK_IDS = 1 << 12

_TRAILER = struct.Struct("<8sIIQQ")


def bits_needed(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, zero-padded to a multiple of 64 ids.

    A group of 64 ids occupies exactly ``width`` words, so the n-th id has the same bit offset in
    every group and a single vectorized shift covers all groups.
    """
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    lanes = np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype("<u8", order="C")
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the ids written by :func:`pack_bits`, including the zero padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width).T.copy()
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        values = words[word] >> np.uint64(shift)
        if shift + width > 64:
            values |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = values & np.uint64((1 << width) - 1)
    return lanes.T.ravel()


class TokenFileWriter:
    """Appends documents to a stream, buffering less than one block of ids."""

    def __init__(self, stream: BinaryIO, width: int) -> None:
        self._stream, self._width = stream, width
        self._waiting = np.empty(0, "<u4")
        self._doc_ids = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]
        self._size = 0
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        aligned_len = len(ids) - len(ids) % BLOCK_IDS
        self._size += self._stream.write(pack_bits(ids[:aligned_len], self._width))
        self._waiting = ids[aligned_len:].copy()

    def finish(self) -> None:
        self._size += self._stream.write(pack_bits(self._waiting, self._width))
        block_offsets = np.append(
            np.arange(0, self._size, BLOCK_IDS * self._width // 8), self._size
        )
        doc_ids = np.concatenate(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        index = np.concatenate(
            [block_offsets, doc_ids, lengths_to_offsets(lengths)]
        ).astype("<i8")
        trailer = _TRAILER.pack(
            MAGIC, self._width, BLOCK_IDS, len(block_offsets) - 1, len(doc_ids)
        )
        self._stream.write(index.tobytes() + trailer)


class TokenFile:
    """Random-access token file reader. Any range of ids takes one read of the blocks it spans."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        index_end = stream.seek(0, 2) - _TRAILER.size
        trailer = (
            self._read(index_end, index_end + _TRAILER.size) if index_end >= 0 else b""
        )
        if not trailer.startswith(MAGIC):
            raise ValueError("not a complete token file")
        _, self.width, self._block_ids, n_blocks, n_documents = _TRAILER.unpack(trailer)
        index = np.frombuffer(
            self._read(index_end - 8 * (n_blocks + 2 * n_documents + 2), index_end),
            "<i8",
        )
        sections = np.split(index, [n_blocks + 1, n_blocks + 1 + n_documents])
        self._block_offsets, self.doc_ids, self.offsets = sections

    def _read(self, start: int, stop: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"no ids {start} to {stop} among {self.offsets[-1]}")
        start_block, offset = divmod(start, self._block_ids)
        stop_block = -(-stop // self._block_ids)
        packed = self._read(
            self._block_offsets[start_block], self._block_offsets[stop_block]
        )
        return unpack_bits(packed, self.width)[offset : offset + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.offsets[index], self.offsets[index + 1])
