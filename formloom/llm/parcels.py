"""Serialization of small records into compressed shuffle blocks, per map task and partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from zstandard import ZstdCompressor, ZstdDecompressor

from formloom.llm.arrays import flat_bytes, run_offsets

SHUFFLE_BLOCK_SCHEMA = "share long, records binary, content binary"

# Bytes a task buffers before flushing, so that blocks stay large even with many partitions.
_BUFFER_BYTES = 24 << 20


class ShuffleBatch(NamedTuple):
    """Record ``i`` is sent to partition ``shares[i]``, with optional payload ``contents[i]``."""

    shares: np.ndarray
    records: np.ndarray
    contents: pa.Array | None = None


def _serialize_buffer(batches: list[ShuffleBatch]) -> pa.RecordBatch:
    partition_ids = np.concatenate([batch.shares for batch in batches]).astype(np.int64)
    # Preserve record order within each partition, because runs from one document compress well.
    sort_keys = np.sort((partition_ids << 32) + np.arange(len(partition_ids)))
    partition_ids = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    bounds = run_offsets(partition_ids)
    compress = ZstdCompressor(level=1).compress
    rows = np.concatenate([batch.records.view(np.uint8) for batch in batches])
    rows = rows.reshape(-1, batches[0].records.itemsize).take(order, axis=0)
    # Transpose into byte planes so that the unused high bytes of integers compress away.
    records = [compress(rows[start:end].T.tobytes()) for start, end in pairwise(bounds)]
    payloads = pa.nulls(len(records), pa.binary())
    if batches[0].contents is not None:
        data, offsets = flat_bytes(
            pa.concat_arrays([batch.contents for batch in batches]).take(order)
        )
        payloads = [
            compress(data[start:end]) for start, end in pairwise(offsets[bounds])
        ]
    return pa.record_batch(
        {"share": partition_ids[bounds[:-1]], "records": records, "content": payloads}
    )


def serialize_blocks(batches: Iterable[ShuffleBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a task's records and serialize them into compressed shuffle blocks."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if len(batch.records):
            buffer.append(batch)
            buffered_bytes += sum(array.nbytes for array in batch if array is not None)
        if buffered_bytes >= _BUFFER_BYTES:
            yield _serialize_buffer(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_buffer(buffer)


def deserialize_blocks(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype, lot_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield decompressed records and concatenated payloads in chunks of about ``lot_bytes``."""

    def flush() -> tuple[np.ndarray, np.ndarray]:
        chunk = np.hstack(byte_planes).T.copy().view(
            record_dtype
        ).ravel(), np.concatenate(payloads)
        byte_planes.clear()
        payloads.clear()
        return chunk

    decompress = ZstdDecompressor().decompress
    byte_planes = []
    payloads = []
    buffered_bytes = 0
    for batch in batches:
        for records, payload in zip(batch["records"], batch["content"], strict=True):
            record_bytes = np.frombuffer(decompress(records.as_py()), np.uint8)
            byte_planes.append(record_bytes.reshape(record_dtype.itemsize, -1))
            payload_bytes = decompress(payload.as_py()) if payload.is_valid else b""
            payloads.append(np.frombuffer(payload_bytes, np.uint8))
            buffered_bytes += len(record_bytes) + len(payload_bytes)
            if buffered_bytes >= lot_bytes:
                yield flush()
                buffered_bytes = 0
    if byte_planes:
        yield flush()
