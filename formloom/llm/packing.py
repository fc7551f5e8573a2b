"""Online, bounded-space bin packing of documents into training sequences.

A document is split only where it fills a whole sequence. The remainder goes to the best-fitting
open bin in its partition. If none fits and the limit on open bins is reached, the fullest bin is
emitted (Csirik and Johnson, "Bounded space on-line bin packing: best is better than first", 2001).
Only the bins still open at the end are shuffled: those from several partitions are merged by
repacking their pieces, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.corpus import prepare_texts
from formloom.llm.encoding import DocumentEncoder, EncodedDocuments
from formloom.llm.workers import Batches, map_batches, map_groups
from formloom.sources.scratch import scratch_table

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary,"
    " sequence_id long, offset long, leftover boolean"
)
# A sequence id is the partition id followed by a counter of this many bits.
_COUNTER_BITS = 36
_PARTITIONS_PER_MERGE = 8


class Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(slots=True)
class _SequenceBin:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class SequencePacker:
    """Best-fit packer with up to ``limit`` open bins of ``capacity`` tokens, fullest first."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._windows: list[_SequenceBin] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fitting bin, and yield sequences as their bins close."""
        by_free_space = attrgetter("room")
        for piece in pieces:
            best_index = bisect_left(self._windows, piece.length, key=by_free_space)
            fits = best_index < len(self._windows)
            target_bin = (
                self._windows.pop(best_index) if fits else _SequenceBin(self._capacity)
            )
            target_bin.pieces.append(piece)
            target_bin.room -= piece.length
            if target_bin.room == 0:
                yield target_bin.pieces
                continue
            if len(self._windows) == self._limit:
                yield self._windows.pop(0).pieces
            insort(self._windows, target_bin, key=by_free_space)

    def leftovers(self) -> list[list[Piece]]:
        return [open_bin.pieces for open_bin in self._windows]


def _split_into_pieces(chunk: EncodedDocuments, capacity: int) -> Iterator[Piece]:
    documents = np.split(chunk.ids, chunk.offsets[1:-1])
    for doc_id, token_ids in zip(chunk.doc_ids.tolist(), documents, strict=True):
        for start in range(0, len(token_ids), capacity):
            piece_tokens = token_ids[start : start + capacity]
            yield Piece(
                doc_id, start, len(piece_tokens), len(token_ids), piece_tokens.tobytes()
            )


def _sequences_to_batches(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int], leftover: bool
) -> Batches:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset, leftover))
            offset += piece.length
    if rows:
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        yield pa.record_batch(
            columns, [*Piece._fields, "sequence_id", "offset", "leftover"]
        )


def _pack_partition(
    batches: Batches, encoder: DocumentEncoder, capacity: int, limit: int
) -> Batches:
    packer = SequencePacker(capacity, limit)
    sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
    for chunk in encoder.encode(batches):
        yield from _sequences_to_batches(
            packer.place(_split_into_pieces(chunk, capacity)),
            sequence_ids,
            leftover=False,
        )
    yield from _sequences_to_batches(packer.leftovers(), sequence_ids, leftover=True)


def _merge_leftovers(rows: pa.Table, capacity: int) -> Iterable[pa.RecordBatch]:
    """Repack leftover pieces, reusing their sequence ids, if that reduces the sequence count."""
    pieces = [Piece(**row) for row in rows.select(Piece._fields).to_pylist()]
    pieces.sort(key=lambda piece: (-piece.length, piece.doc_id))
    packer = SequencePacker(capacity, len(pieces))
    merged = [*packer.place(pieces), *packer.leftovers()]
    sequence_ids = sorted(rows["sequence_id"].unique().to_pylist())
    if len(merged) >= len(sequence_ids):
        return rows.drop_columns("merge_group").to_batches()
    return _sequences_to_batches(merged, iter(sequence_ids), leftover=True)


def pack_documents(
    documents: DataFrame,
    sequence_length: int = 1024,
    open_windows: int = 256,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack all documents, returning one row per document piece.

    A piece holds ``length`` tokens from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens including ``end_id``. It is placed at ``offset`` in sequence
    ``sequence_id``. ``token_ids`` are little-endian unsigned 32-bit integers. Every token is in
    exactly one piece, and sequences have no gaps. Which documents share a sequence depends on the
    input partitioning.

    Null or empty text yields one piece containing only ``end_id``; long text yields several pieces.
    Ties between equally full bins go to the one that reached that fill level first. Rows with a
    null id are dropped, rows are deduplicated by id, other columns are not read, and empty input
    returns no pieces.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    pack_fn = partial(
        _pack_partition, encoder=encoder, capacity=sequence_length, limit=open_windows
    )
    pieces = scratch_table(
        map_batches(prepare_texts(documents), pack_fn, _PIECES_SCHEMA)
    )
    merge_group = F.expr(
        f"shiftright(sequence_id, {_COUNTER_BITS}) div {_PARTITIONS_PER_MERGE}"
    )
    merged = map_groups(
        pieces.filter("leftover").withColumn("merge_group", merge_group),
        "merge_group",
        partial(_merge_leftovers, capacity=sequence_length),
        _PIECES_SCHEMA,
    )
    return pieces.filter("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per training sequence.

    ``token_ids`` is padded to ``sequence_length``, unless ``n_tokens`` is a power of two and can be
    batched as is. ``doc_ids`` and ``offsets`` mark the document boundaries for attention masking.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_bytes = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_bytes, padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
