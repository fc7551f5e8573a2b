"""Exact removal of passages that an earlier document has too, by a partitioned suffix array.

A suffix array of the whole corpus would be many times its size, and most suffixes match nothing.
So the work is done in two shuffles, each dealt into shares of bounded size:

1. Only anchors travel (see :mod:`formloom.llm.stretches`). One that a single document has cannot
   belong to a repeat. The others are reported back by their *tag*, the anchor's low 32 bits.
2. The stretches with those tags travel with their bytes. Each share sorts their suffixes, and a
   suffix that shares ``length`` bytes with one of an earlier document starts a repeat.

Hashes only decide where bytes meet; a collision costs work and never changes a result. Copies of a
hot passage are reduced to one by each sender, and again by a share that overflows. A hot anchor
amid ever different bytes is taken apart into single windows, which spread over all shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.values import bind
from formloom.llm import arrays, parcels
from formloom.llm.corpus import (
    deduplicate_by_key,
    estimate_partition_count,
    prepare_texts,
)
from formloom.llm.stretches import (
    SEGMENT_DTYPE,
    TextSegments,
    min_doc_id_per_group,
    is_duplicate_content,
)
from formloom.llm.suffix_sort import SYMBOL_BYTES, rank_suffixes
from formloom.llm.workers import (
    MEGABYTE,
    Batches,
    map_batches,
    stream_groups,
    iter_text_chunks,
)
from formloom.sources.scratch import as_lookup, scratch_table

# ``weight`` is the number of stretches that a sighting stands for.
_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tag", "<i4"), ("weight", "<i4"), ("shared", "?")]
)
_CHUNK_BYTES = 4 * MEGABYTE
_SUFFIXES_PER_SORT = 1 << 16


def _map_to_shuffle_blocks(
    rows: DataFrame, post: Callable[[Batches], Iterator[parcels.ShuffleBatch]]
) -> DataFrame:
    # Which copy a sender passes on depends on the order of its rows. Sorted, a task that is run
    # again sends every share the same records as before, so no share misses any.
    rows = rows.sortWithinPartitions("doc_id")
    return map_batches(
        rows,
        lambda batches: parcels.serialize_blocks(post(batches)),
        parcels.SHUFFLE_BLOCK_SCHEMA,
    )


def _assign_partitions(
    anchors: np.ndarray, doc_ids: np.ndarray, salted: np.ndarray, n: int
) -> np.ndarray:
    """The share of each anchor. Rows that need not meet their equals are spread by document."""
    keys = np.where(salted, arrays.mix64(anchors + doc_ids.astype(np.uint64)), anchors)
    return (keys >> np.uint64(32)).astype(np.uint32) % np.uint32(n)


def _emit_anchors(
    batches: Batches, length: int, n_shares: int
) -> Iterator[parcels.ShuffleBatch]:
    """One sighting per anchor and document. Only a chunk's first goes to the anchor's share."""
    for doc_ids, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        stretches = TextSegments.of(doc_ids, texts, length)
        order = np.argsort(stretches.anchors, kind="stable")
        anchors = stretches.anchors[order]
        owners = stretches.records["doc_id"][order]
        by_anchor = arrays.run_offsets(anchors)
        seen = arrays.run_offsets(anchors, owners)[:-1]
        anchors, owners = anchors[seen], owners[seen]
        firsts = arrays.run_offsets(anchors)
        sightings = np.zeros(len(seen), _OCCURRENCE_DTYPE)
        sightings["doc_id"], sightings["tag"] = owners, anchors.astype(np.int32)
        sightings["weight"][firsts[:-1]] = np.diff(by_anchor)
        sightings["shared"] = np.repeat(np.diff(firsts) > 1, np.diff(firsts))
        shares = _assign_partitions(anchors, owners, sightings["weight"] == 0, n_shares)
        yield parcels.ShuffleBatch(shares, sightings)


def _find_shared_tags(share: Batches, lot_bytes: int, hot_weight: int) -> Batches:
    """Report the sightings of tags that are seen twice, holding on to one sighting per tag."""

    def report(sightings: np.ndarray) -> pa.RecordBatch:
        columns = {name: sightings[name].copy() for name in ("doc_id", "tag")}
        return pa.record_batch({**columns, "hot": sightings["weight"] > hot_weight})

    held = np.empty(0, _OCCURRENCE_DTYPE)
    for arrived, _ in parcels.deserialize_blocks(share, _OCCURRENCE_DTYPE, lot_bytes):
        sightings = np.concatenate([held, arrived])
        sightings = sightings.take(np.argsort(sightings["tag"]))
        groups = arrays.run_offsets(sightings["tag"])
        yield report(np.delete(sightings, groups[:-1]))
        held = sightings.take(groups[:-1])
        held["shared"] |= np.diff(groups) > 1
        held["weight"] = np.minimum(
            arrays.row_sums(sightings["weight"], groups), hot_weight + 1
        )
    yield report(held.compress(held["shared"]))


def _shared_tags_per_document(
    texts: DataFrame, length: int, n_shares: int, share_bytes: int
) -> DataFrame:
    """Per document with any: the ``tags`` that others have too, and which are ``hot_tags``.

    A tag is hot if its stretches alone would fill a sixteenth of a share.
    """
    hot_weight = share_bytes // (16 * length)
    find = partial(_find_shared_tags, lot_bytes=2 * share_bytes, hot_weight=hot_weight)
    sent = _map_to_shuffle_blocks(
        texts, partial(_emit_anchors, length=length, n_shares=n_shares)
    )
    tags = scratch_table(
        stream_groups(sent, "share", find, "doc_id long, tag int, hot boolean")
    )
    hot = as_lookup(tags.filter("hot").select("tag", "hot").distinct())
    return (
        tags.drop("hot")
        .join(hot, "tag", "left")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("tag").alias("tags"),
            F.collect_list(F.when(F.col("hot"), F.col("tag"))).alias("hot_tags"),
        )
    )


def _has_tag(
    stretches: TextSegments, doc_ids: np.ndarray, tags: pa.ListArray
) -> np.ndarray:
    """Whether each stretch's tag is in the list of its document."""
    distinct, rows = np.unique(doc_ids, return_inverse=True)
    listed = (np.repeat(rows, tags.value_lengths()) << 32) + tags.flatten().to_numpy()
    own = (
        np.searchsorted(distinct, stretches.records["doc_id"]) << 32
    ) + stretches.records["tag"]
    return pc.is_in(own, pa.array(listed)).to_numpy(zero_copy_only=False)


def _deduplicate_locally(stretches: TextSegments) -> pa.Array:
    """Mark the stretches that repeat one at hand, and return the bytes that still have to go."""
    contents = stretches.contents()
    repeated = is_duplicate_content(stretches.records["doc_id"], contents)
    stretches.records["repeated"] = repeated
    return pc.if_else(repeated, b"", contents)


def _emit_segments(
    batches: Batches, length: int, n_shares: int
) -> Iterator[parcels.ShuffleBatch]:
    """The stretches of each ``text`` that have one of its ``tags``."""

    def send(stretches: TextSegments, contents: pa.Array) -> parcels.ShuffleBatch:
        records = stretches.records
        shares = _assign_partitions(
            stretches.anchors, records["doc_id"], records["repeated"], n_shares
        )
        return parcels.ShuffleBatch(shares, records, contents)

    for batch in batches:
        for part in arrays.slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), MEGABYTE
        ):
            rows = batch[part]
            doc_ids = rows["doc_id"].to_numpy()
            stretches = TextSegments.of(doc_ids, rows["text"], length)
            stretches = stretches[_has_tag(stretches, doc_ids, rows["tags"])]
            contents = _deduplicate_locally(stretches)
            hot = (
                _has_tag(stretches, doc_ids, rows["hot_tags"])
                & ~stretches.records["repeated"]
            )
            yield send(stretches[~hot], contents.filter(~hot))
            if hot.any():
                windows = stretches[hot].single_windows(length)
                yield send(windows, _deduplicate_locally(windows))


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    starts, ends = starts.astype(np.int32), (starts + sizes).astype(np.int32)
    return pa.record_batch({"doc_id": doc_ids.copy(), "start": starts, "end": ends})


def _sort_and_match(
    records: np.ndarray, contents: pa.Array, length: int
) -> pa.RecordBatch:
    """The runs of windows whose interval of the suffix array holds an earlier document."""
    text, bounds = arrays.flat_bytes(contents)
    counts = np.diff(bounds) - length + 1
    suffixes = arrays.concat_ranges(bounds[:-1], counts)
    owners = arrays.lengths_to_row_indices(counts)
    doc_ids = records["doc_id"][owners]
    found = np.flatnonzero(
        min_doc_id_per_group(doc_ids, rank_suffixes(text, suffixes, length)) < doc_ids
    )
    runs = arrays.run_offsets(suffixes[found] - np.arange(len(found)))
    firsts = found[runs[:-1]]
    starts = (
        records["start"][owners[firsts]] + suffixes[firsts] - bounds[owners[firsts]]
    )
    return _build_span_batch(doc_ids[firsts], starts, np.diff(runs) + length - 1)


def _find_partition_repeats(share: Batches, length: int, lot_bytes: int) -> Batches:
    """The repeated spans among the stretches of one share."""
    records, contents = np.empty(0, SEGMENT_DTYPE), pa.array([], pa.binary())
    for arrived, data in parcels.deserialize_blocks(share, SEGMENT_DTYPE, lot_bytes):
        # Before another lot is taken on, the copies among the earlier ones make room.
        records["repeated"] = is_duplicate_content(records["doc_id"], contents)
        sent = arrays.to_binary_array(
            data, arrays.lengths_to_offsets(arrived["size"][~arrived["repeated"]])
        )
        contents = pa.concat_arrays([contents.filter(~records["repeated"]), sent])
        records = np.concatenate([records, arrived])
        copies, records = (
            records.compress(records["repeated"] == flag) for flag in (True, False)
        )
        yield _build_span_batch(copies["doc_id"], copies["start"], copies["size"])

    # Equal windows have equal tags, so a few tags at a time can be sorted, within the cache.
    order = np.argsort(records["tag"])
    records = records.take(order)
    groups = arrays.run_offsets(records["tag"])
    weights = arrays.row_sums(records["size"] - length + 1, groups)
    for part in arrays.slices_by_weight(weights, _SUFFIXES_PER_SORT):
        rows = slice(groups[part.start], groups[part.stop])
        yield _sort_and_match(records[rows], contents.take(order[rows]), length)


def _merge_spans(spans: Column) -> Column:
    """Maximal runs of sorted spans, none of which lies inside another."""
    starts = spans["start"]
    ends = spans["end"]
    last = F.size(spans) - 1
    opening = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(spans, i - 1)["end"])
    )
    closing = F.filter(
        ends, lambda end, i: (i == last) | (end < F.get(spans, i + 1)["start"])
    )
    return F.zip_with(
        opening, closing, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )


def _with_repeated_spans(texts: DataFrame, length: int, share_bytes: int) -> DataFrame:
    if length < SYMBOL_BYTES:
        raise ValueError(f"length must be at least {SYMBOL_BYTES}")
    n_shares = estimate_partition_count(texts, share_bytes)
    tags = _shared_tags_per_document(texts, length, n_shares, share_bytes)
    post = partial(_emit_segments, length=length, n_shares=n_shares)
    sent = _map_to_shuffle_blocks(texts.join(tags, "doc_id"), post)
    find = partial(_find_partition_repeats, length=length, lot_bytes=2 * share_bytes)
    found = stream_groups(sent, "share", find, "doc_id long, start int, end int")
    merged = bind(F.sort_array(F.collect_list(F.struct("start", "end"))), _merge_spans)
    # A share holds few rows of any one document, so collecting before the shuffle would only cost.
    spans = found.repartition("doc_id").groupBy("doc_id").agg(merged.alias("spans"))
    return texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, cuts in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        edges = [
            0,
            *(edge for cut in cuts for edge in (cut["start"], cut["end"])),
            len(text),
        ]
        yield [
            text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
        ]


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remaining_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = (
        "".join(gap.decode(errors="ignore") for gap in gaps)
        for gaps in _split_around_spans(texts, spans)
    )
    return pa.array(kept, pa.string())


def find_repeats(
    documents: DataFrame, length: int = 50, share_bytes: int = 16 * MEGABYTE
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes.

    A byte of UTF-8 is repeated if it lies in a string of ``length`` bytes that a document with a
    smaller id also has. Spans are maximal, sorted, and exclude their ``end``. ``share_bytes`` is
    the amount of input that one group of either shuffle answers for; it never changes the result.

    Repeats within one document stay. Null, empty and shorter texts have no spans, and of equal
    texts the one with the smallest id stays whole. Rows without an id are ignored, rows that share
    one count once, other columns are not read, and an empty table gives no rows.
    """
    return _with_repeated_spans(prepare_texts(documents), length, share_bytes).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remaining_bytes, "binary")("text", "spans").alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, length: int = 50, share_bytes: int = 16 * MEGABYTE
) -> DataFrame:
    """The documents with all their columns, and the spans of :func:`find_repeats` cut out.

    A character goes whole if any of its bytes does, so texts stay valid. A document that is cut
    down to nothing is dropped; one that came empty or null stays as it came.
    """
    others = deduplicate_by_key(documents).withColumn("text", F.col("text").isNotNull())
    others = others.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    # Marked like this, the function is not run a second time for the filter on its result.
    remaining = F.arrow_udf(_remaining_text, "string").asNondeterministic()(
        "text", "spans"
    )
    return (
        _with_repeated_spans(prepare_texts(documents), length, share_bytes)
        .join(others, "doc_id")
        .select(
            "row", (F.size("spans") > 0).alias("was_cut"), remaining.alias("remaining")
        )
        .filter("remaining != '' OR NOT was_cut")
        .withColumn("remaining", F.when(F.col("row.text"), F.col("remaining")))
        .select(F.col("row").withField("text", F.col("remaining")).alias("row"))
        .select("row.*")
    )
