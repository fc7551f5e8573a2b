"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search. Two fingerprints within ``d`` bits match on at
least one of any ``d + 1`` disjoint bit masks, so partitioning by each mask puts every close pair in
a common cell. Each cell is searched with a Gray-order index and emits a spanning forest of its
matches rather than all pairs. The forests are then merged into connected components.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formloom.llm.corpus import prepare_texts
from formloom.llm.gray_index import GrayIndex
from formloom.llm.workers import (
    MEGABYTE,
    Batches,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from formloom.operators.graphs import connected_components
from formloom.sources.scratch import SizedDataFrame, as_lookup, scratch_table

_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(seed)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _fingerprint_partition(batches: Batches, shingle_words: int, seed: int) -> Batches:
    for doc_ids, texts in iter_text_chunks(batches, 4 * MEGABYTE):
        contents = texts.cast(pa.binary()).to_pylist()
        fingerprints = [
            fingerprint(content, shingle_words, seed) for content in contents
        ]
        yield pa.record_batch(
            {"doc_id": doc_ids, "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _refine_mask(mask: Column, n_bands: int) -> Column:
    """Return ``n_bands`` masks, each extending ``mask`` with a disjoint band of its unset bits."""
    bits = F.expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(unset_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), extend_mask)


def _assign_candidate_groups(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Bucket distinct fingerprints so each close pair shares a ``group`` of at most ``limit`` rows.

    A group holds the fingerprints that match on the bits of a mask. Oversized groups are split
    again on the remaining unmasked bits, which also preserves every close pair.
    """
    n_bands = max_distance + 1
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = F.lit(np.array(initial_masks, np.uint64).view(np.int64))
    group_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    assigned = []
    pending = fingerprints.withColumn("mask", F.explode(masks))
    while True:
        pending = pending.withColumn("group", group_key)
        oversized = SizedDataFrame(
            pending.groupBy("group").count().filter(F.col("count") > limit), ["group"]
        )
        if oversized.size == 0:
            return reduce(DataFrame.unionByName, assigned, pending)
        assigned.append(pending.join(oversized.side(), "group", "anti"))
        pending = pending.join(oversized.side(), "group", "semi")
        pending = scratch_table(
            pending.withColumn("mask", F.explode(_refine_mask(F.col("mask"), n_bands)))
        )


def _find_cell_edges(rows: pa.Table, max_distance: int) -> Batches:
    codes, first_indices = np.unique(
        rows["fingerprint"].to_numpy().view(np.uint64), return_index=True
    )
    doc_ids = rows["first_doc"].to_numpy()[first_indices]
    roots = np.arange(len(codes))
    for left, right in GrayIndex(codes).close_pairs(max_distance):
        while (roots[left] != roots[right]).any():
            edge_roots = np.stack([roots[left], roots[right]])
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    yield pa.record_batch({"a": doc_ids[non_roots], "b": doc_ids[roots[non_roots]]})


def _find_component_ids(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Map each matched fingerprint's ``first_doc`` to its component's minimum id (``least``)."""
    n_cells = max(1, math.ceil(fingerprints.count() * (max_distance + 1) / cell_size))
    candidates = _assign_candidate_groups(
        fingerprints.select("fingerprint", "first_doc"), max_distance, cell_size
    )
    cells = candidates.select(
        "fingerprint", "first_doc", F.pmod("group", F.lit(n_cells)).alias("cell")
    )
    find_edges = partial(_find_cell_edges, max_distance=max_distance)
    edges = map_groups(cells, "cell", find_edges, "a long, b long")
    components = scratch_table(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return components.join(as_lookup(min_ids), "component").selectExpr(
        "node AS first_doc", "least"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    cell_size: int = 1 << 15,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Fingerprints match if they differ in at most ``max_distance`` bits, and clusters are the
    transitive closure of these matches. Text is split on whitespace and ASCII-lowercased; a text
    with fewer than ``shingle_words`` words is a single shingle. ``cell_size`` is the target number
    of fingerprints per index and does not affect the result.

    Null and empty texts have fingerprint zero and are clustered like any other. A bit set in
    exactly half of the hashes is 0. Rows with a null id are dropped, duplicate ids count once,
    other columns are not read, and empty input returns no rows.
    """
    if not 0 <= max_distance < math.log2(cell_size):
        raise ValueError(
            "max_distance must not be negative, and cell_size above 2 ** max_distance"
        )
    compute_fingerprints = partial(
        _fingerprint_partition, shingle_words=shingle_words, seed=seed
    )
    schema = "doc_id long, fingerprint long"
    fingerprints = scratch_table(
        map_batches(prepare_texts(documents), compute_fingerprints, schema)
    )
    distinct = scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")
        )
    )
    labels = (
        distinct.join(
            _find_component_ids(distinct, max_distance, cell_size), "first_doc", "left"
        )
        .filter("copies > 1 OR least IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(least, first_doc) AS label")
    )
    return fingerprints.join(as_lookup(labels), "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(label, doc_id) AS component_id"
    )
