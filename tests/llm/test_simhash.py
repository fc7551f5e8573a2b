"""Test SimHash fingerprints, the Gray-order index and grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from formloom.llm import simhash
from formloom.llm.gray_index import GrayIndex, gray_rank
from formloom.llm.simhash import group_near_duplicates
from formloom.sources.tables import local_table
from tests.llm.samples import by_id, make_documents_df, edge_case_rows, prose
from tests.plain.terms import group_by


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(codes, radius):
    return {
        (a, b)
        for a, b in combinations(sorted(codes), 2)
        if (a ^ b).bit_count() <= radius
    }


def clustered_codes(count, bits=64):
    rng = random.Random(count)
    codes = [0, (1 << bits) - 1, rng.getrandbits(bits)]
    while len(codes) < count:
        codes.append(rng.choice(codes) ^ 1 << rng.randrange(bits))
    return list(set(codes[:count]))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("count", [1, 2, 5, 700])
@pytest.mark.parametrize(("radius", "fanout"), [(0, 4), (2, 4), (3, 7)])
def test_index_finds_each_pair_within_hamming_radius_once(count, radius, fanout):
    codes = clustered_codes(count)
    actual = [
        tuple(sorted((codes[a], codes[b])))
        for pairs in GrayIndex(np.array(codes, np.uint64), fanout).close_pairs(radius)
        for a, b in zip(*pairs, strict=True)
    ]
    assert sorted(actual) == sorted(close_pairs(codes, radius))


def test_splits_oversized_groups_without_losing_pairs(spark):
    codes = clustered_codes(400, bits=63)
    df = local_table(spark, [(code,) for code in codes], "fingerprint long")
    groups = group_by(
        simhash._assign_candidate_groups(df, 2, 24).collect(), lambda row: row.group
    )
    members = [[row.fingerprint for row in rows] for rows in groups.values()]
    assert max(map(len, members)) <= 24 and sum(map(len, members)) > 3 * len(codes)
    assert set().union(*(close_pairs(group, 2) for group in members)) == close_pairs(
        codes, 2
    )


@pytest.mark.parametrize("cell_size", [1 << 15, 8])
def test_groups_near_duplicates_transitively(spark, cell_size):
    rows = edge_case_rows()
    words = prose(7, 600).split()
    for step in range(60):
        words[step * 10] = f"edit{step}"
        rows.append((2000 - step, " ".join(words)))
    hashes = {
        doc_id: reference_fingerprint(text) for doc_id, text in by_id(rows).items()
    }
    groups = {doc_id: {doc_id} for doc_id in hashes}
    for a, b in combinations(hashes, 2):
        if (hashes[a] ^ hashes[b]).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    assert any(
        (hashes[key] ^ hashes[min(group)]).bit_count() > 2
        for key, group in groups.items()
    )
    result = group_near_duplicates(
        make_documents_df(spark, rows), cell_size=cell_size
    ).collect()
    assert sorted(
        (doc_id, code % 2**64, label) for doc_id, code, label in result
    ) == [(doc_id, code, min(groups[doc_id])) for doc_id, code in hashes.items()]


def test_empty_input_returns_no_rows(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()
