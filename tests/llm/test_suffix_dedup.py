"""Test suffix sorting and substring deduplication against brute-force references."""

import random
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import suffix_dedup
from formloom.llm.stretches import TextSegments
from formloom.llm.suffix_dedup import remove_repeats, find_repeats
from formloom.llm.suffix_sort import rank_suffixes
from tests.llm.samples import by_id, make_documents_df, prose


def reference_duplicate_spans(texts, length):
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", mask)
        ], deduplicated


def collect_spans(df):
    return sorted(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in df.collect()
    )


@pytest.mark.parametrize("depth", [8, 13, 50])
@pytest.mark.parametrize(
    ("shallow_depth", "trie_size"), [(16, 32), (8, 3), (0, 10_000), (99, 0)]
)
def test_suffix_ranks_match_naive_sort(depth, shallow_depth, trie_size):
    rng = random.Random(depth)
    parts = [b"\0" * 30, b"ab" * 20, b"\xff", rng.randbytes(45), rng.randbytes(9), b"a"]
    text = b"".join(rng.choices(parts, k=60))
    prefixes = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    sorted_prefixes = sorted(prefixes)
    starts = np.arange(len(prefixes))
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), starts, depth, shallow_depth, trie_size
    )
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("share_bytes", [1 << 24, 2000])
def test_edge_case_documents_match_reference(odd_documents, odd_texts, share_bytes):
    assert collect_spans(find_repeats(odd_documents, 50, share_bytes)) == list(
        reference_duplicate_spans(odd_texts, 50)
    )


@pytest.mark.parametrize("length", [8, 21, 50])
def test_highly_repetitive_documents_match_reference(spark, length):
    rng = random.Random(length)
    parts = ["é" * 13, "a" * 70, prose(1, 6), prose(2, 4), *"xyz😀"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(12)))) for n in range(150)]
    rng.shuffle(rows)
    result = find_repeats(make_documents_df(spark, rows), length, share_bytes=3000)
    assert collect_spans(result) == list(reference_duplicate_spans(by_id(rows), length))


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        text[:100],
        text[100:],
        text[70:130],
        text[:49],
        text[:50],
        text[:50] + text[100:150],
    ]
    result = collect_spans(
        find_repeats(make_documents_df(spark, enumerate(texts), partitions=1))
    )
    assert [spans for _, _, spans, _ in result] == [
        [],
        [],
        [],
        [],
        [(0, 50)],
        [(0, 100)],
    ]


def test_hot_phrase_in_varied_contexts_does_not_skew_partitions():
    def max_partition_fraction(hot_tags):
        columns = {
            "doc_id": doc_ids,
            "text": texts,
            "tags": [[tag]] * 900,
            "hot_tags": hot_tags,
        }
        batches = suffix_dedup._emit_segments([pa.record_batch(columns)], 50, 30)
        sizes = np.bincount(np.concatenate([batch.shares for batch in batches]))
        return max(sizes) / sum(sizes)

    noise = [random.Random(n).randbytes(20).hex() for n in range(900)]
    doc_ids = np.arange(900)
    texts = pa.array([n + prose(0, 20)[:40] + n for n in noise])
    tags, counts = np.unique(
        TextSegments.of(doc_ids, texts, 50).records["tag"], return_counts=True
    )
    tag = int(tags[counts.argmax()])
    assert max_partition_fraction([[tag + 1]] * 900) > 0.9
    assert max_partition_fraction([[tag]] * 900) < 0.06


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = "".join(random.Random(0).choices("abcdefgh", k=60))
    rows = [
        (1, f"ä{shared}é"),
        (2, f"<Ĥ{shared}è>"),
        (3, shared),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text", "spans").collect())
    ) == [(*row, "spans") for row in (rows[0], (2, "<>"), (4, None), (5, ""))]


def test_empty_input_returns_no_rows(no_documents):
    assert find_repeats(no_documents).isEmpty()


def test_drops_document_when_only_partial_character_remains(spark):
    # The two accented letters have the same leading byte in UTF-8.
    shared = " ".join(f"word{number}" for number in range(20))
    rows = [
        (1, f"{shared}é"),
        (2, f"{shared}è"),
        (3, f"{shared}è{shared}"),
        (4, ""),
        (5, None),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        rows[0],
        (4, ""),
        (5, None),
    ]
