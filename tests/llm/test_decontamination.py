"""Test phrase search and contamination checks against brute force, using synthetic benchmarks."""

import random
import re

import duckdb
import pytest

from formloom.llm.decontamination import find_contamination
from formloom.llm.jobs import CONTAMINATION_SQL, benchmark_contamination
from formloom.llm.phrase_index import PhraseIndex
from formloom.sources.tables import local_table
from tests.llm.samples import make_documents_df, prose
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string, words string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def shortest_spans(words, phrase, slop):
    def has_phrase(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    for start in range(len(words)):
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1):
            if (
                has_phrase(start, end)
                and not has_phrase(start + 1, end)
                and not has_phrase(start, end - 1)
            ):
                yield start, end


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_finds_phrases_in_all_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randrange(25)) for _ in range(40)]
    phrases = [(str(n), rng.choices("aabbccde", k=n % 6)) for n in range(40)]
    documents = make_documents_df(spark, enumerate(map(", ".join, texts)))
    index = PhraseIndex.build(documents, str(tmp_path / "index"), segment_bytes=200)
    phrases_df = local_table(
        spark, phrases + phrases[:9], "phrase_id string, words array<string>"
    )
    assert_same_rows(
        index.search(phrases_df, slop, block_bytes=700),
        [
            (doc_id, phrase_id, *span)
            for doc_id, words in enumerate(texts)
            for phrase_id, phrase in phrases
            for span in shortest_spans(words, phrase, slop)
        ],
    )


def test_contamination_matches_brute_force_on_edge_cases(
    spark, odd_documents, odd_texts
):
    long_doc_words = prose(99, 12_000).split()
    items = [
        (1, "-".join(long_doc_words[100:140])),
        (10, " ".join(long_doc_words[120:170]) + " and then something else"),
        (2, " ".join(long_doc_words[500:512]) + " thirteenth"),
        (3, prose(3, 81)),
        (3, "two, words!"),
        (4, "LA " * 20),
        (5, "ÉCOLE"),
        (6, "école"),
        (7, "?!"),
        (8, None),
        (9, long_doc_words[0]),
        (None, "same line"),
    ]
    benchmark = local_table(
        spark, [(*item, "x") for item in items + items[:2]], BENCHMARK_SCHEMA
    )
    ngrams = [
        (item_id, tuple(words[start : start + 13]))
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 12, 1))
    ]
    rows = sorted(find_contamination(odd_documents, benchmark).collect())
    for row, (doc_id, text) in zip(rows, odd_texts.items(), strict=True):
        words, hit_positions, matched_ids = tuple(tokenize(text)), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = 0 < len(words) <= 20 * len(hit_positions)
        assert tuple(row) == (
            doc_id,
            len(words),
            len(hit_positions),
            item_ids,
            is_contaminated,
        )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    documents = make_documents_df(spark, [(n, "needle" + " hay" * n) for n in (19, 20)])
    result = find_contamination(
        documents, local_table(spark, [(1, "Needle", "x")], BENCHMARK_SCHEMA)
    )
    assert_same_rows(result.select("doc_id", "contaminated"), [(19, True), (20, False)])


def test_job_matches_reference_sql(spark, data_root):
    folder = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.execute(CONTAMINATION_SQL).fetchall()
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(benchmark_contamination(spark, str(folder)), expected)


def test_handles_empty_tables(spark, odd_documents, odd_texts, no_documents):
    result = find_contamination(odd_documents, local_table(spark, [], BENCHMARK_SCHEMA))
    assert result.filter("n_hit = 0 AND NOT contaminated").count() == len(odd_texts)
    benchmark = local_table(spark, [(1, "a", "x")], BENCHMARK_SCHEMA)
    assert find_contamination(no_documents, benchmark).isEmpty()
