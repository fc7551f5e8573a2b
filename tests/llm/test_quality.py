"""Test quality classifier accuracy and compare the quality rules with a brute-force reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from formloom.llm.jobs import positive_unlabelled_quality, read_table
from formloom.llm.pu_learning import estimate_prior, fit_non_negative
from formloom.llm.quality_classifier import score_quality
from formloom.llm.quality_rules import apply_quality_rules
from tests.llm.samples import (
    by_id,
    make_documents_df,
    make_ids_df,
    junk,
    edge_case_rows,
    prose,
)

GOOD = range(700)
BAD = range(700, 1000)
TRUSTED = range(0, 700, 3)


@pytest.fixture(scope="module")
def mixed(spark):
    texts = [(prose if n in GOOD else junk)(n, 40 + n % 90) for n in range(1000)]
    return make_documents_df(spark, enumerate(texts))


@pytest.mark.parametrize("prior", [0.2, 0.8])
def test_learns_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(np.where(is_positive, 1.5, -1.5)[:, None], 1, (4000, 2))
    model = fit_non_negative(rng.normal(1.5, 1, (1000, 2)), unlabelled, prior, 1e-4)
    assert ((unlabelled @ model[:-1] + model[-1] > 0) == is_positive).mean() > 0.96


def test_estimates_prior_from_bins_without_negatives():
    positive = np.array([500, 400, 100, 0])
    unlabelled = np.array([3000, 2400, 1600, 3000])
    assert estimate_prior(positive, unlabelled) == pytest.approx(0.6)


def test_classifies_unlabelled_documents_with_limited_sample_size(spark, mixed):
    rows = score_quality(mixed, make_ids_df(spark, TRUSTED), sample_size=600).collect()
    correct = [
        (r.score >= 0.3) == (r.doc_id in GOOD) for r in rows if r.doc_id not in TRUSTED
    ]
    assert len(rows) == 1000 and np.mean(correct) > 0.97
    assert rows[0].prior == pytest.approx(0.7, abs=0.05)


def test_held_out_accuracy_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = positive_unlabelled_quality(spark, data_dir).where("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    acceptance_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1


@pytest.mark.parametrize("trusted", [[], [23], [23, 23, 26, 29, 50, None, 12345]])
def test_scores_all_edge_case_documents(spark, odd_documents, odd_texts, trusted):
    rows = sorted(score_quality(odd_documents, make_ids_df(spark, trusted)).collect())
    assert [row.doc_id for row in rows] == list(odd_texts)
    assert all(0 <= row.score <= 1 if trusted else row.score == 0.5 for row in rows)
    assert len({(odd_texts[row.doc_id], row.score) for row in rows}) == len(
        set(odd_texts.values())
    )


def reference_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    symbols, duplicates = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 5 * repeated > len(words)
    return len(words), sum(map(len, words)), symbols, duplicates, repeated, failed


def reference_buckets(text, num_buckets):
    words = text.encode().split()
    for word, next_word in zip(words, [*words[1:], b""], strict=False):
        word_hash = xxh64_intdigest(word, 42)
        yield from (
            word_hash % num_buckets,
            xxh64_intdigest(next_word, word_hash) % num_buckets,
        )


def test_rules_and_log_ratios_match_reference(spark):
    rng, rows = random.Random(2), edge_case_rows()
    rows += [(500 + n, " ".join(rng.choices("a#", k=n))) for n in range(30)]
    texts = by_id(rows)
    trusted = [23, 26, 83, 83, None]
    result = apply_quality_rules(
        make_documents_df(spark, rows), make_ids_df(spark, trusted), -0.01, 256
    )
    buckets = {
        doc_id: list(reference_buckets(text, 256)) for doc_id, text in texts.items()
    }
    raw, target = (
        Counter(b for key in keys for b in buckets[key])
        for keys in (texts, {23, 26, 83})
    )
    scale = target.total() / raw.total()
    for row, doc_id in zip(sorted(result.collect()), texts, strict=True):
        assert row[:7] == (doc_id, *reference_counts(texts[doc_id]))
        weights = [
            math.log((target[b] + 20) / (raw[b] * scale + 20)) for b in buckets[doc_id]
        ]
        assert row.log_ratio == pytest.approx(np.mean(weights or 0), abs=1e-6)
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.01)


def test_rules_keep_prose_and_drop_junk_without_python_udfs(spark, mixed, capsys):
    result = apply_quality_rules(mixed, make_ids_df(spark, TRUSTED), threshold=0.0)
    kept = {row.doc_id for row in result.where("kept").collect()}
    assert len(kept & set(GOOD)) > 0.98 * len(GOOD) and len(
        kept & set(BAD)
    ) < 0.02 * len(BAD)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_only_base_rules_apply_without_trusted_documents(spark, odd_documents):
    rows = apply_quality_rules(odd_documents, make_ids_df(spark, [])).collect()
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)


@pytest.mark.parametrize("operator", [score_quality, apply_quality_rules])
def test_empty_input_returns_no_rows(spark, no_documents, operator):
    assert operator(no_documents, make_ids_df(spark, [1])).isEmpty()
