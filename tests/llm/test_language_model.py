"""Test the language model against a reference GRU, numerical gradients and direct token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from formloom.llm import gru
from formloom.llm.gru import END, Architecture, Layers, Network
from formloom.llm.language_model import score_documents, train_language_model
from tests.llm.samples import make_documents_df

ARCHITECTURE = Architecture(class_bounds=(0, 1, 3, 7), embedding_size=3, hidden_size=4)


@pytest.fixture
def network():
    n_weights = sum(math.prod(shape) for shape in ARCHITECTURE.shapes())
    return Network(ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, n_weights))


def reference_log_likelihood(network, symbols):
    layers = Layers.of(network.weights, ARCHITECTURE)
    bounds = ARCHITECTURE.class_bounds
    state, total = np.zeros(4), 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = np.split(
            layers.from_input @ layers.embedding[prev_symbol] + layers.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(layers.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        k = max(k for k, bound in enumerate(bounds) if bound <= symbol)
        class_scores = np.exp(layers.to_class @ [*state, 1])
        symbol_scores = np.exp(layers.to_symbol @ [*state, 1])
        prob_in_class = (
            symbol_scores[symbol] / symbol_scores[bounds[k] : bounds[k + 1]].sum()
        )
        total += math.log(class_scores[k] / class_scores.sum() * prob_in_class)
    return total


@pytest.mark.parametrize("window_tokens", [1, 7, 10_000])
def test_hidden_state_persists_across_scoring_windows(
    network, monkeypatch, window_tokens
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", window_tokens)
    rng = random.Random(0)
    texts = [[*rng.choices(range(1, 7), k=length), END] for length in (5, 0, 60, 5, 1)]
    scores = network.log_likelihoods(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_large_weights_do_not_overflow(network):
    scaled_network = Network(ARCHITECTURE, 500 * network.weights.astype(np.float32))
    assert np.isfinite(
        scaled_network.log_likelihoods(np.array([3, 1, 6, END]), np.array([0, 4]))
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 7, (7, 3))
    window = symbols[:-1], symbols[1:], rng.normal(0, 0.5, (4, 3))

    def compute_loss(weights):
        return Network(ARCHITECTURE, weights).backpropagate(*window)[0]

    steps = 1e-5 * np.eye(len(network.weights))
    numerical_gradients = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-5
        for step in steps
    ]
    assert END in symbols[1:-1]
    assert network.backpropagate(*window)[1] == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def tokenize(text):
    return [*text.encode().lower().split(), None]


def test_base_scores_include_out_of_vocabulary_counts(odd_documents, odd_texts):
    train_df = odd_documents.filter("doc_id % 4 != 0")
    model = train_language_model(train_df, network_words=20, listed_words=60, mixings=2)
    counts = Counter(
        t for doc_id, text in odd_texts.items() if doc_id % 4 for t in tokenize(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    rows = sorted(score_documents(odd_documents, model).collect())
    for row, (doc_id, text) in zip(rows, odd_texts.items(), strict=True):
        token_counts = np.array([counts[token] for token in tokenize(text)])
        assert row[:3] == (doc_id, len(token_counts), np.count_nonzero(token_counts))
        smoothed_probs = (token_counts + 1) / (counts.total() + len(counts) + 1)
        assert row.base_score == pytest.approx(
            np.log10(smoothed_probs).sum(), rel=1e-10
        )
        assert -math.inf < row.score < 0


def test_untrained_model_matches_unigram_distribution(odd_documents):
    settings = {"network_words": 20, "listed_words": 60, "mixings": 0}
    model = train_language_model(odd_documents.filter("doc_id > 40"), **settings)
    # The baseline reserves probability mass for one unseen word; the network for one per suffix.
    total_count = model.vocabulary.symbol_counts.sum()
    log_correction = math.log10(total_count / (model.n_tokens + model.n_distinct + 1))
    for row in score_documents(odd_documents, model).collect():
        assert row.score == pytest.approx(
            row.base_score - row.n_tokens * log_correction, rel=1e-5
        )


def test_learns_word_order_across_partitions(spark):
    def make_cyclic_sequence(start):
        return [f"w{(start + step) % 23}" for step in range(60)]

    train_df = make_documents_df(
        spark, [(n, " ".join(make_cyclic_sequence(n))) for n in range(1500)]
    )
    model = train_language_model(train_df.repartition(18))
    sequences = [
        make_cyclic_sequence(5)[:40],
        random.Random(0).sample(make_cyclic_sequence(5)[:40], 40),
    ]
    held_out_df = make_documents_df(spark, enumerate(map(" ".join, sequences)))
    ordered, shuffled = sorted(score_documents(held_out_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score


def test_handles_empty_training_and_scoring_input(spark, no_documents):
    model = train_language_model(no_documents, mixings=1)
    assert score_documents(no_documents, model).isEmpty()
    row = score_documents(make_documents_df(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0
