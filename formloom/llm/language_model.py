"""Score documents with a recurrent language model trained on the full corpus.

Text is split on whitespace and ASCII-lowercased, with one end token per document. The network has
a symbol for each frequent word. Other words are predicted by suffix bucket, and then within the
bucket by add-one smoothed count, so every word has its own probability.

Training makes one pass over all training documents using iterative parameter mixing (McDonald, Hall
and Mann, 2010): in each round, every task trains from the broadcast weights on its partition of a
corpus split, and the results are averaged by tree aggregation. Word counts stay in a DataFrame.
Only a fixed number of the most frequent are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import flat_bytes, mix64, lengths_to_offsets, row_sums
from formloom.llm.corpus import prepare_texts
from formloom.llm.gru import END, Architecture, Network, Trainer
from formloom.llm.words import TokenizedTexts, split_words
from formloom.llm.workers import (
    MEGABYTE,
    Batches,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from formloom.sources.scratch import scratch_table

SUFFIX_BUCKETS = 128

_FIRST_SUFFIX_SYMBOL = END + 1
_FIRST_WORD_SYMBOL = _FIRST_SUFFIX_SYMBOL + SUFFIX_BUCKETS
_MAX_VOCAB_WORD_LENGTH = 64
_CHUNK_BYTES = 8 * MEGABYTE
_AVERAGING_FAN_IN = 16
_CHUNKS_PER_SCORING_BATCH = 4
_WEIGHTS_SCHEMA = "part long, tokens long, weights binary"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double,"
    " unlisted array<binary>"
)

# Creates a trainer for a task-local copy of the network.
_TrainerFactory = Callable[[Network], Trainer]


def _hash_suffixes(terms: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes, which capture punctuation, inflection and language."""
    data, offsets = flat_bytes(terms)
    last = data[offsets[1:] - 1]
    second_last = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (mix64(second_last.astype(np.uint64) * 256 + last) % SUFFIX_BUCKETS).astype(
        np.int32
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts. The first ``n_words`` have their own symbols."""

    listed: pa.Array
    counts: np.ndarray
    n_words: int
    # Smoothed count per symbol: occurrences, plus one per word it covers and one for unseen words.
    symbol_counts: np.ndarray

    def places(self, terms: pa.Array) -> np.ndarray:
        """Return each term's index in ``listed``, or ``len(listed)`` if it is out of vocabulary."""
        return pc.index_in(terms, self.listed).fill_null(len(self.listed)).to_numpy()

    def symbols(
        self, words: TokenizedTexts, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, appending ``END`` to each, and return the symbols and text offsets."""
        has_symbol = indices < self.n_words
        term_symbols = np.where(
            has_symbol,
            _FIRST_WORD_SYMBOL + indices,
            _FIRST_SUFFIX_SYMBOL + _hash_suffixes(words.terms),
        )
        symbols = np.insert(
            term_symbols.astype(np.int32)[words.codes], words.offsets[1:], END
        )
        return symbols, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` has a count ``n`` per ``word``; totals include ``END``."""

    vocabulary: Vocabulary
    network: Network
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def _count_words(batches: Batches) -> Batches:
    for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        terms, codes, _ = split_words(texts)
        yield pa.record_batch(
            {"word": terms, "ending": _hash_suffixes(terms), "n": np.bincount(codes)}
        )


def _build_vocabulary(
    word_counts: DataFrame,
    suffix_totals: np.ndarray,
    n_documents: int,
    n_words: int,
    n_listed: int,
) -> Vocabulary:
    short_words = word_counts.filter(F.length("word") <= _MAX_VOCAB_WORD_LENGTH)
    top_words = (
        short_words.orderBy(F.desc("n"), "word").limit(max(n_listed, n_words)).toArrow()
    )
    counts = top_words["n"].to_numpy()
    suffixes = top_words["ending"].to_numpy()
    smoothed_counts = counts[:n_words] + 1
    suffix_counts = (
        suffix_totals
        + 1
        - np.bincount(suffixes[:n_words], smoothed_counts, SUFFIX_BUCKETS)
    )
    symbol_counts = np.concatenate([[n_documents + 1], suffix_counts, smoothed_counts])
    return Vocabulary(
        top_words["word"].combine_chunks(), counts, len(smoothed_counts), symbol_counts
    )


def _weights_row(
    partition_id: int, n_tokens: int, weights: np.ndarray
) -> pa.RecordBatch:
    weight_bytes = weights.astype(np.float32).tobytes()
    return pa.record_batch(
        {"part": [partition_id], "tokens": [n_tokens], "weights": [weight_bytes]}
    )


def _train_partition(
    batches: Batches, shared: Broadcast, coach: _TrainerFactory
) -> Batches:
    vocabulary, architecture, weights = shared.value
    trainer = coach(Network(architecture, weights.copy()))
    for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        words = split_words(texts)
        trainer.learn(vocabulary.symbols(words, vocabulary.places(words.terms))[0])
    if trainer.tokens_seen:
        partition_id = TaskContext.get().partitionId()
        yield _weights_row(partition_id, trainer.tokens_seen, trainer.network.weights)


def _average_weights(rows: pa.Table) -> Batches:
    rows = rows.sort_by("part")
    n_tokens = rows["tokens"].to_numpy()
    weights = flat_bytes(rows["weights"])[0].view(np.float32).reshape(len(rows), -1)
    yield _weights_row(
        rows["parent"][0].as_py(), n_tokens.sum(), n_tokens / n_tokens.sum() @ weights
    )


def _train_and_average(
    texts: DataFrame, vocabulary: Vocabulary, network: Network, coach: _TrainerFactory
) -> tuple[Network, float]:
    """Train on each partition of ``texts`` and average the models, weighted by token count.

    Also returns the mean number of tokens per partition.
    """
    sc = texts.sparkSession.sparkContext
    model_broadcast = sc.broadcast((vocabulary, network.architecture, network.weights))
    train_fn = partial(_train_partition, shared=model_broadcast, coach=coach)
    weights_df = map_batches(texts, train_fn, _WEIGHTS_SCHEMA)
    n_models = n_partitions = texts.rdd.getNumPartitions()
    while n_models > 1:
        parent = (
            F.expr(f"part div {_AVERAGING_FAN_IN}")
            if n_models > _AVERAGING_FAN_IN
            else F.lit(0)
        )
        weights_df = map_groups(
            weights_df.withColumn("parent", parent),
            "parent",
            _average_weights,
            _WEIGHTS_SCHEMA,
        )
        n_models = math.ceil(n_models / _AVERAGING_FAN_IN)
    averaged_rows = weights_df.collect()
    model_broadcast.destroy()
    if not averaged_rows:
        return network, 0
    weights = np.frombuffer(averaged_rows[0].weights, np.float32)
    return (
        Network(network.architecture, weights),
        averaged_rows[0].tokens / n_partitions,
    )


def train_language_model(
    documents: DataFrame,
    network_words: int = 8192,
    listed_words: int = 1 << 17,
    embedding_size: int = 16,
    hidden_size: int = 24,
    window: int = 16,
    mixings: int = 4,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Count the words in ``documents`` and train the network on all of their tokens.

    The top ``network_words`` words get their own symbol, and counts for the top ``listed_words``
    are broadcast, at up to 76 bytes each. Backpropagation is truncated to ``window`` tokens. The
    corpus is hashed by id into ``mixings`` splits, each twice as large as the previous one. The
    weights depend on how the input is partitioned; the counts do not.

    A null or empty text is a single end token. Ties in word count are broken by byte order. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input gives a model with an empty vocabulary and a uniform distribution over suffix buckets.
    """
    texts = prepare_texts(documents)
    partial_counts = map_batches(texts, _count_words, "word binary, ending int, n long")
    word_counts = scratch_table(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    token_counts, distinct_counts = np.zeros((2, SUFFIX_BUCKETS), np.int64)
    suffix_stats = word_counts.groupBy("ending").agg(F.sum("n"), F.count("*"))
    for suffix, total, n_words in suffix_stats.collect():
        token_counts[suffix], distinct_counts[suffix] = total, n_words
    n_documents = texts.count()
    vocabulary = _build_vocabulary(
        word_counts,
        token_counts + distinct_counts,
        n_documents,
        network_words,
        listed_words,
    )

    architecture = Architecture.for_counts(
        vocabulary.symbol_counts, embedding_size, hidden_size
    )
    network = Network.untrained(architecture, vocabulary.symbol_counts)
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(2**mixings - 1)) + 1
    tokens_seen = 0.0
    for round_index in range(mixings):
        trainer_factory = partial(
            Trainer, rate=learning_rate, window=window, experience=tokens_seen
        )
        round_texts = texts.filter(F.shiftright(hash_bucket, round_index) == 1)
        network, mean_tokens = _train_and_average(
            round_texts, vocabulary, network, trainer_factory
        )
        tokens_seen += mean_tokens
    n_tokens = int(token_counts.sum()) + n_documents
    n_distinct = int(distinct_counts.sum()) + (n_documents > 0)
    return LanguageModel(vocabulary, network, word_counts, n_tokens, n_distinct)


def _compute_count_scores(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk's partial document scores from in-vocabulary counts, and its symbols."""
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    rare_log_counts = np.where(
        np.arange(len(log_counts)) < vocabulary.n_words, 0, log_counts
    )
    suffix_log_totals = np.log10(vocabulary.symbol_counts)
    end_log_count, suffix_log_totals[END], suffix_log_totals[_FIRST_WORD_SYMBOL:] = (
        suffix_log_totals[END],
        0,
        0,
    )
    for doc_ids, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        words = split_words(texts)
        term_indices = vocabulary.places(words.terms)
        symbols, offsets = vocabulary.symbols(words, term_indices)
        token_indices = term_indices[words.codes]
        is_oov = token_indices == len(vocabulary.listed)
        n_oov = row_sums(is_oov, words.offsets)
        oov_words = words.terms.take(words.codes[is_oov])
        score = row_sums(rare_log_counts[token_indices], words.offsets, np.float64)
        score -= row_sums(suffix_log_totals[symbols], offsets, np.float64)
        partial_scores = pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": words.lengths + 1,
                "n_known": words.lengths - n_oov + (end_log_count > 0),
                "log_counts": row_sums(
                    log_counts[token_indices], words.offsets, np.float64
                )
                + end_log_count,
                "score": score,
                "unlisted": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_oov), oov_words
                ),
            }
        )
        yield partial_scores, symbols


def _score_partition(batches: Batches, shared: Broadcast) -> Batches:
    """Compute all score components except the counts of out-of-vocabulary words.

    The network runs one step per token of the longest document, so several chunks are batched
    together to amortise that cost.
    """
    vocabulary, architecture, weights = shared.value
    network = Network(architecture, weights)
    chunks = _compute_count_scores(batches, vocabulary)
    while chunk_batch := list(islice(chunks, _CHUNKS_PER_SCORING_BATCH)):
        partial_scores, symbols = zip(*chunk_batch, strict=True)
        table = pa.Table.from_batches(partial_scores)
        offsets = lengths_to_offsets(table["n_tokens"].to_numpy())
        log_probs = network.log_likelihoods(
            np.concatenate(symbols), offsets
        ) / math.log(10)
        score_index = table.schema.get_field_index("score")
        yield from table.set_column(
            score_index, "score", pc.add(table["score"], log_probs)
        ).to_batches()


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the full
    text: ``base_score`` uses add-one smoothed unigram frequencies, and ``score`` uses the network,
    whose hidden state is carried across the whole text regardless of its length.

    A null or empty text is scored as a single end token. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    model_state = model.vocabulary, model.network.architecture, model.network.weights
    score_fn = partial(
        _score_partition,
        shared=documents.sparkSession.sparkContext.broadcast(model_state),
    )
    partial_scores = scratch_table(
        map_batches(prepare_texts(documents), score_fn, _PARTIAL_SCORES_SCHEMA)
    )
    oov_scores = (
        partial_scores.select("doc_id", F.explode("unlisted").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_joined"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_joined"),
        )
    )
    log_total = F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
    return partial_scores.join(oov_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_joined")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("log_joined") - log_total).alias(
            "base_score"
        ),
        (F.col("score") + F.zeroifnull("log_joined")).alias("score"),
    )
