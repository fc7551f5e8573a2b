"""Quality rules in pure Spark SQL: per-document counts and a hashed n-gram likelihood ratio.

Words are never shuffled. N-grams are aggregated map-side, first by bucket and later by document,
and repetition counts are computed within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.values import bind
from formloom.llm.corpus import WORD_PATTERN, flag_documents, prepare_texts
from formloom.sources.scratch import scratch_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
MAX_BUCKETS = 1 << 20

# Fixed-point units per nat. Weights are summed as integers so results do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_PSEUDO_COUNT = 20


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _count_duplicate_lines() -> Column:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that repeat in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        span_lengths = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.get(repeat_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    # Most texts have no repeated n-gram. A cheap hash check lets them skip the sort.
    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    )
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, to_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(distinct_hashes) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(exact_count)
    )


def _apply_base_rules(texts: DataFrame) -> DataFrame:
    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    counts = texts.select(
        "doc_id",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        _count_duplicate_lines().alias("n_dup_lines"),
        F.inline(F.transform(F.array(_words()), compute_word_stats)),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts.select(
        "doc_id", *(F.col(name).cast("long") for name in count_columns)
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)


def _ngram_buckets(texts: DataFrame, key_column: str, buckets: int) -> DataFrame:
    """Return ``key_column`` and the hash ``bucket`` for each unigram and bigram."""
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    bigrams = texts.select(key_column, _words().alias("word")).select(
        key_column, F.inline(F.arrays_zip("word", next_words))
    )
    hashes = F.xxhash64("word"), F.xxhash64("word", F.coalesce("following", F.lit("")))
    bucket_ids = F.array(*(F.pmod(value, F.lit(buckets)) for value in hashes))
    return bigrams.select(key_column, F.explode(bucket_ids).alias("bucket"))


def _bucket_weights(texts: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """Compute log(target probability / raw probability) for each bucket seen in the corpus.

    Both multinomials are smoothed with the uniform distribution, weighted to add ``_PSEUDO_COUNT``
    target n-grams per bucket. Buckets with too few observations therefore get a weight near zero.
    """
    ngrams = _ngram_buckets(
        flag_documents(texts, trusted, "trusted"), "trusted", buckets
    )
    aggregations = F.count("*").alias("raw"), F.count_if("trusted").alias("target")
    counts = scratch_table(ngrams.groupBy("bucket").agg(*aggregations))
    n_raw, n_target = counts.agg(F.sum("raw"), F.sum("target")).first()
    expected = F.col("raw") * (n_target / n_raw if n_raw else 0.0)
    ratio = (F.col("target") + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)
    weight = F.round(F.log(ratio) * _FIXED_POINT_SCALE).cast("long")
    return counts.select("bucket", weight.alias("weight"))


def apply_quality_rules(
    documents: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.1,
    buckets: int = 1 << 16,
) -> DataFrame:
    """Return the counts, ``base_failed``, ``log_ratio`` and ``kept`` flag for each document.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of them are in
    repeated 5-grams. ``log_ratio`` is the mean, over its hashed unigrams and bigrams, of the
    natural log ratio of their probability in documents whose ``doc_id`` is in ``trusted`` to that
    in the whole corpus (as in Xie et al., "Data selection via importance resampling", 2023). A text
    is kept if it passes the base rules and its log ratio is at least ``threshold``; there is no
    sampling. The default is slightly below zero, since good texts score near zero in a mostly good
    corpus. The weights table is broadcast and has at most ``buckets`` rows.

    A null or empty text has no words and a log ratio of 0, and fails. If no document is trusted,
    every log ratio is 0. Null, duplicate and unknown trusted ids have no effect. Rows with a null
    id are dropped, rows are deduplicated by id, other columns are not read, and empty input returns
    no rows.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}")
    texts = prepare_texts(documents)
    log_ratios = (
        _ngram_buckets(texts, "doc_id", buckets)
        .join(F.broadcast(_bucket_weights(texts, trusted, buckets)), "bucket")
        .groupBy("doc_id")
        .agg((F.sum("weight") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio"))
    )
    base_results = _apply_base_rules(texts)
    log_ratio = F.coalesce("log_ratio", F.lit(0.0))
    passes_rules = ~F.col("base_failed") & (log_ratio >= threshold)
    return base_results.join(log_ratios, "doc_id", "left").select(
        *base_results.columns, passes_rules.alias("kept"), log_ratio.alias("log_ratio")
    )
