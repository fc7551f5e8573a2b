"""Detect benchmark contamination in training documents by phrase search on an inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.values import bind
from formloom.llm.phrase_index import PhraseIndex, index_words
from formloom.sources.scratch import scratch_table, staging_folder


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's ``window``-word n-grams as phrases. A shorter item yields one phrase."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))
        return F.transform(
            starts, lambda i: F.array(*(F.get(words, i + k) for k in range(window)))
        )

    phrases = F.explode(bind(index_words(F.col("text")), build_ngrams))
    return benchmark.select(F.col("item_id").alias("phrase_id"), phrases.alias("words"))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial_value = F.expr("named_struct('total', 0L, 'reach', 0L)")
    return F.aggregate(F.sort_array(spans), initial_value, merge_span)["total"]


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per indexed document.

    ``benchmark`` has ``item_id`` and ``text``. A word is a hit if it falls within a match of any
    :func:`benchmark_windows` phrase. A document is contaminated if the fraction of hit words is at
    least ``1 / threshold_denominator``. A document with no words is never contaminated.

    An item with no words matches nothing. Rows sharing an ``item_id`` are treated as one item with
    all their n-grams. An item with a null id counts towards ``n_hit`` but is omitted from
    ``item_ids``. If the benchmark is empty, no document is contaminated.
    """
    matches_df = index.search(benchmark_windows(benchmark, window), merge=True)
    hits_df = matches_df.groupBy("doc_id").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        index.documents()
        .join(hits_df, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (threshold_denominator * n_hit >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Run :func:`measure_contamination` against a temporary index of the documents.

    Null or empty text has no words. Rows with a null id are dropped, duplicate ids count once,
    other columns are not read, and empty input produces no rows.
    """
    with staging_folder(documents.sparkSession) as index_dir:
        index = PhraseIndex.build(documents, index_dir)
        return scratch_table(
            measure_contamination(index, benchmark, window, threshold_denominator)
        )
