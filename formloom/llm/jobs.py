"""Jobs that run each operator on a full table, given a Spark session and a data directory.

Results hold digests instead of texts and token ids, so they are small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.corpus import assign_fold
from formloom.llm.decontamination import find_contamination
from formloom.llm.language_model import score_documents, train_language_model
from formloom.llm.main_text import extract_main_text
from formloom.llm.packing import pack_documents
from formloom.llm.quality_classifier import score_quality
from formloom.llm.quality_rules import apply_quality_rules
from formloom.llm.simhash import group_near_duplicates
from formloom.llm.suffix_dedup import find_repeats
from formloom.llm.token_store import read_token_store, write_token_store
from formloom.llm.warc import read_warc, resolve_revisits, write_warc
from formloom.sources.scratch import new_scratch_folder

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

# DuckDB reference query for benchmark_contamination that needs no index. Used in tests.
CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, NULL AS item_id, text FROM documents
              UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)),
    windows AS (
        SELECT item_id, words[start:start + 12] AS phrase
        FROM texts, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts(start)
        WHERE doc_id IS NULL AND len(words) > 0),
    places AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts WHERE doc_id IS NOT NULL)),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM (SELECT doc_id, place, ahead[1:size] AS phrase
              FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows))
        JOIN windows USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
    LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of positively labelled documents, excluding the 20% held out for testing."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & (assign_fold("doc_id", 5) != 0)
    ).select("doc_id")


def classify_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Score and classify ``documents`` by quality, training on the labels in ``data_dir``."""
    scores = score_quality(
        documents, _read_trusted_documents(documents.sparkSession, data_dir)
    )
    return scores.select(
        "doc_id",
        (assign_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "prior",
    )


def positive_unlabelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using only positive labels."""
    return classify_quality(read_table(spark, data_dir, "documents"), data_dir)


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read them back and checksum the token ids."""
    store_dir = store or new_scratch_folder(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), store_dir)
    tokens = read_token_store(spark, store_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, and return the verified records."""
    files = write_warc(
        read_table(spark, data_dir, "pages"), store or new_scratch_folder(spark, "warc")
    )
    return resolve_revisits(read_warc(files, payloads=False)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def online_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each segment."""
    segments = pack_documents(read_table(spark, data_dir, "documents"))
    digest = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def consensus_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing spans of 50+ bytes found in an earlier document."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def likelihood_ratio_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it is close enough to the trusted set."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, _read_trusted_documents(spark, data_dir))


def recurrent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, and which items match."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = (
    warc_round_trip,
    consensus_main_text,
    likelihood_ratio_rules,
    positive_unlabelled_quality,
    recurrent_lm_scores,
    simhash_groups,
    suffix_array_dedup,
    benchmark_contamination,
    bit_packed_tokens,
    online_packing,
)
