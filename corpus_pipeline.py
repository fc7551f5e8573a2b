"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns, including any
extra ones. Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id`` by keeping the
row with the maximum text, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.corpus import exclude_documents
from formloom.llm.decontamination import find_contamination
from formloom.llm.jobs import classify_quality, read_table
from formloom.llm.packing import pack_documents
from formloom.llm.simhash import group_near_duplicates
from formloom.llm.suffix_dedup import remove_repeats
from formloom.session import get_session
from formloom.sources.scratch import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all if there are no positive labels."""
    return exclude_documents(
        docs, classify_quality(docs, sf_dir).filter("predicted = 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Empty texts form one group."""
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty.

    ``n_chars`` is recomputed if the column exists.
    """
    deduplicated_df = remove_repeats(docs, length=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return segments with token ids and their CRC32."""
    return pack_documents(docs, sequence_length=1024).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(get_session(), options.data).write.parquet(options.output)
