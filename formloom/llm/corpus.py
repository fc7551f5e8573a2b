"""Input normalisation for documents. Every operator reads its input through this module.

- Rows with a null id are dropped, because results could not reference them.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are never read, so their names cannot collide with an operator's own.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.sources.scratch import as_lookup

# A sequence of characters delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each non-null ``key``.

    Ids are unique in most tables, so checking the key column first avoids shuffling the content.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    window = Window.partitionBy(f"row.{key}").orderBy(
        F.desc(f"row.{order_by}"), F.to_json("row")
    )
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``."""
    deduped_df = deduplicate_by_key(documents.select("doc_id", "text"))
    return deduped_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def prepare_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and ``html``. Only ``url`` is nullable."""
    deduped_df = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    return deduped_df.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )


def exclude_documents(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids_df``, preserving all columns."""
    df = deduplicate_by_key(documents).join(
        as_lookup(ids_df.select("doc_id")), "doc_id", "anti"
    )
    return df.select(*(f"`{name.replace('`', '``')}`" for name in documents.columns))


def flag_documents(df: DataFrame, ids_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's ``doc_id`` is in ``ids_df``."""
    flags = (
        ids_df.selectExpr("bigint(doc_id) AS doc_id")
        .distinct()
        .withColumn(name, F.lit(True))
    )
    return df.join(as_lookup(flags), "doc_id", "left").fillna({name: False})


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign each document a holdout fold, deterministically across runs and engines."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds


def estimate_partition_count(texts: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count needed for about ``bytes_per_partition`` of ``text`` each."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total_bytes / bytes_per_partition))
