"""Version history per document id, for jobs that compare consecutive versions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.values import is_number
from formloom.operators.documents import latest_per_group
from formloom.operators.sequences import BlockedWindow, numeric_block, range_block

# Range bounds are sampled from 1 in _SAMPLE_ONE_IN deliveries, up to _MAX_BOUNDS bounds.
_SAMPLE_ONE_IN = 256
_MAX_BOUNDS = 4095
_BOUND_LENGTH = 256


def _key_range(documents: DataFrame) -> Column:
    """Return the index of the range that contains a non-numeric version's key.

    As in range partitioning, the bounds are randomly sampled keys, so they follow the key
    distribution regardless of key format. They affect only block sizes, never results.
    """
    sample_hash = F.xxhash64("load_id")
    sampled = documents.filter(sample_hash % _SAMPLE_ONE_IN == 0).filter(
        ~is_number(F.col("version"))
    )
    keys = sampled.select(
        sample_hash.alias("lot"), F.left("version_key", F.lit(_BOUND_LENGTH))
    )
    bounds = sorted({key for _, key in keys.orderBy("lot").take(_MAX_BOUNDS)})
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    return range_block(F.col("version_key"), bounds_array, len(bounds))


def versions(
    documents: DataFrame, product: Product = AWARD, **columns: Column
) -> DataFrame:
    """Return the highest-ranked document for each id and version, with any extra ``columns``.

    ``version_block`` splits long histories into blocks for :func:`version_window`. Non-numeric
    versions are assigned to blocks by type and key range.
    """
    number_block = F.when(
        is_number(F.col("version")), numeric_block(F.col("version")).cast("string")
    )
    fallback_block = F.concat_ws(
        "~", F.left("version_key", F.lit(1)), _key_range(documents)
    )
    latest = latest_per_group(
        documents.withColumns(columns), [*product.identity, "version_key"]
    )
    return latest.withColumn("version_block", F.coalesce(number_block, fallback_block))


def version_window(product: Product = AWARD) -> BlockedWindow:
    """Return an ascending window over each id's :func:`versions`; long histories span tasks."""
    return BlockedWindow(product.identity, "version_key", "version_block")
