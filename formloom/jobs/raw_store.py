"""Jobs that validate, route, merge and compact the raw documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.config import AWARD, PROPOSAL, Product
from formloom.functions.awards import amount
from formloom.functions.keys import surrogate_key
from formloom.jobs.inputs import LAST_RUN, deliveries, open_warehouse
from formloom.operators.documents import parse_documents
from formloom.plans.incremental import CURRENT_DOCUMENTS, merge_current
from formloom.plans.parallel import run_in_parallel
from formloom.plans.provisioning import route_documents
from formloom.plans.quarantine import validate_deliveries
from formloom.plans.retention import (
    closed_tenants,
    compact_history,
    offboard_tenants,
    store_documents,
)
from formloom.sources.across import union_all
from formloom.sources.tables import loaded_between, read_table


def validate_documents(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Return a validation result per delivery and quarantine those that cannot be modelled."""
    quarantine = open_warehouse(spark, store).namespace("QUARANTINE")
    return validate_deliveries(deliveries(spark, data_dir), quarantine, strict=strict)


def tenant_routing(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Route the raw feed by tenant, hold rejected tenants' rows, and report each destination."""
    namespace = open_warehouse(spark, store).namespace("ROUTED")
    route_documents(deliveries(spark, data_dir), namespace)
    df = namespace.read("routed").union(namespace.read("held"))
    raw_hash = surrogate_key("raw").alias("raw_hash")
    return df.select(
        "load_id", "tenant_id", "award_id", "sqlized_tenant_id", "held", raw_hash
    )


def incremental_award_merge(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cuts: Sequence[datetime] = (datetime(2024, 1, 1), LAST_RUN),
    order: Sequence[int] = (1, 2, 3, 2),
) -> DataFrame:
    """Merge delivery batches into the current awards table, replaying one batch by default.

    ``cuts`` gives the arrival-time boundaries between batches, which are numbered from 1.
    """
    namespace = open_warehouse(spark, store).namespace("CURRENT_AWARDS")
    intervals = list(pairwise([None, *cuts, None]))
    for batch_id in order:
        batch_df = loaded_between(deliveries(spark, data_dir), *intervals[batch_id - 1])
        merge_current(parse_documents(batch_df), namespace, batch_id)
    return parse_documents(namespace.read(CURRENT_DOCUMENTS)).select(
        "award_id",
        "load_id",
        "tenant_id",
        "status_key",
        amount().alias("amount"),
        "first_batch",
        "last_batch",
        "writes",
    )


def compact_raw_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a raw table with only the documents builds need, archive the rest, and list both."""
    namespace = open_warehouse(spark, store).namespace("COMPACTED")
    return compact_history(deliveries(spark, data_dir), namespace)


def offboard_closed_tenants(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Archive closed tenants' awards and proposals, and count archived and remaining documents."""
    warehouse = open_warehouse(spark, store)
    closed_df = closed_tenants(read_table(spark, data_dir, "tenant_history"))

    def offboard(product: Product) -> DataFrame:
        live, archive = (
            warehouse.namespace(f"{zone}_{product.name.upper()}")
            for zone in ("RAW", "ARCHIVE")
        )
        if not live.exists:
            store_documents(deliveries(spark, data_dir, product), live, product)
        offboard_tenants(closed_df, live, archive, product)
        remaining_df = live.read(product.name)
        archived_df = archive.read_or_empty(product.name, like=remaining_df)
        status_df = remaining_df.selectExpr("tenant_id", "false AS moved").union(
            archived_df.selectExpr("tenant_id", "true")
        )
        return status_df.withColumn("product", F.lit(product.name))

    return (
        union_all(
            run_in_parallel(spark, [partial(offboard, p) for p in (AWARD, PROPOSAL)])
        )
        .groupBy("product", "tenant_id")
        .agg(
            F.count_if("moved").alias("archived"),
            F.count_if(~F.col("moved")).alias("remaining"),
        )
        .join(closed_df, "tenant_id", "left")
        .select("product", "tenant_id", "closed_at", "archived", "remaining")
    )
