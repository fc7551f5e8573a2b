"""Archive superseded document versions and offboarded tenants' documents from the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.forms import definition_columns, definition_members
from formloom.operators.documents import form, latest_per_group, parse_documents
from formloom.operators.ranking import first_per_group
from formloom.sources.across import combine_tables
from formloom.sources.scratch import checkpoint
from formloom.sources.tables import DELIVERY_COLUMNS
from formloom.sources.warehouse import Namespace


def classify_retention(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Classify each document by whether it is needed to reproduce a full-history build.

    ``latest`` is a tenant's latest version of an id. ``definition`` is the latest document with a
    given field definition, which the catalog needs. All others may be ``archived``.
    """
    definition_sources = (
        documents.select(
            "tenant_id",
            "update_date",
            "load_id",
            F.explode(form(product, definition_members(product))).alias("entry"),
        )
        .filter("entry.id IS NOT NULL")
        .groupBy("tenant_id", *definition_columns(F.col("entry"), product))
        .agg(F.max(F.struct("update_date", "load_id"))["load_id"].alias("load_id"))
        .selectExpr("load_id", "true AS defines")
    )
    version_keys = checkpoint(
        documents.select(
            "load_id", "tenant_id", product.id_column, "version_key", "update_date"
        )
    )
    latest = latest_per_group(version_keys, ["tenant_id", product.id_column])
    retention_status = (
        F.when(F.max("leads"), "latest")
        .when(F.max("defines"), "definition")
        .otherwise("archived")
    )
    return (
        version_keys.unionByName(
            latest.selectExpr("load_id", "true AS leads"), allowMissingColumns=True
        )
        .unionByName(definition_sources, allowMissingColumns=True)
        .groupBy("load_id")
        .agg(
            *(F.max(name).alias(name) for name in ("tenant_id", product.id_column)),
            retention_status.alias("fate"),
        )
    )


def compact_history(
    raw: DataFrame, namespace: Namespace, product: Product = AWARD
) -> DataFrame:
    """Split the documents into a compacted raw table, ``kept``, and an ``archive`` table.

    Returns each document's retention status. The source is unchanged. One job writes both tables.
    """
    retention = checkpoint(classify_retention(parse_documents(raw, product), product))
    destinations = retention.selectExpr(
        "load_id", "if(fate = 'archived', 'archive', 'kept') AS destination"
    )
    routed = (
        raw.distinct().join(destinations, "load_id").select(*raw.columns, "destination")
    )
    name = f"compacted_{product.name}"
    namespace.commit(
        namespace.warehouse.write_many(name, routed, "destination", ["kept", "archive"])
    )
    return retention


def closed_tenants(history: DataFrame) -> DataFrame:
    """Return tenants whose latest subscription change is a closure, with its ``closed_at`` time."""
    latest = first_per_group(
        history, ["tenant_id"], [F.desc("changed_at"), F.desc("change_id")]
    )
    return latest.filter("status = 'closed'").selectExpr(
        "tenant_id", "changed_at AS closed_at"
    )


def store_documents(raw: DataFrame, store: Namespace, product: Product) -> None:
    """Write deduplicated documents, partitioned by tenant, to a table named after the product."""
    documents = parse_documents(raw.distinct(), product)
    rows = documents.select(*DELIVERY_COLUMNS, "tenant_id")
    store.commit({product.name: store.written(product.name, rows, ["tenant_id"])})


def offboard_tenants(
    tenants: DataFrame, store: Namespace, archive: Namespace, product: Product
) -> None:
    """Move the given tenants' documents from a :func:`store_documents` table to the archive.

    The archive is committed first and skips existing documents, so a failure between the two commits
    causes no data loss or duplicates on retry. The store only drops the tenants' partitions; no other
    document is rewritten.
    """
    warehouse = store.warehouse
    table = store.tables[product.name]
    tenant_ids = [
        tenant.tenant_id for tenant in tenants.select("tenant_id").distinct().collect()
    ]
    to_archive = combine_tables(
        (warehouse.part(table, tenant_id) for tenant_id in tenant_ids),
        table.schema.fields,
    )
    if not to_archive.folders:
        return
    documents = warehouse.read(to_archive)
    archived_ids = archive.read_or_empty(product.name, like=documents).select("load_id")
    new_documents = documents.join(archived_ids, "load_id", "left_anti")
    archive.commit(
        {product.name: archive.appended(product.name, new_documents, ["tenant_id"])}
    )
    store.commit({product.name: warehouse.without_parts(table, tenant_ids)})
