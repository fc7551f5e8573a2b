"""Provision tenants before their first build and partition the raw feed by tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.operators.documents import parse_documents
from formloom.operators.tenants import tenant_directory
from formloom.plans.wide_tables import ensure_wide_table
from formloom.sources.scratch import as_lookup, checkpoint
from formloom.sources.tables import DELIVERY_COLUMNS
from formloom.sources.warehouse import Namespace, Warehouse

# Quarantine partition for refused tenants' documents; safe because no tenant has an empty id.
_HELD_PARTITION = ""


def provisioning_actions(
    documents: DataFrame,
    schemas: DataFrame,
    columns: DataFrame,
    product: Product = AWARD,
) -> DataFrame:
    """Return each tenant's provisioning action, given a warehouse's schema and column listings."""
    existing_schemas = schemas.selectExpr(
        "schema_name AS tenant_schema", "true AS has_schema"
    )
    existing_tables = (
        columns.filter(F.col("table_name") == product.wide_table.upper())
        .selectExpr("table_schema AS tenant_schema", "true AS has_table")
        .distinct()
    )
    action = (
        F.when(~F.col("has_fields"), "no_fields")
        .when(F.isnull("has_schema"), "create_schema")
        .when(F.isnull("has_table"), "create_table")
        .otherwise("none")
    )
    return (
        tenant_directory(documents)
        .join(existing_schemas, "tenant_schema", "left")
        .join(existing_tables, "tenant_schema", "left")
        .select(
            "tenant_id", "tenant_schema", F.coalesce("refusal", action).alias("action")
        )
    )


def provision(
    actions: DataFrame, warehouse: Warehouse, product: Product = AWARD
) -> DataFrame:
    """Create the namespaces and empty wide tables required by ``actions``, and return the actions.

    The actions are materialized first, so all names are validated before anything is created.
    """
    actions = checkpoint(actions)
    for tenant in actions.filter(
        "action IN ('create_schema', 'create_table')"
    ).toLocalIterator():
        ensure_wide_table(warehouse.namespace(tenant.tenant_schema), product)
    return actions


def route_documents(
    raw: DataFrame, namespace: Namespace, product: Product = AWARD
) -> None:
    """Write each document once, to the ``routed`` table or, if its tenant is refused, to ``held``.

    ``namespace.read("routed", sqlized_tenant_id)`` then reads only that tenant's files.
    The only shuffle is by delivery id, so a large tenant's writes are spread across all tasks.
    """
    tenants = tenant_directory(parse_documents(raw, product)).selectExpr(
        "tenant_id", "sqlized_tenant_id", "isnotnull(refusal) AS held"
    )
    documents = (
        parse_documents(raw.distinct(), product)
        .select(*DELIVERY_COLUMNS, "tenant_id", product.id_column)
        .join(as_lookup(tenants), "tenant_id")
    )
    partition_key = F.when(F.col("held"), _HELD_PARTITION).otherwise(
        F.col("sqlized_tenant_id")
    )
    stored = namespace.written(
        "documents", documents.withColumn("__to", partition_key), ["__to"]
    )
    namespace.commit(
        {
            "routed": namespace.warehouse.without_parts(stored, [_HELD_PARTITION]),
            "held": namespace.warehouse.part(stored, _HELD_PARTITION),
        }
    )
