"""Incrementally maintain the field catalog and per-tenant wide tables from a document stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from formloom.config import AWARD, Product
from formloom.operators.catalog import (
    find_definitions,
    merge_definitions,
    resolve_definitions,
)
from formloom.operators.documents import (
    RANK_COLUMNS,
    current_full_documents,
    extract_columns,
    is_accepted,
    parse_deliveries,
    parse_documents,
)
from formloom.operators.model import TenantLayout, Model
from formloom.operators.wide import column_for
from formloom.plans.incremental import find_rows_to_upsert
from formloom.plans.parallel import run_in_parallel
from formloom.plans.wide_tables import SOURCE_COLUMN, StagedRows
from formloom.sources.across import common_columns
from formloom.sources.scratch import checkpoint, staging_folder
from formloom.sources.tables import DELIVERY_COLUMNS
from formloom.sources.warehouse import DELETED_COLUMN, Namespace, Table
from formloom.streaming.runner import start

LIVE_CATALOG_COLUMNS = (
    "sqlized_tenant_id",
    "sqlized_id",
    "id",
    "data_type",
    "comment",
    "max_timestamp",
    "column_type",
    "is_bridge",
    "definitions",
    "first_loaded",
)


def track_field_catalog(
    feed: DataFrame,
    namespace: Namespace,
    product: Product = AWARD,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the ``field_catalog`` table.

    All definitions are kept in state, because later data can change which one takes precedence.
    """

    def apply_batch(definitions: DataFrame, _: int) -> dict[str, Table]:
        catalog = resolve_definitions(definitions, product).filter("id IS NOT NULL")
        return {
            "field_catalog": namespace.written(
                "field_catalog", catalog.select(*LIVE_CATALOG_COLUMNS)
            )
        }

    definitions = find_definitions(parse_documents(feed, product), product)
    return start(definitions, namespace, apply_batch, every, "complete")


def _wide_schema(layout: TenantLayout, product: Product) -> StructType:
    fields = (column_for(field, element_id=field.element_id) for field in layout.fields)
    return StructType([*common_columns(product), *fields, SOURCE_COLUMN])


def _needs_backfill(existing_table: Table | None, target_schema: StructType) -> bool:
    """Return whether unchanged rows must be rewritten to match the target schema.

    Adding a column needs no backfill, because a new field has no answers in earlier documents.
    """
    if existing_table is None:
        return True
    existing_columns = {
        c.name: (c.dataType, c.metadata.get("element_id"))
        for c in existing_table.schema
    }
    return any(
        column.name in existing_columns
        and existing_columns[column.name]
        != (column.dataType, column.metadata.get("element_id"))
        for column in target_schema
    )


def _rows_to_write(
    updates_df: DataFrame,
    snapshot_df: DataFrame,
    backfill_ids: Sequence[str],
    incremental_ids: Sequence[str],
) -> DataFrame:
    """Return all rows for backfilled tenants, plus upserts and tombstones for incremental ones."""
    tenant_id = F.col("tenant_id")
    tombstones_df = updates_df.filter(
        tenant_id != F.col("replaces.tenant_id")
    ).withColumns(
        {"tenant_id": F.col("replaces.tenant_id"), "has_elements": F.lit(False)}
    )
    changes_df = (
        updates_df.union(tombstones_df)
        .drop("replaces")
        .filter(tenant_id.isin(incremental_ids))
    )
    backfill_df = snapshot_df.filter(
        tenant_id.isin(backfill_ids) & F.col("has_elements")
    )
    return changes_df.unionByName(backfill_df).withColumn(
        DELETED_COLUMN, ~F.col("has_elements")
    )


def _update_tenants(
    state: Namespace,
    layouts: Sequence[TenantLayout],
    updates_df: DataFrame,
    snapshot_df: DataFrame,
    product: Product,
) -> None:
    warehouse = state.warehouse
    table_name = product.wide_table
    tenant_namespaces = {
        layout: warehouse.namespace(layout.tenant_schema) for layout in layouts
    }
    backfill_ids = [
        layout.tenant_id
        for layout, namespace in tenant_namespaces.items()
        if _needs_backfill(
            namespace.tables.get(table_name), _wide_schema(layout, product)
        )
    ]
    incremental_ids = [
        layout.tenant_id for layout in layouts if layout.tenant_id not in backfill_ids
    ]
    with staging_folder(warehouse.spark) as folder:
        output_df = _rows_to_write(
            updates_df, snapshot_df, backfill_ids, incremental_ids
        )
        staged = StagedRows(output_df, layouts, product, folder, [DELETED_COLUMN])

        def update_tenant(layout: TenantLayout, namespace: Namespace) -> None:
            existing_table = namespace.tables.get(table_name)
            schema = _wide_schema(layout, product)
            if layout.tenant_id in backfill_ids:
                table = namespace.written(table_name, staged.wide(layout))
            elif staged.has(layout.tenant_id):
                changes_df = staged.wide(layout, [DELETED_COLUMN])
                table = namespace.upserted(
                    table_name, changes_df, ["tenant_id", product.id_column]
                )
            else:
                table = existing_table
            if (table := replace(table, schema=schema)) != existing_table:
                namespace.commit({table_name: table})

        run_in_parallel(
            warehouse.spark,
            [partial(update_tenant, *tenant) for tenant in tenant_namespaces.items()],
        )


def _parse_and_materialize(batch_df: DataFrame, product: Product) -> DataFrame:
    """Parse the batch and checkpoint it for reuse. Only rejected rows keep their raw payload.

    A batch is often a few large files, so it is rebalanced first. Otherwise parsing and every
    downstream read of the checkpoint would use only one core per file.
    """
    rebalanced_df = batch_df.hint("rebalance", "load_id")
    parsed_df = parse_deliveries(rebalanced_df, product).select(
        *DELIVERY_COLUMNS, "verdict", "body"
    )
    pruned_df = parsed_df.withColumn("raw", F.when(~is_accepted(), F.col("raw")))
    return extract_columns(checkpoint(pruned_df), product)


def maintain_wide_tables(
    feed: DataFrame,
    state: Namespace,
    product: Product = AWARD,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the wide tables in ``state.warehouse`` to match a full rebuild.

    ``state`` holds the field definitions, the answers of the current documents and the quarantine.
    Each batch writes only changed rows. A tenant's table is backfilled from the stored answers
    only when a column's type or element id changes, and is dropped if the tenant is later rejected.
    Tenant writes are idempotent and happen before the state is committed.
    """
    warehouse = state.warehouse
    if not state.exists:
        if warehouse.namespaces(having=product.wide_table):
            raise ValueError(
                f"{warehouse.root} has wide tables that this stream would replace"
            )
        state.commit({})
    state_columns = [
        *dict.fromkeys([*product.common_names, *RANK_COLUMNS]),
        "has_elements",
        "answers",
    ]

    def upsert_documents(documents: DataFrame) -> tuple[DataFrame, Table]:
        latest_df = current_full_documents(documents, product).select(*state_columns)
        updates_df = checkpoint(
            find_rows_to_upsert(latest_df, state, "documents", product, "tenant_id")
        )
        return updates_df, state.upserted(
            "documents", updates_df.drop("replaces"), product.identity
        )

    def infer_layouts(documents: DataFrame) -> tuple[Table, list[TenantLayout]]:
        batch_definitions = find_definitions(documents, product)
        all_definitions = batch_definitions.union(
            state.read_or_empty("definitions", like=batch_definitions)
        )
        definitions = state.written("definitions", merge_definitions(all_definitions))
        return (
            definitions,
            Model(documents, product, warehouse.read(definitions)).layouts(),
        )

    def apply_batch(batch_df: DataFrame, _: int) -> dict[str, Table]:
        parsed_df = _parse_and_materialize(batch_df, product)
        documents = parsed_df.filter(is_accepted())
        rejected_df = (
            parsed_df.filter(~is_accepted())
            .select(*DELIVERY_COLUMNS, "verdict")
            .distinct()
        )
        (updates_df, snapshot), (definitions, layouts), quarantine = run_in_parallel(
            batch_df.sparkSession,
            [
                partial(upsert_documents, documents),
                partial(infer_layouts, documents),
                partial(state.upserted, "quarantine", rejected_df, ["load_id"]),
            ],
        )
        _update_tenants(state, layouts, updates_df, warehouse.read(snapshot), product)
        active_schemas = {layout.tenant_schema for layout in layouts}
        for namespace in warehouse.namespaces(having=product.wide_table):
            if namespace.name not in active_schemas:
                namespace.commit({product.wide_table: None})
        return {
            "documents": snapshot,
            "definitions": definitions,
            "quarantine": quarantine,
        }

    return start(feed, state, apply_batch, every)
