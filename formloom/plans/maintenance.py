"""Wide table maintenance that builds never run automatically: row deletion and type migration.

The next build republishes the facts and bridges of the affected tenants.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from formloom.config import AWARD, SPARK_TYPES, Product, type_name
from formloom.functions.casts import has_value, typed_cell
from formloom.functions.helpers import tenant_schema
from formloom.operators.documents import RANK_COLUMNS, current, latest_per_group
from formloom.operators.model import TenantLayout, Model
from formloom.operators.tenants import tenant_directory
from formloom.plans.parallel import run_in_parallel
from formloom.plans.wide_tables import (
    SOURCE_COLUMN,
    Merge,
    StagedRows,
    control_namespace,
    ensure_wide_table,
    load_marker_key,
    next_run_number,
)
from formloom.sources.across import common_columns, combine_tables
from formloom.sources.scratch import (
    SizedDataFrame,
    as_lookup,
    broadcast_if_small,
    checkpoint,
    staging_folder,
)
from formloom.sources.tables import local_table
from formloom.sources.warehouse import Table, Warehouse


class _TypeChange(NamedTuple):
    tenant_schema: str
    column_name: str
    stored_type: str
    new_type: str
    tenant_id: str
    element_id: str


def find_stale_rows(
    documents: DataFrame, warehouse: Warehouse, product: Product = AWARD
) -> DataFrame:
    """Return the stored wide rows that a full rebuild would not produce, each with a reason.

    The reasons are ``moved`` to another tenant, ``tenant_refused``, ``form_emptied``, and
    ``withdrawn`` for an id with no remaining documents.
    """
    key = product.id_column
    latest_per_tenant = checkpoint(
        latest_per_group(documents, ["tenant_id", key]).select(
            "tenant_id", key, *RANK_COLUMNS, "has_elements"
        )
    )
    tenant_refusals = tenant_directory(latest_per_tenant).select("tenant_id", "refusal")
    current_documents = current(latest_per_tenant, product).selectExpr(
        *product.identity,
        "tenant_id AS owner",
        "load_id AS current_load_id",
        "has_elements",
    )
    tables = (
        ns.tables[product.wide_table] for ns in warehouse.namespaces(product.wide_table)
    )
    stored = combine_tables(
        tables, [*common_columns(product, "tenant_id", key), SOURCE_COLUMN]
    )
    reason = (
        F.when(F.isnull("owner"), "withdrawn")
        .when(F.col("owner") != F.col("tenant_id"), "moved")
        .when(F.isnotnull("refusal"), "tenant_refused")
        .when(~F.col("has_elements"), "form_emptied")
    )
    return (
        warehouse.read(stored)
        .join(current_documents, list(product.identity), "left")
        .join(as_lookup(tenant_refusals), "tenant_id", "left")
        .select(
            tenant_schema("tenant_id").alias("tenant_schema"),
            key,
            F.col(SOURCE_COLUMN.name).alias("stored_load_id"),
            "current_load_id",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def prune_stale_rows(
    documents: DataFrame, warehouse: Warehouse, product: Product = AWARD
) -> DataFrame:
    """Delete and return the stale rows. Only tables that contain stale rows are rewritten.

    ``documents`` must be the full history, since any row whose id is missing from it is stale.
    """
    stale = SizedDataFrame(find_stale_rows(documents, warehouse, product))

    def prune_tenant(schema_name: str) -> None:
        namespace = warehouse.namespace(schema_name)
        stored = warehouse.read(namespace.tables[product.wide_table])
        stale_ids = stale.rows.filter(F.col("tenant_schema") == schema_name).select(
            product.id_column
        )
        retained = stored.join(
            stale.side(stale_ids), product.id_column, "left_anti"
        ).to(stored.schema)
        pruned = namespace.written(product.wide_table, retained)
        namespace.commit({product.wide_table: pruned}, {load_marker_key(product): None})

    affected = stale.rows.select("tenant_schema").distinct().collect()
    run_in_parallel(
        warehouse.spark,
        [partial(prune_tenant, tenant.tenant_schema) for tenant in affected],
    )
    return stale.rows


def _type_changes(layout: TenantLayout, table: Table) -> list[_TypeChange]:
    stored_types = {
        column.name.lower(): type_name(column.dataType) for column in table.columns
    }
    return [
        _TypeChange(
            layout.tenant_schema,
            field.name,
            old_type,
            field.column_type,
            layout.tenant_id,
            field.element_id,
        )
        for field in layout.fields
        if (old_type := stored_types.get(field.name.lower(), field.column_type))
        != field.column_type
    ]


def _migration_report(df: DataFrame, changes: list[_TypeChange]) -> DataFrame:
    group_columns = ("tenant_schema", "column_name", "stored_type", "new_type")
    schema = ", ".join(f"{name} string" for name in _TypeChange._fields)
    changes_df = local_table(df.sparkSession, changes, schema)
    answer = F.col("answer")
    cast_results = (
        df.join(broadcast_if_small(changes_df, len(repr(changes))), "tenant_id")
        .withColumn("answer", F.try_element_at("answers", "element_id"))
        .select(
            *group_columns,
            answer.isNotNull().alias("answered"),
            has_value(typed_cell(answer, F.col("stored_type"))).alias("fitted"),
            has_value(typed_cell(answer, F.col("new_type"))).alias("fits"),
        )
    )
    casts_to_new_type = F.col("fits")
    casts_to_old_type = F.col("fitted")
    return (
        cast_results.unionByName(
            changes_df.select(*group_columns), allowMissingColumns=True
        )
        .groupBy(*group_columns)
        .agg(
            F.count_if("answered").alias("answered"),
            F.count_if(casts_to_new_type).alias("readable"),
            F.count_if(casts_to_new_type & ~casts_to_old_type).alias("gained"),
            F.count_if(casts_to_old_type & ~casts_to_new_type).alias("lost"),
        )
    )


def retype_columns(model: Model, warehouse: Warehouse) -> DataFrame:
    """Migrate stored columns to their fields' current types, backfilling them from the answers.

    Affected tenants' tables are updated as in a regular load; all others are left untouched.
    Returns, per column, how many answers are readable and how many the new type gains and loses.
    """
    product = model.product
    namespaces = {ns.name: ns for ns in warehouse.namespaces(having=product.wide_table)}
    changes_by_layout = {
        layout: changes
        for layout in model.layouts()
        if (namespace := namespaces.get(layout.tenant_schema))
        and (changes := _type_changes(layout, namespace.tables[product.wide_table]))
    }
    df = checkpoint(
        model.rows()
        .filter(
            F.col("tenant_id").isin([layout.tenant_id for layout in changes_by_layout])
        )
        .select(*product.common_names, "load_id", "answers")
    )
    run_number = next_run_number(control_namespace(warehouse, product))
    with staging_folder(warehouse.spark) as folder:
        staged = StagedRows(
            df,
            list(changes_by_layout),
            product,
            folder,
            [F.xxhash64("load_id").alias("checksum")],
        )
        merge = Merge(staged.everything(), warehouse, list(changes_by_layout), product)

        def migrate_tenant(layout: TenantLayout) -> None:
            namespace = namespaces[layout.tenant_schema]
            ensure_wide_table(namespace, product, layout.fields, run_number)
            new_types = {
                field.name.lower(): SPARK_TYPES[field.column_type]
                for field in layout.fields
            }
            schema = StructType(
                [
                    StructField(
                        c.name,
                        new_types.get(c.name.lower(), c.dataType),
                        True,
                        c.metadata,
                    )
                    for c in namespace.tables[product.wide_table].schema
                ]
            )
            migrated = merge.write(staged, namespace, layout, schema)
            namespace.commit(
                {product.wide_table: migrated}, {load_marker_key(product): None}
            )

        run_in_parallel(
            warehouse.spark,
            [partial(migrate_tenant, layout) for layout in changes_by_layout],
        )
    return _migration_report(
        df, [change for changes in changes_by_layout.values() for change in changes]
    )
