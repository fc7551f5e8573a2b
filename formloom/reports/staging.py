"""Staging views that let analysts query the raw source before any tenant model is built."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.helpers import sqlize_tenant_id, tenant_schema
from formloom.functions.values import compact_json
from formloom.operators.catalog import field_catalog
from formloom.operators.documents import current, current_full_documents, member
from formloom.operators.model import Model
from formloom.operators.wide import expand_cells, with_cells

CATALOG_COLUMNS = (
    "tenant_id",
    "sqlized_tenant_id",
    "data_type",
    "lookup_type",
    "comment",
    "id",
    "sqlized_id",
    "multiple_values",
    "max_timestamp",
)


def staged_documents(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return the header columns and full form JSON of each current document.

    The dates come from the ``createdDate`` and ``updatedDate`` members and are left as JSON, since
    source systems may send either strings or epoch numbers.
    """
    return current_full_documents(documents, product).select(
        "tenant_id",
        product.key_column,
        "tenant_key",
        product.id_column,
        f"{product.name}_number",
        "project_id",
        "project_number",
        "project_title",
        compact_json(F.col("admin_team_members")).alias("admin_team_members"),
        f"{product.name}_legacy_number",
        "review_status",
        compact_json(member("createdDate")).alias("create_date"),
        compact_json(member("updatedDate")).alias("update_date"),
        "create_user",
        "update_user",
        "status_name",
        "status_key",
        compact_json(member(product.form_member)).alias("form_elements_json"),
        "sqlized_tenant_id",
    )


def staged_fields(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return the latest definition of each field for every tenant."""
    return field_catalog(documents, product).select(*CATALOG_COLUMNS)


def staged_tenants(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return each distinct tenant id with its normalized form and namespace name."""
    derived_columns = {
        "sqlized_tenant_id": sqlize_tenant_id("tenant_id"),
        "tenant_schema": tenant_schema("tenant_id"),
    }
    return documents.select("tenant_id").distinct().withColumns(derived_columns)


VIEWS: Mapping[str, Callable[[DataFrame, Product], DataFrame]] = {
    "documents": staged_documents,
    "fields": staged_fields,
    "tenants": staged_tenants,
}


def register_view(
    view: str, documents: DataFrame, product: Product = AWARD
) -> DataFrame:
    """Register one of ``VIEWS`` as the temporary view ``stg_<product>_<view>`` and return it."""
    name = f"stg_{product.name}_{view}"
    VIEWS[view](documents, product).createOrReplaceTempView(name)
    return documents.sparkSession.table(name)


def register_views(documents: DataFrame, product: Product = AWARD) -> None:
    """Register all staging views. They read the raw source whenever they are queried."""
    for view in VIEWS:
        register_view(view, documents, product)


def tenant_wide_rows(
    documents: DataFrame, sqlized_tenant: str, product: Product = AWARD
) -> DataFrame:
    """Compute a tenant's wide table without persisting it. Empty for missing or rejected tenants.

    Other tenants' documents are still included in the ranking, but their forms are not read.
    """
    is_target_tenant = F.col("sqlized_tenant_id") == sqlized_tenant
    matching_documents = documents.filter(
        F.upper("sqlized_tenant_id") == sqlized_tenant.upper()
    )
    fields_by_tenant = {
        layout.tenant_id: layout.fields
        for layout in Model(matching_documents, product).layouts()
    }
    latest = current(
        documents,
        product,
        answers=F.when(is_target_tenant, F.col("answers")),
        wanted=is_target_tenant & F.col("has_elements"),
    )
    cells_df = with_cells(latest.filter("wanted"), "tenant_id", fields_by_tenant)
    return expand_cells(
        cells_df, product.common_names, next(iter(fields_by_tenant.values()), ())
    )
