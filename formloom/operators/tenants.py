"""Map tenants to namespaces and flag invalid or colliding tenant ids."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.functions.helpers import sqlize_tenant_id, tenant_schema

_VALID_TENANT_ID = r"^[A-Za-z0-9_-]{1,200}\z"


@cache
def _namespace_steps() -> tuple[dict[str, Column], dict[str, Column]]:
    name_columns = {
        "sqlized_tenant_id": sqlize_tenant_id("tenant_id"),
        "tenant_schema": tenant_schema("tenant_id"),
    }
    window = Window.partitionBy("tenant_schema")
    collides = F.min("tenant_id").over(window) != F.max("tenant_id").over(window)
    is_invalid = ~F.col("tenant_id").rlike(_VALID_TENANT_ID)
    return name_columns, {
        "refusal": F.when(is_invalid, "bad_name").when(collides, "collision")
    }


def with_namespace(tenants: DataFrame) -> DataFrame:
    """Add ``sqlized_tenant_id``, ``tenant_schema`` and ``refusal`` to a summary of all tenants.

    ``refusal`` is ``bad_name`` if the tenant id is not valid for a namespace, ``collision`` if
    another id maps to the same namespace (which would mix their data), and NULL otherwise.
    """
    name_columns, refusal_columns = _namespace_steps()
    return tenants.withColumns(name_columns).withColumns(refusal_columns)


def tenant_directory(documents: DataFrame) -> DataFrame:
    """Return one row per tenant id with its namespace, ``refusal`` and ``has_fields`` flag."""
    tenants = documents.groupBy("tenant_id").agg(
        F.bool_or("has_elements").alias("has_fields")
    )
    return with_namespace(tenants)
