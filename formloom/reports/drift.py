"""Detect schema drift between the forms and a warehouse, using a listing of its columns.

The listing follows the information schema format, with uppercase names; see
:func:`formloom.sources.listings.list_columns`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.casts import has_value
from formloom.functions.helpers import SCHEMA_PREFIX
from formloom.operators.catalog import field_catalog
from formloom.operators.model import Model
from formloom.reports.staging import CATALOG_COLUMNS


def _wide_columns(columns: DataFrame, product: Product) -> DataFrame:
    return columns.filter(F.col("table_name") == product.wide_table.upper())


def _with_has_column(
    fields: DataFrame, columns: DataFrame, product: Product
) -> DataFrame:
    existing = _wide_columns(columns, product).selectExpr(
        "table_schema AS tenant_schema", "column_name", "true AS is_stored"
    )
    return (
        fields.withColumn("column_name", F.upper("sqlized_id"))
        .join(existing, ["tenant_schema", "column_name"], "left")
        .withColumn("has_column", F.isnotnull("is_stored"))
    )


def missing_columns(
    documents: DataFrame, columns: DataFrame, product: Product = AWARD
) -> DataFrame:
    """Return the field catalog, flagging whether each field exists in the tenant's wide table."""
    schema_name = F.concat(F.lit(SCHEMA_PREFIX), "sqlized_tenant_id").alias(
        "tenant_schema"
    )
    fields = _with_has_column(field_catalog(documents, product), columns, product)
    return fields.select(*CATALOG_COLUMNS, schema_name, "has_column")


def tenant_layouts(
    documents: DataFrame, columns: DataFrame, product: Product = AWARD
) -> DataFrame:
    """Return the counts and names of each tenant's fields, bridges and missing columns."""

    def collect_names(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, F.col("sqlized_id")))), ","
        )

    is_bridge = F.col("is_bridge")
    is_missing = ~F.col("has_column")
    return (
        _with_has_column(field_catalog(documents, product), columns, product)
        .groupBy("tenant_schema", "sqlized_tenant_id")
        .agg(
            F.count("*").alias("field_count"),
            F.count_if(is_bridge).alias("bridge_count"),
            F.count_if(is_missing).alias("missing_count"),
            collect_names(F.lit(True)).alias("fields"),
            collect_names(is_bridge).alias("bridges"),
            collect_names(is_missing).alias("missing"),
        )
        .drop("tenant_schema")
    )


def pending_changes(model: Model, schemas: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the columns that building the model would add, flagging those of new tenants."""
    existing_schemas = schemas.selectExpr(
        "schema_name AS tenant_schema", "true AS is_known"
    )
    return (
        _with_has_column(model.fields, columns, model.product)
        .filter("NOT has_column")
        .join(existing_schemas, "tenant_schema", "left")
        .selectExpr(
            "tenant_schema",
            "is_known IS NULL AS is_new_tenant",
            "sqlized_id AS column_name",
            "column_type",
            "is_bridge",
            "first_loaded",
        )
    )


def _with_non_null_counts(model: Model, fields: DataFrame) -> DataFrame:
    join_keys = ["tenant_schema", "sqlized_id"]
    non_null_count = F.count_if(has_value(F.col("cell"))).alias("filled_cells")
    counts = model.answered_cells(fields).groupBy(*join_keys).agg(non_null_count)
    return fields.join(counts, join_keys, "left").fillna({"filled_cells": 0})


def outdated_columns(model: Model, columns: DataFrame) -> DataFrame:
    """Report whether each existing field column is obsolete or has type or comment drift."""
    common_names = [name.upper() for name in model.product.common_names]
    existing = _wide_columns(columns, model.product).filter(
        ~F.col("column_name").isin(common_names)
    )
    expected = _with_non_null_counts(model, model.fields).selectExpr(
        "tenant_schema AS table_schema",
        "upper(sqlized_id) AS column_name",
        "upper(column_type) AS wanted_type",
        "coalesce(comment, '') AS wanted_comment",
        "filled_cells",
    )
    return existing.join(expected, ["table_schema", "column_name"], "left").selectExpr(
        "table_schema",
        "column_name",
        "data_type AS stored_type",
        "wanted_type IS NULL AS obsolete",
        "wanted_type",
        "data_type != wanted_type AS type_drift",
        "coalesce(column_comment, '') != wanted_comment AS comment_drift",
        "filled_cells",
    )


def outdated_bridges(model: Model, columns: DataFrame) -> DataFrame:
    """Classify each existing or expected bridge table as present, missing or obsolete."""
    prefix = model.product.bridge_prefix.upper()
    existing = (
        columns.filter(F.col("table_name").startswith(prefix))
        .selectExpr("table_schema", "table_name", "true AS is_stored")
        .distinct()
    )
    expected = _with_non_null_counts(model, model.bridges).select(
        F.col("tenant_schema").alias("table_schema"),
        F.concat(F.lit(prefix), F.upper("sqlized_id")).alias("table_name"),
        F.col("sqlized_id").alias("field"),
        F.col("filled_cells").alias(f"answered_{model.product.name}s"),
    )
    state = (
        F.when(F.isnull("field"), "obsolete")
        .when(F.col("is_stored"), "present")
        .otherwise("missing")
    )
    return expected.join(existing, ["table_schema", "table_name"], "full").select(
        "table_schema", "table_name", state.alias("state"), *expected.columns[2:]
    )
