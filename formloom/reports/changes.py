"""Change detection between consecutive document versions and between builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, FIELD_TYPES, Product
from formloom.functions.casts import show
from formloom.functions.helpers import array_compare, tenant_schema
from formloom.functions.values import compact_json, item_texts
from formloom.operators.model import Model
from formloom.operators.versions import version_window, versions
from formloom.operators.wide import with_cells


def _differing_keys(left: Column, right: Column) -> Column:
    """Return the keys whose entries differ between two arrays of key-value structs."""
    return F.array_union(
        F.array_except(left, right)["key"], F.array_except(right, left)["key"]
    )


def list_changes(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return the element ids and admin team members added and removed in each version."""
    admins = item_texts(F.col("admin_team_members"))
    snapshot = F.struct(
        "load_id", F.col("element_ids").alias("fields"), admins.alias("admins")
    )
    version_pairs = version_window(product).with_previous(
        versions(documents, product, new=snapshot), "new", "old"
    )
    changes = {}
    for name in ("fields", "admins"):
        changes[f"{name}_added"] = array_compare(f"old.{name}", f"new.{name}")
        changes[f"{name}_removed"] = array_compare(f"new.{name}", f"old.{name}")
    return (
        version_pairs.filter("old.fields != new.fields OR old.admins != new.admins")
        .withColumns(changes)
        .filter(F.size(F.concat(*changes)) > 0)
        .select(
            product.id_column,
            "load_id",
            F.col("old.load_id").alias("previous_load_id"),
            *(F.to_json(name).alias(name) for name in changes),
        )
    )


def answer_changes(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return an audit log of set, cleared and changed answers: user, time, old and new value."""
    answer_entries = F.map_entries(
        F.transform_values("answers", lambda _, answer: compact_json(answer))
    )
    version_pairs = version_window(product).with_previous(
        versions(documents, product, new=answer_entries), "new", "old"
    )
    change_type = F.when(F.isnull("old_answer"), "set").when(
        F.isnull("new_answer"), "cleared"
    )
    return (
        version_pairs.filter("old IS NOT NULL")
        .withColumn("form_id", F.explode(_differing_keys(F.col("old"), F.col("new"))))
        .select(
            product.id_column,
            "load_id",
            F.col("saved_at").alias("changed_at"),
            F.col("update_user").alias("changed_by"),
            "form_id",
            F.try_element_at(F.map_from_entries("old"), "form_id").alias("old_answer"),
            F.try_element_at(F.map_from_entries("new"), "form_id").alias("new_answer"),
        )
        .withColumn("change", change_type.otherwise("changed"))
    )


def _format_cells(column_type: str) -> Column:
    return F.transform(f"cells.{column_type}", lambda cell: show(cell, column_type))


def _non_null_columns(model: Model, output_column: str) -> DataFrame:
    """Return each wide row's non-null columns as an array of (name, string value) pairs."""
    fields = {layout.tenant_id: layout.fields for layout in model.layouts()}
    common_columns = model.product.common_columns
    common_values = F.array(
        *(show(F.col(column.name), column.type) for column in common_columns)
    )
    cells = map(_format_cells, FIELD_TYPES)
    keys = F.concat(
        F.lit(list(model.product.common_names)),
        *(f"slots.{name}.name" for name in FIELD_TYPES),
    )
    pairs = F.arrays_zip(
        keys.alias("key"), F.concat(common_values, *cells).alias("value")
    )
    return with_cells(model.rows(), "tenant_id", fields).select(
        tenant_schema("tenant_id").alias("tenant_schema"),
        model.product.id_column,
        F.filter(pairs, lambda pair: pair["value"].isNotNull()).alias(output_column),
    )


def change_feed(old_model: Model, new_model: Model) -> DataFrame:
    """Return wide rows inserted, updated or deleted between two builds, with the changed columns.

    Rows are compared as sets of (name, string value) pairs, so one join handles all tenants
    regardless of their columns.
    """
    join_keys = ["tenant_schema", new_model.product.id_column]
    changed_columns = F.array_join(
        F.sort_array(_differing_keys(F.col("old"), F.col("new"))), ","
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        _non_null_columns(old_model, "old")
        .join(_non_null_columns(new_model, "new"), join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
