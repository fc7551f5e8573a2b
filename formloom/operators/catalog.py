"""Schema discovery: infer each tenant's columns from the forms in all document versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.forms import definition_columns, definition_members
from formloom.functions.helpers import sqlize_column
from formloom.operators.documents import form
from formloom.operators.tenants import with_namespace

# Columns that make up a field definition. Timestamp ties are broken in this order.
DEFINITION_COLUMNS = (
    "tenant_id",
    "data_type",
    "lookup_type",
    "comment",
    "id",
    "multiple_values",
)


def merge_definitions(
    definitions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate raw occurrences or previously merged results into one row per definition."""
    return definitions.groupBy(*DEFINITION_COLUMNS, *group_cols).agg(
        F.max("max_timestamp").alias("max_timestamp"),
        F.min("first_loaded").alias("first_loaded"),
    )


@cache
def _occurrence_columns(product: Product) -> tuple[Column, list[Column]]:
    entries = F.array_append(form(product, definition_members(product)), None)
    return F.explode(entries).alias("entry"), definition_columns(
        F.col("entry"), product
    )


def find_definitions(
    documents: DataFrame,
    product: Product = AWARD,
    group_cols: Sequence[str] = (),
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract distinct field definitions and their last update times from a batch or stream.

    Each tenant also gets a sentinel row with a NULL id, because even a tenant without fields can
    collide with another. Elements are aggregated into definitions before the shuffle, so the result
    scales with the number of form edits rather than the number of documents.

    ``group_cols`` are extra grouping keys for all rows. ``metadata_cols`` are extra grouping keys
    for sentinel rows only, which lets the same pass collect per-document metadata.
    """
    entries, definition_cols = _occurrence_columns(product)
    metadata = (F.when(F.isnull("entry"), F.col(name)) for name in metadata_cols)
    occurrences = (
        documents.select("*", entries)
        .filter("entry IS NULL OR entry.id IS NOT NULL")
        .select(
            "tenant_id",
            *definition_cols,
            "update_date",
            "loaded_at",
            *group_cols,
            *metadata,
        )
        .toDF(
            *DEFINITION_COLUMNS,
            "max_timestamp",
            "first_loaded",
            *group_cols,
            *metadata_cols,
        )
    )
    return merge_definitions(occurrences, [*group_cols, *metadata_cols])


def definition_precedence() -> list[Column]:
    """Return the sort order for a column's definitions: NULL timestamps first, then newest."""
    return [
        F.desc_nulls_first("max_timestamp"),
        *map(F.asc_nulls_last, DEFINITION_COLUMNS),
    ]


@cache
def column_typing(product: Product) -> dict[str, Column]:
    """Derive ``bridge_reason``, ``is_bridge`` and ``column_type`` from a field definition alone."""
    bridge_reason = (
        F.when(F.col("lookup_type") != "", "lookup")
        .when(F.col("multiple_values"), "multi")
        .when(F.col("sqlized_id").isin(*product.standard_bridges), "standard")
    )
    widget_types = F.create_map(*map(F.lit, chain(*product.widget_types)))
    mapped_type = F.coalesce(
        F.try_element_at(widget_types, "data_type"), F.lit("varchar")
    )
    return {
        "bridge_reason": bridge_reason,
        "is_bridge": bridge_reason.isNotNull(),
        "column_type": F.when(bridge_reason.isNotNull(), "variant").otherwise(
            mapped_type
        ),
    }


@cache
def _field_window_columns() -> dict[str, Column]:
    field_window = Window.partitionBy(
        "tenant_schema", "sqlized_tenant_id", "sqlized_id"
    )
    return {
        "place": F.row_number().over(field_window.orderBy(*definition_precedence())),
        "definitions": F.count("*").over(field_window),
        "spellings": F.collect_set("id").over(field_window),
        "first_loaded": F.min("first_loaded").over(field_window),
    }


@cache
def _has_name_collision(product: Product) -> Column:
    lower_id = F.lower("sqlized_id")
    id_count = F.count("*").over(
        Window.partitionBy("tenant_schema", "sqlized_tenant_id", lower_id)
    )
    return (id_count > 1) | lower_id.isin(*map(str.lower, product.common_names))


def resolve_definitions(definitions: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return each field's top-ranked definition and type, plus each tenant's NULL-id sentinel row.

    ``definitions`` counts a field's definitions, ``spellings`` lists their ids and ``first_loaded``
    is their earliest load time. ``clashes`` flags a case-insensitive name collision with another of
    the tenant's fields or with a common column. Every window's partition keys start with the
    namespace, so the windows share one shuffle.
    """
    normalized = with_namespace(definitions).withColumn(
        "sqlized_id", sqlize_column("id")
    )
    resolved = (
        normalized.withColumns(_field_window_columns())
        .filter("place = 1 OR id IS NULL")
        .drop("place")
    )
    return resolved.withColumns(
        {"clashes": _has_name_collision(product), **column_typing(product)}
    )


def field_catalog(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Return one row per tenant and field, including rejected tenants and colliding fields."""
    definitions = find_definitions(documents, product)
    return resolve_definitions(definitions, product).filter("id IS NOT NULL")
