"""Column expressions for forms: JSON arrays of elements, each with a definition and an answer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.config import Product
from formloom.functions.casts import as_boolean
from formloom.functions.values import bind, is_present, order_key, records

ANSWER_MEMBERS = "id:string,answer:variant"


def form_entries(value: Column, path: str, fields_ddl: str) -> Column:
    """Parse the form at ``path`` into structs of ``fields_ddl``; empty if it is not an array.

    Entry positions are preserved. An invalid entry (a non-object, or an object without an id)
    has a NULL id.
    """

    def read_entries(variant: Column, entry_type: str) -> Column:
        return F.try_variant_get(variant, path, f"array<{entry_type}>")

    return F.coalesce(records(value, fields_ddl, read_entries), F.array())


def definition_members(product: Product) -> str:
    """Return the DDL field list for :func:`form_entries` when only definitions are needed."""
    return (
        f"id:string,type:string,`{product.lookup_member}`:string,columnHeader:string,"
        "extraSettings:struct<multi:string>"
    )


def definition_columns(entry: Column, product: Product) -> list[Column]:
    """Return an element's field definition, aliased to the field catalog's column names."""
    return [
        entry["type"].alias("data_type"),
        entry[product.lookup_member].alias("lookup_type"),
        entry["columnHeader"].alias("comment"),
        entry["id"].alias("id"),
        F.coalesce(as_boolean(entry["extraSettings"]["multi"]), F.lit(False)).alias(
            "multiple_values"
        ),
    ]


def _max_answer_per_id(entries: Column) -> Column:
    ranked = F.sort_array(
        F.transform(
            entries,
            lambda entry, i: F.struct(
                entry["id"].alias("id"),
                order_key(entry["answer"]).alias("rank"),
                i.alias("at"),
            ),
        )
    )
    max_per_id = bind(
        ranked,
        lambda arr: F.filter(
            arr, lambda x, i: ~x["id"].eqNullSafe(F.get(arr, i + 1)["id"])
        ),
    )
    return F.transform(max_per_id, lambda x: F.get(entries, x["at"]))


def answer_map(entries: Column) -> Column:
    """Map each element id to its non-null answer, keeping the maximum answer for duplicate ids.

    All of a document's answers are in one row, so map lookups can pivot them without a shuffle.
    """

    def deduplicate(items: Column) -> Column:
        has_unique_ids = F.size(F.array_distinct(items["id"])) == F.size(items)
        return F.when(has_unique_ids, items).otherwise(_max_answer_per_id(items))

    answered_entries = F.filter(
        entries, lambda entry: entry["id"].isNotNull() & is_present(entry["answer"])
    )
    return F.map_from_entries(bind(answered_entries, deduplicate))


def get_answer(element_id: str) -> Column:
    """Look up ``element_id`` in a document's ``answers`` column."""
    return F.try_element_at("answers", F.lit(element_id))
