"""Pivot forms into typed wide rows and upsert those rows.

Tenants have different columns, so pivoting takes two steps. :func:`with_cells` casts the answers
of all tenants in one plan, into one array per column type. :func:`expand_cells` then projects one
tenant's array entries into named columns. Neither step shuffles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from formloom.config import FIELD_TYPES, SPARK_TYPES, type_name
from formloom.functions.casts import convert_cell, cast_variant
from formloom.operators.model import Field
from formloom.sources.scratch import local_lookup


@cache
def _typed_cells() -> Column:
    def cast_answers(column_type: str) -> Column:
        return F.transform(
            f"slots.{column_type}.id",
            lambda element_id: cast_variant(
                F.try_element_at("answers", element_id), column_type
            ),
        ).alias(column_type)

    return F.struct(*map(cast_answers, FIELD_TYPES))


def with_cells(
    forms: DataFrame, join_key: str, fields: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Add ``cells``: each row's typed ``answers`` for the fields mapped to its ``join_key`` value.

    ``cells`` has one array per field type, and ``slots`` holds the name and element id of each
    entry in parallel arrays. Rows whose key is not in ``fields`` are dropped.
    """

    def build_slots(key_fields: Sequence[Field]) -> dict[str, list[tuple[str, str]]]:
        return {
            column_type: [
                (f.name, f.element_id)
                for f in key_fields
                if f.column_type == column_type
            ]
            for column_type in FIELD_TYPES
        }

    slots_ddl = ",".join(
        f"`{name}`:array<struct<name:string,id:string>>" for name in FIELD_TYPES
    )
    rows = [(key, build_slots(key_fields)) for key, key_fields in fields.items()]
    lookup = local_lookup(
        forms.sparkSession, rows, f"{join_key} string, slots struct<{slots_ddl}>"
    )
    return forms.join(lookup, join_key).withColumn("cells", _typed_cells())


def has_unreadable_answer() -> Column:
    """Return whether any answer in a :func:`with_cells` row failed to cast to its field's type."""

    def cast_failed(slot: Column, cell: Column) -> Column:
        return cell.isNull() & F.map_contains_key("answers", slot["id"])

    failures = (
        F.zip_with(f"slots.{name}", f"cells.{name}", cast_failed)
        for name in FIELD_TYPES
    )
    return reduce(or_, (F.array_contains(flags, True) for flags in failures))


def non_null_element_ids() -> Column:
    """Return the element ids of the non-null cells in a :func:`with_cells` row."""

    def id_if_not_null(slot: Column, cell: Column) -> Column:
        return F.when(cell.isNotNull(), slot["id"])

    ids = (
        F.zip_with(f"slots.{name}", f"cells.{name}", id_if_not_null)
        for name in FIELD_TYPES
    )
    return F.array_compact(F.concat(*ids))


def expand_cells(
    df: DataFrame, keep_columns: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Select ``keep_columns``, followed by one typed column for each entry of ``cells``."""
    offsets: Counter[str] = Counter()
    exprs = []
    for field in fields:
        exprs.append(
            f"cells.`{field.column_type}`[{offsets[field.column_type]}] AS `{field.name}`"
        )
        offsets[field.column_type] += 1
    return df.selectExpr(*keep_columns, *exprs)


def column_for(field: Field, **notes: object) -> StructField:
    """Return the ``StructField`` for a form field, with its header as the column comment."""
    metadata = {"comment": field.comment, **notes} if field.comment else notes
    return StructField(field.name, SPARK_TYPES[field.column_type], metadata=metadata)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align the types, name casing, comments and order of the columns in ``df`` with ``schema``."""
    if df.schema == schema:
        return df
    source_columns = {column.name.lower(): column for column in df.schema}
    target_columns = [
        column for column in schema if column.name.lower() in source_columns
    ]
    casts = {
        source.name: convert_cell(
            F.col(source.name), type_name(source.dataType), type_name(target.dataType)
        )
        for target in target_columns
        if (source := source_columns[target.name.lower()]).dataType != target.dataType
    }
    return (df.withColumns(casts) if casts else df).to(StructType(target_columns))


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, unmatched_keys: DataFrame | None
) -> DataFrame:
    """Upsert incoming rows into a table without deleting any stored rows.

    A matched row is updated with every incoming column, including NULLs, and keeps its other
    columns. ``unmatched_keys`` holds the stored keys absent from ``incoming``, or is None if there
    are none. It is usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    incoming_columns = set(incoming.columns)
    if missing_columns := [
        name for name in stored.columns if name not in incoming_columns
    ]:
        incoming = incoming.join(stored.select(key, *missing_columns), key, "left").to(
            stored.schema
        )
    if unmatched_keys is None:
        return incoming
    return incoming.unionByName(stored.join(unmatched_keys, key, "left_semi"))
