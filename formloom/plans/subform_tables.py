"""Typed child tables for subforms, whose answers the wide table only stores as JSON strings.

Each tenant gets a table per path of subform ids, such as ``sub_award_budget__parts``, with a row
per subform row and a column per nested element id across all versions. A row references its
document by the product's key, and its parent row, if any, by ``parent_row_key``. On a name
collision, the first one loaded keeps the name and the others are suffixed with a hash of their ids.

Every nested answer is either stored in its column or quarantined with one of these reasons:
``unreadable`` (cannot be cast to the column's type), ``repeated`` (its id also has a greater answer
in the same row), or ``not_rows`` (a subform answer that is not an array).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formloom.config import AWARD, Product
from formloom.functions.forms import answer_map, definition_columns
from formloom.functions.helpers import sqlize_column
from formloom.functions.keys import surrogate_key
from formloom.functions.values import compact_json, is_present, json_type
from formloom.operators.catalog import (
    DEFINITION_COLUMNS,
    column_typing,
    definition_precedence,
)
from formloom.operators.model import MAX_FIELDS, Field
from formloom.operators.nested import SUBFORM, subform_rows
from formloom.operators.ranking import first_per_group, top_per_group
from formloom.operators.tenants import tenant_directory
from formloom.operators.wide import (
    column_for,
    non_null_element_ids,
    expand_cells,
    with_cells,
)
from formloom.plans.parallel import run_in_parallel
from formloom.sources.across import replace_tables, table_sizes, combine_tables
from formloom.sources.scratch import SizedDataFrame, checkpoint, staging_folder
from formloom.sources.warehouse import Table, Warehouse

# Holds a row's target table as <namespace>.<table>.
_TARGET_COLUMN = "__target"
_SUBFORM_KEY = ["tenant_id", "ids"]
_MAX_NAME_LENGTH = 100


def _key_columns(product: Product) -> dict[str, Column]:
    def build_row_key(path_column: str) -> Column:
        natural_key = F.to_json(F.array("tenant_id", product.id_column, path_column))
        return F.when(F.isnotnull(path_column), surrogate_key(natural_key))

    return {
        "row_key": build_row_key("path"),
        "parent_row_key": build_row_key("parent_path"),
        product.key_column: surrogate_key(product.id_column),
        product.id_column: F.col(product.id_column),
        "row_path": F.col("path"),
        "row_depth": F.col("depth"),
        "row_index": F.col("row_index"),
    }


def _unique_name(
    base_name: Column, identity: Column, scope: str, reserved: Sequence[str] = ()
) -> Column:
    """Truncate the name, adding a hash suffix if it is reserved or already used in the scope."""
    base_name = F.left(base_name, F.lit(_MAX_NAME_LENGTH))
    name_window = Window.partitionBy(scope, F.lower(base_name)).orderBy(
        "first_loaded", identity
    )
    is_available = (F.row_number().over(name_window) == 1) & ~F.lower(base_name).isin(
        list(reserved)
    )
    suffixed_name = F.concat_ws(
        "__", base_name, F.left(surrogate_key(identity), F.lit(12))
    )
    return F.when(is_available, base_name).otherwise(suffixed_name)


def _non_subform_entries() -> Column:
    return F.filter(
        "entries",
        lambda entry: entry["id"].isNotNull() & ~entry["type"].eqNullSafe(SUBFORM),
    )


def _find_nested_definitions(documents: DataFrame, product: Product) -> DataFrame:
    """Return nested definitions across all versions. A NULL id marks rows with no leaf elements."""
    definition = definition_columns(F.col("entry"), product)
    return (
        subform_rows(documents, product, all_versions=True)
        .select("*", F.explode_outer(_non_subform_entries()).alias("entry"))
        .select(*_SUBFORM_KEY, "update_date", "loaded_at", *definition)
        .groupBy("ids", *DEFINITION_COLUMNS)
        .agg(
            F.max("update_date").alias("max_timestamp"),
            F.min("loaded_at").alias("first_loaded"),
        )
    )


def _resolve_target_tables(
    definitions: DataFrame, tenants: DataFrame, prefix: str
) -> DataFrame:
    base_name = F.expr(
        f"array_join(transform(ids, id -> {sqlize_column.sql('id')}), '__')"
    )
    name = _unique_name(F.lower(base_name), F.to_json("ids"), "tenant_id")
    return (
        definitions.groupBy(*_SUBFORM_KEY)
        .agg(F.min("first_loaded").alias("first_loaded"))
        .join(tenants.filter("refusal IS NULL"), "tenant_id")
        .select(
            *_SUBFORM_KEY,
            F.concat("tenant_schema", F.lit(f".{prefix}"), name).alias(_TARGET_COLUMN),
        )
    )


def _columns(
    definitions: DataFrame, reserved: Sequence[str], product: Product
) -> dict[str, list[Field]]:
    """Return the columns of each child table, typed using the field catalog's rules.

    Answers for ids first seen after a table reaches ``MAX_FIELDS`` are quarantined.
    """
    field_key = [_TARGET_COLUMN, "id"]
    first_loaded = F.min("first_loaded").over(Window.partitionBy(*field_key))
    resolved_definitions = first_per_group(
        definitions.withColumn("first_loaded", first_loaded),
        field_key,
        definition_precedence(),
    )
    field_struct = F.expr(
        "if(id IS NULL, NULL, struct(name, id, column_type, is_bridge, comment))"
    )
    tables = (
        top_per_group(
            resolved_definitions, [_TARGET_COLUMN], ["first_loaded", "id"], MAX_FIELDS
        )
        .withColumn("sqlized_id", sqlize_column("id"))
        .withColumns(column_typing(product))
        .withColumn(
            "name",
            _unique_name(F.col("sqlized_id"), F.col("id"), _TARGET_COLUMN, reserved),
        )
        .groupBy(_TARGET_COLUMN)
        .agg(F.sort_array(F.collect_list(field_struct)))
    )
    return {
        target: [Field(*row) for row in rows]
        for target, rows in tables.toLocalIterator()
    }


def _unmapped_answers() -> Column:
    """Return the answers in a :func:`with_cells` row that map to no cell or child row."""

    def to_quarantine_record(entry: Column) -> Column:
        answer, element_id = entry["answer"], entry["id"]
        max_answer = F.try_element_at("answers", element_id)
        reason = (
            F.when(element_id.isNull() | ~is_present(answer), None)
            .when(
                entry["type"] == SUBFORM,
                F.when(json_type(answer) != "array", "not_rows"),
            )
            .when(F.to_json(answer) != F.to_json(max_answer), "repeated")
            .when(~F.array_contains("filled_ids", element_id), "unreadable")
        )
        columns = (
            element_id.alias("id"),
            compact_json(answer).alias("answer"),
            reason.alias("reason"),
        )
        return F.when(reason.isNotNull(), F.struct(*columns))

    return F.array_compact(F.transform("entries", to_quarantine_record))


def _write_tables(
    staging_store: Warehouse,
    staged: Table,
    fields: dict[str, list[Field]],
    warehouse: Warehouse,
    name: str,
) -> dict[str, Table]:
    """Write each target table. Targets with the same schema share one job."""
    targets_by_schema: dict[tuple[Field, ...], list[str]] = defaultdict(list)
    for target, target_fields in fields.items():
        targets_by_schema[tuple(target_fields)].append(target)
    key_schema = StructType(
        [c for c in staged.schema if c.name not in ("cells", "unplaced")]
    )

    def write_group(columns: Sequence[Field], targets: list[str]) -> dict[str, Table]:
        partitions = combine_tables(
            (staging_store.part(staged, target) for target in targets),
            staged.schema.fields,
        )
        schema = StructType([*key_schema, *map(column_for, columns)])
        child_rows = expand_cells(
            staging_store.read(partitions), key_schema.names, columns
        ).to(schema.toNullable())
        return warehouse.write_many(name, child_rows, _TARGET_COLUMN, targets)

    written = run_in_parallel(
        warehouse.spark,
        [partial(write_group, *group) for group in targets_by_schema.items()],
    )
    return {target: table for tables in written for target, table in tables.items()}


def publish_subforms(
    documents: DataFrame, warehouse: Warehouse, product: Product = AWARD
) -> DataFrame:
    """Overwrite the child tables of all accepted tenants, and the quarantine table.

    Returns each table's ``row_count``, ``column_count`` and number of ``quarantined`` answers.
    """
    prefix = f"sub_{product.name}_"
    keys = _key_columns(product)
    definitions = checkpoint(_find_nested_definitions(documents, product))
    targets = SizedDataFrame(
        _resolve_target_tables(definitions, tenant_directory(documents), prefix)
    )
    fields = _columns(
        definitions.join(targets.side(), _SUBFORM_KEY), list(keys), product
    )
    rows = (
        subform_rows(documents, product)
        .join(targets.side(), _SUBFORM_KEY)
        .withColumn("plain", _non_subform_entries())
        .withColumn("answers", answer_map(F.arrays_zip("plain.id", "plain.answer")))
    )
    typed_rows = (
        with_cells(rows, _TARGET_COLUMN, fields)
        .withColumns({**keys, "filled_ids": non_null_element_ids()})
        .select(_TARGET_COLUMN, *keys, "cells", _unmapped_answers().alias("unplaced"))
    )
    with staging_folder(warehouse.spark) as folder:
        staging_store = Warehouse(warehouse.spark, folder)
        staged = staging_store.write(
            "staged/rows",
            typed_rows.hint("rebalance", _TARGET_COLUMN),
            [_TARGET_COLUMN],
        )
        written = _write_tables(
            staging_store, staged, fields, warehouse, f"sub_{product.name}"
        )
        unmapped_answers = staging_store.read(staged).selectExpr(
            f"split_part({_TARGET_COLUMN}, '.', 1) AS tenant_schema",
            f"split_part({_TARGET_COLUMN}, '.', 2) AS table_name",
            product.id_column,
            "row_key",
            "inline(unplaced)",
        )
        quarantine = warehouse.namespace("QUARANTINE").publish(
            f"{prefix}answers", unmapped_answers
        )

    tables = {tuple(target.split(".")): table for target, table in written.items()}
    tenant_schemas = [
        ns.name for ns in warehouse.namespaces() if ns.name != "QUARANTINE"
    ]
    replace_tables(warehouse, tenant_schemas, (prefix,), tables)
    join_keys = ["tenant_schema", "table_name"]
    counts = quarantine.groupBy(*join_keys).agg(F.count("*").alias("quarantined"))
    return table_sizes(warehouse, tables).join(counts, join_keys, "left").fillna(0)
