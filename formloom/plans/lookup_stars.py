"""Bridge tables that link a tenant's fact table to the dimensions its lookup fields reference.

``lkp_<product>_<field>`` has one row per item in a cell, with the fact's group key and a
``dimension_key``. ``dim_<product>_<lookup type>`` has one row per referenced record. Both are built
from the stored wide tables, so they are consistent with the published fact table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from formloom.config import AWARD, Product
from formloom.errors import ForeignKeyViolationError
from formloom.functions.keys import document_key, surrogate_key
from formloom.functions.values import entries, is_present, text
from formloom.operators.model import TenantLayout
from formloom.plans.parallel import run_in_parallel
from formloom.plans.star_tables import stored_answers, tenants_by_column
from formloom.plans.wide_tables import digest
from formloom.sources.across import (
    TableName,
    read_with_table_names,
    replace_tables,
    union_all,
)
from formloom.sources.scratch import local_lookup, scratch_table
from formloom.sources.tables import local_table
from formloom.sources.warehouse import Table, Warehouse

_CELLS_SCHEMA = "tenant_id string, {id} string, answer variant, field string"
_BRIDGE_SCHEMA = "field string, group_key string, position int, dimension_key string"
_DIMENSION_SCHEMA = "dimension_key string, lookup_type string, reference string, known boolean, name string"
_RECORD_KEY = ("tenant_id", "lookup_type", "reference")


class _LookupLink(NamedTuple):
    """A lookup field and its bridge and dimension tables, each named as <namespace>.<table>."""

    tenant_id: str
    field: str
    lookup_type: str
    bridge: str
    dimension: str


def _table_prefixes(product: Product) -> tuple[str, str]:
    return f"lkp_{product.name}_", f"dim_{product.name}_"


def _table_suffix(lookup_type: str) -> str:
    """Sanitize the lookup type and, if that changes it, append a digest to avoid collisions."""
    sanitized = re.sub("[^a-z0-9]+", "_", lookup_type.lower())[:64]
    return (
        sanitized
        if sanitized == lookup_type
        else f"{sanitized}__{digest(lookup_type)[:12]}"
    )


def _build_lookup_links(
    layouts: Sequence[TenantLayout], product: Product
) -> list[_LookupLink]:
    bridge_prefix, dimension_prefix = _table_prefixes(product)
    return [
        _LookupLink(
            layout.tenant_id,
            field.name,
            field.lookup_type,
            f"{layout.tenant_schema}.{bridge_prefix}{field.name.lower()}",
            f"{layout.tenant_schema}.{dimension_prefix}{_table_suffix(field.lookup_type)}",
        )
        for layout in layouts
        for field in layout.lookups
    ]


def _items(
    warehouse: Warehouse, layouts: Sequence[TenantLayout], product: Product
) -> DataFrame:
    """Explode all stored lookup cells into one row per item, with its target tables and keys."""
    spark = warehouse.spark
    tenants = {warehouse.namespace(layout.tenant_schema): layout for layout in layouts}
    cells = [
        stored_answers(column, list(column_tenants), product).withColumn(
            "field", F.lit(column.name)
        )
        for column, column_tenants in tenants_by_column(
            tenants, lambda layout: layout.lookups, product
        )
    ]
    schema = ", ".join(f"{name} string" for name in _LookupLink._fields)
    reference, name = (
        text(F.try_variant_get("item", path, "variant")) for path in ("$.id", "$.name")
    )
    return (
        union_all(
            [local_table(spark, [], _CELLS_SCHEMA.format(id=product.id_column)), *cells]
        )
        .join(
            local_lookup(spark, _build_lookup_links(layouts, product), schema),
            ["tenant_id", "field"],
        )
        .select("*", F.posexplode(entries(F.col("answer"))).alias("position", "item"))
        .filter(is_present(F.col("item")))
        .withColumns(
            {"reference": reference, "name": F.when(reference.isNotNull(), name)}
        )
        .withColumn("group_key", document_key(product, "field"))
        .withColumn("dimension_key", surrogate_key(F.to_json(F.array(*_RECORD_KEY))))
        .drop("answer", "item", product.id_column)
    )


def _build_dimensions(items: DataFrame, master_data: DataFrame) -> DataFrame:
    max_name = F.max("name").alias("name")
    referenced = items.groupBy("dimension", "dimension_key", *_RECORD_KEY).agg(max_name)
    master_records = master_data.selectExpr(*_RECORD_KEY, "struct(name) AS record")
    shared_records = master_records.filter("tenant_id IS NULL").drop("tenant_id")
    return (
        referenced.join(
            master_records.withColumnRenamed("record", "own"), list(_RECORD_KEY), "left"
        )
        .join(shared_records, ["lookup_type", "reference"], "left")
        .selectExpr(
            "dimension",
            "dimension_key",
            "lookup_type",
            "reference",
            "coalesce(own, record) IS NOT NULL AS known",
            "coalesce(own.name, record.name, name) AS name",
        )
    )


def _join_star(
    warehouse: Warehouse, tables: Mapping[TableName, Table], product: Product, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return the bridge rows in ``tables``, before and after joining their facts and dimensions."""
    bridges, dimensions = (
        read_with_table_names(
            warehouse,
            {
                name: table
                for name, table in tables.items()
                if name[1].startswith(prefix)
            },
            StructType.fromDDL(schema).fields,
        ).drop("table_name")
        for prefix, schema in zip(
            _table_prefixes(product), (_BRIDGE_SCHEMA, _DIMENSION_SCHEMA), strict=True
        )
    )
    facts_by_field: dict[str, dict[TableName, Table]] = defaultdict(dict)
    for namespace in warehouse.namespaces(having=product.fact_table):
        fact = namespace.tables[product.fact_table]
        for field, key_suffix, _ in (
            name.rpartition("_group_key") for name in fact.schema.names
        ):
            if (
                key_suffix
                and (namespace.name, _table_prefixes(product)[0] + field.lower())
                in tables
            ):
                facts_by_field[field][namespace.name, product.fact_table] = fact

    def read_fact_keys(field: str) -> DataFrame:
        keys = product.id_column, f"{field}_group_key"
        columns = [StructField(key, StringType()) for key in keys]
        df = read_with_table_names(warehouse, facts_by_field[field], columns)
        return df.select("tenant_schema", F.lit(field), *keys)

    schema = f"tenant_schema string, field string, {product.id_column} string, group_key string"
    facts = union_all(
        [local_table(warehouse.spark, [], schema), *map(read_fact_keys, facts_by_field)]
    )
    star = bridges.join(facts, ["tenant_schema", "field", "group_key"], how)
    return bridges, star.join(dimensions, ["tenant_schema", "dimension_key"], how)


def _check_referential_integrity(
    warehouse: Warehouse, tables: Mapping[TableName, Table], product: Product
) -> None:
    """Raise unless every bridge row matches exactly one fact row and one dimension row."""
    bridges, star = _join_star(warehouse, tables, product, "left")
    is_orphan = F.isnull(product.id_column) | F.isnull("lookup_type")
    joined_count, orphan_count = star.agg(F.count("*"), F.count_if(is_orphan)).first()
    if (extra_count := joined_count - bridges.count()) or orphan_count:
        raise ForeignKeyViolationError(
            f"the lookup bridges have {orphan_count} orphans and {extra_count} extra matches"
        )


def publish_lookups(
    warehouse: Warehouse,
    layouts: Sequence[TenantLayout],
    master_data: DataFrame,
    product: Product = AWARD,
) -> None:
    """Replace these tenants' lookup bridges and dimensions after checking referential integrity.

    The fact tables must already be published. ``master_data`` has ``lookup_type``, ``reference``,
    ``name`` and a ``tenant_id`` that is NULL for records shared by all tenants. A dimension row is
    ``known`` if it matches a master record. Its name comes from that record, falling back to its
    items. Items without a reference share one dimension row.
    """
    items = scratch_table(_items(warehouse, layouts, product))
    links = _build_lookup_links(layouts, product)

    def write_tables(kind: str, df: DataFrame) -> dict[str, Table]:
        targets = {getattr(link, kind) for link in links}
        return warehouse.write_many(
            f"lookup_{kind}", df.hint("rebalance", kind), kind, targets
        )

    bridges = items.select("bridge", *StructType.fromDDL(_BRIDGE_SCHEMA).names)
    dimensions = _build_dimensions(items, master_data)
    writes = partial(write_tables, "bridge", bridges), partial(
        write_tables, "dimension", dimensions
    )
    tables = {
        tuple(target.split(".")): table
        for written in run_in_parallel(warehouse.spark, writes)
        for target, table in written.items()
    }
    _check_referential_integrity(warehouse, tables, product)
    replace_tables(
        warehouse,
        [layout.tenant_schema for layout in layouts],
        _table_prefixes(product),
        tables,
    )


def read_lookup_stars(warehouse: Warehouse, product: Product = AWARD) -> DataFrame:
    """Return every published lookup bridge row with its document id and dimension columns."""
    tables = {
        (ns.name, name): table
        for ns in warehouse.namespaces()
        for name, table in ns.tables.items()
    }
    _, star = _join_star(warehouse, tables, product, "inner")
    dimension_columns = ("lookup_type", "reference", "dimension_key", "known", "name")
    return star.select(
        "tenant_schema", product.id_column, "field", "position", *dimension_columns
    )
