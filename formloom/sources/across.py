"""Helpers for reading tables across tenants as a single DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from formloom.config import SPARK_TYPES, Product, type_name
from formloom.functions.values import canonicalize_json
from formloom.sources.scratch import local_lookup
from formloom.sources.tables import local_table
from formloom.sources.warehouse import (
    COMMIT_COLUMN,
    DELETED_COLUMN,
    Table,
    Warehouse,
    latest_changes,
    without_deleted,
)

TableName = tuple[str, str]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by position, as a balanced tree to keep plan analysis fast."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))


def combine_tables(tables: Iterable[Table], columns: Sequence[StructField]) -> Table:
    """Combine tables that share the given columns into one table readable in a single scan."""
    tables = list(tables)
    folders = tuple(chain.from_iterable(table.folders for table in tables))
    return Table(
        StructType(list(columns)), folders, max((t.keys for t in tables), default=())
    )


def read_with_table_names(
    warehouse: Warehouse,
    tables: Mapping[TableName, Table],
    columns: Sequence[StructField],
) -> DataFrame:
    """Read unsplit tables in one scan, tagging rows with ``tenant_schema`` and ``table_name``."""
    folder_mappings = [
        ("/".join(folder.split("/")[-2:]), *name)
        for name, table in tables.items()
        for folder in table.folders
    ]
    table_lookup = local_lookup(
        warehouse.spark,
        folder_mappings,
        "__origin string, tenant_schema string, table_name string",
    )
    source_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "/", 2
    )
    df = warehouse.scan(combine_tables(tables.values(), columns)).withColumn(
        "__origin", source_folder
    )
    return df.join(table_lookup, "__origin").drop("__origin")


def replace_tables(
    warehouse: Warehouse,
    namespaces: Iterable[str],
    prefixes: tuple[str, ...],
    tables: Mapping[TableName, Table],
) -> None:
    """Publish written tables, and drop all others with these prefixes from the ``namespaces``."""
    tables_by_namespace: dict[str, dict[str, Table]] = {name: {} for name in namespaces}
    for (schema, name), table in tables.items():
        tables_by_namespace.setdefault(schema, {})[name] = table
    for namespace in map(warehouse.namespace, tables_by_namespace):
        stale_names = [name for name in namespace.tables if name.startswith(prefixes)]
        if changes := {
            **dict.fromkeys(stale_names),
            **tables_by_namespace[namespace.name],
        }:
            namespace.commit(changes)


def table_sizes(warehouse: Warehouse, tables: Mapping[TableName, Table]) -> DataFrame:
    """Return each table's ``row_count`` and ``column_count`` without reading its data columns."""
    column_counts = local_table(
        warehouse.spark,
        [(*name, len(table.columns)) for name, table in tables.items()],
        "tenant_schema string, table_name string, column_count int",
    )
    unkeyed_df = read_with_table_names(
        warehouse, {name: t for name, t in tables.items() if not t.keys}, []
    )
    keyed_dfs = [
        warehouse.read(t).select(*map(F.lit, name))
        for name, t in tables.items()
        if t.keys
    ]
    row_counts = (
        union_all([unkeyed_df, *keyed_dfs])
        .groupBy("tenant_schema", "table_name")
        .count()
    )
    return column_counts.join(
        row_counts, ["tenant_schema", "table_name"], "left"
    ).selectExpr(
        "tenant_schema", "table_name", "coalesce(count, 0) AS row_count", "column_count"
    )


def common_columns(product: Product, *names: str) -> list[StructField]:
    """Return the named common columns of a product, or all of them if no names are given."""
    types = {column.name: SPARK_TYPES[column.type] for column in product.common_columns}
    return [StructField(name, types[name]) for name in names or types]


def _format_column_sql(column: StructField) -> str:
    function = "to_json" if isinstance(column.dataType, VariantType) else "string"
    return f"{function}(`{column.name}`)"


def unpivot_tables(
    warehouse: Warehouse, table_name: str, product: Product, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``table_name`` across all namespaces, one row per cell after the common columns.

    Each row has ``tenant_schema``, the common columns in ``id_cols``, the cell's ``position``,
    ``column_name``, ``column_type`` and ``comment``, and its ``value`` as a string.
    """
    tables = {
        ns.name: ns.tables[table_name] for ns in warehouse.namespaces(having=table_name)
    }
    keys = combine_tables(tables.values(), []).keys
    passthrough_cols = [
        *dict.fromkeys([*id_cols, *keys]),
        *((COMMIT_COLUMN, DELETED_COLUMN) if keys else ()),
    ]
    num_common = len(product.common_columns)

    def pack_cells(schema: str, table: Table) -> DataFrame:
        cells_sql = ", ".join(map(_format_column_sql, table.columns[num_common:]))
        return warehouse.scan(Table(table.schema, table.folders, keys)).selectExpr(
            f"'{schema}' AS tenant_schema",
            *passthrough_cols,
            f"array({cells_sql})::array<string> AS cells",
        )

    sources = tables or {"": Table(StructType(common_columns(product)))}
    packed_df = union_all(
        [pack_cells(schema, table) for schema, table in sources.items()]
    )
    if keys:
        packed_df = without_deleted(latest_changes(packed_df, keys))

    column_metadata = [
        (
            schema,
            index,
            column.name,
            type_name(column.dataType),
            column.metadata.get("comment"),
        )
        for schema, table in tables.items()
        for index, column in enumerate(table.columns[num_common:])
    ]
    column_lookup = local_lookup(
        warehouse.spark,
        column_metadata,
        "tenant_schema string, at int, column_name string, column_type string, comment string",
    )
    serialized = F.col("printed")
    value = F.when(
        F.col("column_type") == "variant", canonicalize_json(serialized)
    ).otherwise(serialized)
    return (
        packed_df.select(
            "tenant_schema",
            *id_cols,
            F.posexplode_outer("cells").alias("at", "printed"),
        )
        .join(column_lookup, ["tenant_schema", "at"])
        .withColumns({"position": F.col("at") + num_common + 1, "value": value})
        .drop("at", "printed")
    )
