"""Expose stored tables under stable names in the Spark SQL catalog.

Each name is a view over external tables that point to the table's current folders. These backing
tables are created first, in a separate database, and the view is then altered atomically. Readers
therefore see either the old or the new rows, columns and comments, and never a missing view.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_BACKING_TABLE_PATTERN = "folder_[0-9a-f]{32}"


class ServedTable(NamedTuple):
    """Parquet ``paths`` with a common ``schema``, and a view ``query`` over their union, ``{rows}``."""

    schema: StructType
    paths: Sequence[str]
    query: str

    def backing(self) -> dict[str, str]:
        """Map backing table names to paths. Each name is a hash of the path, schema and query."""
        hash_inputs = (
            f"{path}\n{self.schema.json()}\n{self.query}".encode()
            for path in self.paths
        )
        names = (
            f"folder_{hashlib.sha256(data).hexdigest()[:32]}" for data in hash_inputs
        )
        return dict(zip(names, self.paths, strict=True))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": f"`{name}`", "path": location},
    )


def _list_backing_tables(spark: SparkSession, database: str) -> dict[str, set[str]]:
    """Map each table or view to the backing tables it references (empty if we did not create it)."""
    entries = spark.sql(f"SHOW TABLE EXTENDED IN `{database}` LIKE '*'").collect()
    permanent = (entry for entry in entries if not entry.isTemporary)
    return {
        entry.tableName: set(re.findall(_BACKING_TABLE_PATTERN, entry.information))
        for entry in permanent
    }


def sync_views(
    spark: SparkSession, database: str, location: str, tables: Mapping[str, ServedTable]
) -> None:
    """Create, alter and drop views to match ``tables``, leaving unrelated catalog entries untouched.

    Up-to-date views are skipped, so this can also be rerun to repair a stale catalog. Superseded
    backing tables are retained until the next call, for queries that are still being planned.
    """
    backing_db = f"{database}__folders"
    for name in (database, backing_db):
        create_database(spark, name, f"{location}/{name}")
    view_deps = _list_backing_tables(spark, database)
    existing = set(_list_backing_tables(spark, backing_db))
    if conflicts := [
        name for name in tables if name in view_deps and not view_deps[name]
    ]:
        raise ValueError(
            f"{database} has other entries named {conflicts} that will not be replaced"
        )

    in_use = set().union(*view_deps.values())
    for name, table in tables.items():
        backing_tables = table.backing()
        in_use.update(backing_tables)
        if view_deps.get(name) == set(backing_tables):
            continue
        for new_table in backing_tables.keys() - existing:
            options = {
                "path": backing_tables[new_table],
                "source": "parquet",
                "recursiveFileLookup": "true",
            }
            spark.catalog.createTable(
                f"`{backing_db}`.{new_table}", schema=table.schema, **options
            )
            existing.add(new_table)
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM `{backing_db}`.{t}" for t in backing_tables
        )
        command = "ALTER" if name in view_deps else "CREATE"
        spark.sql(
            f"{command} VIEW `{database}`.`{name}` AS {table.query.format(rows=f'({union_sql})')}"
        )
    for name in view_deps.keys() - tables.keys():
        if view_deps[name]:
            spark.sql(f"DROP VIEW `{database}`.`{name}`")
    for name in existing - in_use:
        if re.fullmatch(_BACKING_TABLE_PATTERN, name):
            spark.sql(f"DROP TABLE `{backing_db}`.{name}")
