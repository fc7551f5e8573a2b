"""Namespaces of Parquet tables with atomic commits.

Plain Parquet supports neither overwrites during reads nor multi-table transactions. Each write
therefore goes to a new folder and becomes visible only once it is listed in the namespace's
manifest, a small versioned JSON commit file::

    <root>/<namespace>/_commits/0000000007.json
    <root>/<namespace>/<table>/<write id>/part-*.parquet
    <root>/_shared/<table>/<write id>/<partition>/part-*.parquet    (tables written by one job)

A job that fails at any point leaves the previous tables readable. Nothing is ever overwritten or
deleted; :meth:`Warehouse.unused_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from formloom.errors import CommitConflict
from formloom.operators.ranking import first_per_group
from formloom.sources.files import FileSystemClient
from formloom.sources.serving import ServedTable, sync_views

# Prefix for internal columns. Form field names never contain consecutive underscores.
HIDDEN_PREFIX = "__"
DELETED_COLUMN = "__deleted"
COMMIT_COLUMN = "__commit"

# Key in a namespace's metadata (marks) that names the SQL database exposing its tables.
SERVED_AS = "served_as"

# Small folders are compacted once appends or upserts push a table's folder count above this.
MAX_FOLDERS = 32

# Parquet options for tables of hash keys or whole documents. Dictionary encoding is wasted on
# such high-cardinality values, and the default codec does not compress hex strings.
UNIQUE_TEXT_OPTIONS: Mapping[str, str] = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_SHARED_FOLDER = "_shared"
_PARTITION_PREFIX = "part__"
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,209}"
_WRITE_ID_PATTERN = "[0-9a-f]{32}"


def folder_name(value: str) -> str:
    """Return ``value`` if it is a safe folder name, otherwise a name built from its SHA-256 hash."""
    if re.fullmatch(_SAFE_NAME_PATTERN, value):
        return value
    return "sha256." + hashlib.sha256(value.encode()).hexdigest()


def _folder_name_sql(column: str) -> str:
    is_safe = f"regexp_substr(`{column}`, '^{_SAFE_NAME_PATTERN}') = `{column}`"
    return f"if({is_safe}, `{column}`, concat('sha256.', sha2(`{column}`, 256)))"


def _commit_file(version: int) -> str:
    return f"{version:010d}.json"


def _get_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:3])


def _partition_path(values: Sequence[str]) -> str:
    return "/".join(
        f"{_PARTITION_PREFIX}{level}={folder_name(value)}"
        for level, value in enumerate(values)
    )


def latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key in a keyed table's change log."""
    return first_per_group(changes_df, keys, [F.desc(COMMIT_COLUMN)])


def without_deleted(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(
        DELETED_COLUMN, COMMIT_COLUMN
    )


@dataclass(frozen=True)
class Table:
    """A table snapshot: its schema and its data folders, relative to the warehouse root.

    Columns missing from a file are read as NULL. With ``keys``, the table is merge-on-read: later
    folders hold changes to earlier ones, and only the latest row for each key is returned.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[StructField]:
        """The schema fields, excluding internal columns."""
        return [
            field for field in self.schema if not field.name.startswith(HIDDEN_PREFIX)
        ]

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including the commit and tombstone columns of a keyed table."""
        changelog_fields = [
            StructField(COMMIT_COLUMN, LongType()),
            StructField(DELETED_COLUMN, BooleanType()),
        ]
        return StructType([*self.schema, *(changelog_fields if self.keys else ())])

    @property
    def has_changes(self) -> bool:
        """Whether a key may occur in more than one folder."""
        return bool(self.keys) and len(self.folders) > 1


@dataclass(frozen=True)
class Commit:
    """A namespace snapshot. Version 0 is the empty state before the first commit."""

    version: int
    tables: Mapping[str, Table]
    marks: Mapping[str, Any]

    def to_json(self) -> str:
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": table.folders,
                "keys": table.keys,
            }
            for name, table in self.tables.items()
        }
        return json.dumps(
            {"version": self.version, "tables": tables, "marks": self.marks}
        )

    @classmethod
    def from_json(cls, content: str) -> Commit:
        manifest = json.loads(content)
        tables = {
            name: Table(
                StructType.fromJson(t["schema"]), tuple(t["folders"]), tuple(t["keys"])
            )
            for name, t in manifest["tables"].items()
        }
        return cls(manifest["version"], tables, manifest["marks"])


class Warehouse:
    """Storage for one environment: a root folder with a namespace per tenant or use case."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.root
        self._last_commits: dict[str, Commit] = {}

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def namespace(self, name: str) -> Namespace:
        """Load a namespace at its latest commit. A new namespace is created by its first commit."""
        return Namespace(self, name)

    def namespaces(self, having: str | None = None) -> list[Namespace]:
        """List all namespaces, or only those containing a table named ``having``."""
        names = (
            name
            for name in self.files.names(self.root)
            if re.fullmatch(_SAFE_NAME_PATTERN, name)
        )
        candidates = map(self.namespace, names)
        return [
            ns
            for ns in candidates
            if ns.exists and (having is None or having in ns.tables)
        ]

    def last_commit(self, namespace: str) -> Commit:
        """Return a namespace's latest commit. Commits are immutable, so the result is cached."""
        log_folder = self.path(f"{namespace}/_commits")
        commit = self._last_commits.get(namespace, Commit(0, {}, {}))
        if self.files.exists(f"{log_folder}/{_commit_file(commit.version + 1)}"):
            commit = Commit.from_json(
                self.files.read_text(f"{log_folder}/{self.files.names(log_folder)[-1]}")
            )
            self._last_commits[namespace] = commit
        return commit

    def add_commit(self, namespace: str, commit: Commit) -> None:
        log_folder = self.path(f"{namespace}/_commits")
        if not self.files.create_text(
            log_folder, _commit_file(commit.version), commit.to_json()
        ):
            raise CommitConflict(f"another writer has changed {self.path(namespace)}")
        self._last_commits[namespace] = commit

    def write(
        self, base_folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Write rows to a new folder under ``base_folder``, partitioned by ``partition_by``.

        The rows are not visible to readers until a namespace commits the returned table.
        """
        return self._write(base_folder, rows, partition_by, rows.schema)

    def _write(
        self,
        base_folder: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        schema: StructType,
        **options: str,
    ) -> Table:
        folder = f"{base_folder}/{uuid4().hex}"
        partition_exprs = {
            f"{_PARTITION_PREFIX}{level}": _folder_name_sql(col)
            for level, col in enumerate(partition_by)
        }
        if partition_exprs:
            columns = (f"`{name}`" for name in schema.names)
            rows = rows.selectExpr(
                *columns, *(f"{sql} AS {name}" for name, sql in partition_exprs.items())
            )
        rows.write.options(**options).parquet(
            self.path(folder), partitionBy=list(partition_exprs) or None
        )
        return Table(schema, (folder,))

    def write_many(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        values: Iterable[str],
        **options: str,
    ) -> dict[str, Table]:
        """Write one table per value of ``partition_col`` in a single job, omitting that column."""
        data_schema = StructType(
            [column for column in rows.schema if column.name != partition_col]
        )
        shared_table = self._write(
            f"{_SHARED_FOLDER}/{folder_name(name)}",
            rows,
            [partition_col],
            data_schema,
            **options,
        )
        return {value: self.part(shared_table, value) for value in values}

    def part(self, table: Table, *values: str) -> Table:
        """Prune a partitioned table to the partition identified by ``values``."""
        matched_folders = []
        for folder in table.folders:
            partition = f"{_get_write_folder(folder)}/{_partition_path(values)}"
            if f"{partition}/".startswith(f"{folder}/") and self.files.exists(
                self.path(partition)
            ):
                matched_folders.append(partition)
        return replace(table, folders=tuple(matched_folders))

    def without_parts(self, table: Table, values: Iterable[str]) -> Table:
        """Return the table without the given top-level partitions. No data is rewritten."""
        excluded = {_partition_path([value]) for value in values}
        partitions = []
        for folder in table.folders:
            if folder == _get_write_folder(folder):
                partitions += [
                    f"{folder}/{name}" for name in self.files.names(self.path(folder))
                ]
            else:
                partitions.append(folder)
        remaining = (path for path in partitions if path.split("/")[3] not in excluded)
        return replace(table, folders=tuple(remaining))

    def scan(self, table: Table) -> DataFrame:
        """Read all stored rows, including a keyed table's superseded rows and tombstones."""
        reader = self.spark.read.schema(table.stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self.path, table.folders))

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally semi-joined to the keys in ``matching``."""
        df = self.scan(table)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if table.has_changes:
            df = latest_changes(df, table.keys)
        return without_deleted(df) if table.keys else df

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. Delete them only while no job reads or writes."""
        referenced = {
            folder
            for namespace in self.namespaces()
            for table in namespace.tables.values()
            for folder in table.folders
        }
        partly_referenced = {
            _get_write_folder(folder) for folder in referenced
        } - referenced
        candidates = [
            f"{top_folder}/{table}/{write_id}"
            for top_folder in (*self.files.names(self.root), _SHARED_FOLDER)
            for table in self.files.names(self.path(top_folder))
            for write_id in self.files.names(self.path(f"{top_folder}/{table}"))
            if re.fullmatch(_WRITE_ID_PATTERN, write_id)
        ]
        candidates += [
            f"{folder}/{partition}"
            for folder in partly_referenced
            for partition in self.files.names(self.path(folder))
        ]
        return sorted(map(self.path, set(candidates) - referenced - partly_referenced))


class Namespace:
    """A set of tables committed together, plus ``marks``: metadata that tracks job progress.

    ``written``, ``appended`` and ``upserted`` each stage a new snapshot of one table, and
    :meth:`commit` publishes any number of them atomically. Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        if not re.fullmatch(_SAFE_NAME_PATTERN, name):
            raise ValueError(f"{name!r} cannot name a namespace")
        self.warehouse = warehouse
        self.name = name
        self.path = warehouse.path(name)
        self._state = warehouse.last_commit(name)

    @property
    def exists(self) -> bool:
        return self._state.version > 0

    @property
    def tables(self) -> Mapping[str, Table]:
        return self._state.tables

    @property
    def marks(self) -> Mapping[str, Any]:
        return self._state.marks

    def read(self, name: str, *part: str) -> DataFrame:
        """Read a table, or one of its partitions, excluding internal columns."""
        table = (
            self.warehouse.part(self.tables[name], *part) if part else self.tables[name]
        )
        internal_columns = [
            column for column in table.schema.names if column.startswith(HIDDEN_PREFIX)
        ]
        df = self.warehouse.read(table)
        return df.drop(*internal_columns) if internal_columns else df

    def read_or_empty(
        self, name: str, like: DataFrame, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it is missing."""
        return self.warehouse.read(
            self.tables.get(name) or Table(like.schema), matching
        )

    def written(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Stage an overwrite and return the uncommitted snapshot."""
        return self.warehouse.write(
            f"{self.name}/{folder_name(name)}", rows, partition_by
        )

    def appended(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Stage an append and return the uncommitted snapshot."""
        return self.extended(name, self.written(name, rows, partition_by), partition_by)

    def upserted(self, name: str, changes_df: DataFrame, keys: Sequence[str]) -> Table:
        """Stage an upsert on ``keys`` and return the uncommitted snapshot.

        Only the changes are written. A row with ``__deleted`` set to true is a tombstone for its key.
        """
        version = F.lit(self._state.version).cast("long")
        changelog = self.written(name, changes_df.withColumn(COMMIT_COLUMN, version))
        columns = [
            field
            for field in changelog.schema
            if field.name not in (COMMIT_COLUMN, DELETED_COLUMN)
        ]
        return self.extended(
            name, Table(StructType(columns), changelog.folders, tuple(keys))
        )

    def extended(
        self, name: str, staged: Table, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a snapshot with the already written ``staged`` folders added, compacting if needed."""
        existing_folders = self.tables[name].folders if name in self.tables else ()
        table = replace(staged, folders=existing_folders + staged.folders)
        return (
            table
            if len(table.folders) <= MAX_FOLDERS
            else self._merged(name, table, partition_by)
        )

    def _merged(self, name: str, table: Table, partition_by: Sequence[str]) -> Table:
        """Compact the table's most recent folders into one and return the new snapshot.

        Leading folders larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = [
            self.warehouse.files.size(self.warehouse.path(folder))
            for folder in table.folders
        ]
        num_skipped = 0
        while num_skipped < len(sizes) - 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        recent_df = self.warehouse.scan(
            replace(table, folders=table.folders[num_skipped:])
        )
        if table.keys:
            recent_df = latest_changes(recent_df, table.keys)
            recent_df = recent_df if num_skipped else without_deleted(recent_df)
        compacted = self.written(name, recent_df, partition_by)
        return replace(table, folders=table.folders[:num_skipped] + compacted.folders)

    def commit(
        self, tables: Mapping[str, Table | None], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit table snapshots. None drops a table; unlisted tables are unchanged."""
        merged = {
            name: table for name, table in {**self.tables, **tables}.items() if table
        }
        new_commit = Commit(
            self._state.version + 1, merged, {**self.marks, **(marks or {})}
        )
        self.warehouse.add_commit(self.name, new_commit)
        self._state = new_commit
        self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Sync the catalog views with the current tables if the namespace is served through SQL."""
        if database := self.marks.get(SERVED_AS):
            served_tables = {
                name: self._served(table) for name, table in self.tables.items()
            }
            sync_views(
                self.warehouse.spark, database, f"{self.path}/_databases", served_tables
            )

    def _served(self, table: Table) -> ServedTable:
        paths = [
            self.warehouse.path(folder)
            for folder in table.folders or [f"{self.name}/_empty"]
        ]
        if not table.folders:
            self.warehouse.files.make_folder(paths[0])
        source_sql = "{rows}"
        if table.keys:
            window_spec = (
                f"PARTITION BY {', '.join(table.keys)} ORDER BY {COMMIT_COLUMN} DESC"
            )
            source_sql = f"(SELECT *, row_number() OVER ({window_spec}) AS __place FROM {source_sql})"
            source_sql += f" WHERE __place = 1 AND {DELETED_COLUMN} IS NOT TRUE"
        columns = ", ".join(f"`{column.name}`" for column in table.columns)
        return ServedTable(
            table.stored_schema, paths, f"SELECT {columns} FROM {source_sql}"
        )

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite and commit one table, then read it back."""
        self.commit({name: self.written(name, rows, partition_by)})
        return self.read(name)
