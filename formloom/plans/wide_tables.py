"""Create, evolve and load each tenant's wide table.

Regardless of the number of tenants, a load parses the deliveries once, into an index of their fields
and ranks that later loads update incrementally. It then fetches only the current documents and
stages the typed rows partitioned by tenant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from formloom.config import AWARD, Product
from formloom.errors import InvalidInputError
from formloom.operators.deliveries import (
    NO_TENANT,
    current_and_rejected,
    fetch,
    indexed_definitions,
    is_rejected,
)
from formloom.operators.documents import parse_documents, rejection_reason
from formloom.operators.model import Field, TenantLayout, Model
from formloom.operators.wide import (
    column_for,
    conform_to_schema,
    has_unreadable_answer,
    expand_cells,
    upsert,
    with_cells,
)
from formloom.plans.delivery_index import update_index
from formloom.plans.parallel import run_in_parallel
from formloom.sources.across import common_columns, combine_tables
from formloom.sources.scratch import (
    SizedDataFrame,
    checkpoint,
    local_lookup,
    staging_folder,
)
from formloom.sources.tables import DELIVERY_COLUMNS
from formloom.sources.warehouse import Namespace, Table, Warehouse

# Lineage column identifying the delivery that a wide row came from.
SOURCE_COLUMN = StructField("__load_id", LongType())

_REJECTS_LAYOUT = TenantLayout(tenant_id=NO_TENANT, tenant_schema="", fields=())

ProgressCallback = Callable[[str, str], None]


def ignore_progress(step: str, tenant_schema: str) -> None:
    """Default no-op progress callback."""


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a tenant's upsert, and a checksum of the staged rows."""

    inserted: int = 0
    updated: int = 0
    kept: int = 0
    checksum: int | None = None


@dataclass(frozen=True)
class TenantLoad:
    """Load result for one tenant. Matched rows count as updated even if unchanged."""

    layout: TenantLayout
    is_new: bool
    columns_added: int
    rows: RowCounts


def digest(*inputs: object) -> str:
    """Return a fingerprint of a step's inputs, used to detect whether it has already run."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def load_marker_key(product: Product) -> str:
    """Return the marker key for the :func:`digest` of the last load in a tenant's namespace."""
    return f"{product.name}.loaded"


def control_namespace(warehouse: Warehouse, product: Product) -> Namespace:
    """Return the namespace that stores a product's run counter and exclusion reports."""
    return warehouse.namespace(f"CONTROL_{product.name.upper()}")


def next_run_number(control: Namespace) -> int:
    """Return the next run number. An interrupted run is not counted, so a retry reuses its number."""
    return control.marks.get("runs", 0) + 1


def ensure_wide_table(
    namespace: Namespace,
    product: Product,
    fields: Sequence[Field] = (),
    run_number: int = 0,
) -> int:
    """Create the namespace and its wide table if they do not exist, and append missing columns.

    No file is rewritten, and existing columns keep their type and comment. Returns the number of
    columns added.
    """
    existing = namespace.tables.get(product.wide_table)
    columns = existing.columns if existing else common_columns(product)
    if (
        tuple(column.name for column in columns[: len(product.common_names)])
        != product.common_names
    ):
        raise ValueError(
            f"{namespace.path}/{product.wide_table} has other common columns"
        )
    existing_names = {column.name.lower() for column in columns}
    new_columns = [
        column_for(f, added_in_run=run_number)
        for f in fields
        if f.name.lower() not in existing_names
    ]
    if new_columns or not existing:
        schema = StructType([*columns, *new_columns, SOURCE_COLUMN])
        namespace.commit(
            {product.wide_table: replace(existing or Table(schema), schema=schema)}
        )
    return len(new_columns)


def evolve_wide_tables(
    documents: DataFrame,
    warehouse: Warehouse,
    product: Product = AWARD,
    definitions: DataFrame | None = None,
) -> None:
    """Create or evolve each tenant's wide table to match its forms, without loading rows.

    Pass precomputed ``definitions`` to avoid parsing them from the documents.
    """
    control = control_namespace(warehouse, product)
    run_number = next_run_number(control)
    for layout in Model(documents, product, definitions).layouts():
        ensure_wide_table(
            warehouse.namespace(layout.tenant_schema),
            product,
            layout.fields,
            run_number,
        )
    control.commit({}, {"runs": run_number})


class StagedRows:
    """Current documents, typed and staged in one job, partitioned for per-tenant reads.

    Documents of tenants without a layout are excluded. ``extra_columns`` are passed through.
    """

    def __init__(
        self,
        documents: DataFrame,
        layouts: Sequence[TenantLayout],
        product: Product,
        folder: str,
        extra_columns: Sequence[Column | str] = (),
    ) -> None:
        self._product = product
        self._store = Warehouse(documents.sparkSession, folder)
        typed_rows = with_cells(
            documents,
            "tenant_id",
            {layout.tenant_id: layout.fields for layout in layouts},
        )
        rows = typed_rows.select(
            *product.common_names, "load_id", "cells", *extra_columns
        )
        # Rebalance to coalesce small tenants into few files and split large ones across tasks.
        self._table = self._store.write(
            "staged/rows", rows.hint("rebalance", "tenant_id"), ["tenant_id"]
        )

    def everything(self) -> DataFrame:
        return self._store.read(self._table)

    def has(self, tenant_id: str) -> bool:
        return bool(self._store.part(self._table, tenant_id).folders)

    def of(self, tenant_id: str) -> DataFrame:
        return self._store.read(self._store.part(self._table, tenant_id))

    def wide(
        self, layout: TenantLayout, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one tenant's rows with a named column per field."""
        passthrough = [
            *self._product.common_names,
            f"load_id AS {SOURCE_COLUMN.name}",
            *extra_columns,
        ]
        return expand_cells(self.of(layout.tenant_id), passthrough, layout.fields)


class Merge:
    """Matches incoming keys, with a ``checksum`` column, against existing tenant wide tables.

    A single join on just the key columns covers all tenants.
    """

    def __init__(
        self,
        incoming: DataFrame,
        warehouse: Warehouse,
        layouts: Sequence[TenantLayout],
        product: Product,
    ) -> None:
        self._product = product
        join_keys = ["tenant_id", product.id_column]
        tables = (
            warehouse.namespace(layout.tenant_schema).tables.get(product.wide_table)
            for layout in layouts
        )
        combined_table = combine_tables(
            filter(None, tables), common_columns(product, *join_keys)
        )
        tagged = incoming.selectExpr("tenant_id", "'staged' AS side", "checksum")
        if combined_table.folders:
            existing = warehouse.read(combined_table)
            self._unmatched = SizedDataFrame(
                existing.join(incoming, join_keys, "left_anti")
            )
            tagged = tagged.union(existing.selectExpr("tenant_id", "'stored'", "NULL"))
            tagged = tagged.union(
                self._unmatched.rows.selectExpr("tenant_id", "'kept'", "NULL")
            )
        count_exprs = (
            F.expr(f"count_if(side = '{side}')")
            for side in ("staged", "stored", "kept")
        )
        totals = (
            tagged.groupBy("tenant_id")
            .agg(*count_exprs, F.bit_xor("checksum"))
            .collect()
        )
        self._counts = {
            tenant_id: RowCounts(
                n_staged - (n_stored - n_kept), n_stored - n_kept, n_kept, checksum
            )
            for tenant_id, n_staged, n_stored, n_kept, checksum in totals
        }

    def counts(self, layout: TenantLayout) -> RowCounts:
        return self._counts.get(layout.tenant_id, RowCounts())

    def write(
        self,
        staged: StagedRows,
        namespace: Namespace,
        layout: TenantLayout,
        schema: StructType,
    ) -> Table:
        """Write a tenant's upserted wide table, with all columns cast to ``schema``."""
        name = self._product.wide_table
        key = self._product.id_column
        rows = conform_to_schema(staged.wide(layout), schema)
        counts = self.counts(layout)
        if counts.updated or counts.kept:
            existing = conform_to_schema(
                namespace.warehouse.read(namespace.tables[name]), schema
            )
            rows = upsert(
                existing,
                rows,
                key,
                self._unmatched_keys(layout) if counts.kept else None,
            )
        return replace(namespace.written(name, rows), schema=schema)

    def _unmatched_keys(self, layout: TenantLayout) -> DataFrame:
        tenant_rows = self._unmatched.rows.filter(
            F.col("tenant_id") == layout.tenant_id
        )
        return self._unmatched.side(tenant_rows.select(self._product.id_column))


def _filter_to_tenants(df: DataFrame, layouts: Sequence[TenantLayout]) -> DataFrame:
    tenant_ids = [(layout.tenant_id,) for layout in layouts]
    tenants = local_lookup(df.sparkSession, tenant_ids, "tenant_id string")
    return df.join(tenants, "tenant_id", "left_semi")


def _build_exclusion_reports(model: Model, staged: StagedRows) -> dict[str, DataFrame]:
    collisions = model.catalog.filter("refusal IS NULL AND clashes")
    rejected = staged.of(_REJECTS_LAYOUT.tenant_id).select(*DELIVERY_COLUMNS, "verdict")
    return {
        "rejected_deliveries": rejected.withColumn("reason", rejection_reason()),
        "refused_tenants": model.tenants.filter("refusal IS NOT NULL").union(
            model.oversized
        ),
        "clashing_fields": collisions.select(
            "tenant_id", "tenant_schema", "id", "sqlized_id"
        ),
    }


def _enforce_strict_build(
    control: Namespace, report_names: Iterable[str], staged: StagedRows
) -> None:
    violations = [name for name in report_names if not control.read(name).isEmpty()]
    if not staged.everything().filter("unreadable").isEmpty():
        violations.append("unreadable answers")
    if violations:
        raise InvalidInputError(
            f"a strict build found {', '.join(violations)}; see {control.path}"
        )


def load_wide_tables(
    raw: DataFrame,
    warehouse: Warehouse,
    product: Product = AWARD,
    *,
    strict: bool = False,
    progress: ProgressCallback = ignore_progress,
) -> list[TenantLoad]:
    """Upsert current documents into each tenant's wide table, creating or evolving it as needed.

    Rejected deliveries, refused tenants and colliding fields are first written to the product's
    control namespace. A ``strict`` load fails at that point if there are any, or if an answer cannot
    be cast to its type. A tenant whose rows and fields are unchanged since its last load is not
    rewritten, and only a strict load casts its answers again.
    """
    control = control_namespace(warehouse, product)
    run_number = next_run_number(control)
    marker_key = load_marker_key(product)
    index = update_index(raw, control, product)

    def discover_layouts() -> tuple[Model, list[TenantLayout]]:
        inferred_model = Model(
            parse_documents(raw, product), product, indexed_definitions(index)
        )
        return inferred_model, inferred_model.layouts()

    def select_delivery_keys() -> DataFrame:
        rows = current_and_rejected(index, product).filter(
            F.col("has_elements") | is_rejected()
        )
        return checkpoint(
            rows.select("tenant_id", product.id_column, "load_id", "checksum")
        )

    (model, layouts), delivery_keys = run_in_parallel(
        warehouse.spark, [discover_layouts, select_delivery_keys]
    )
    merge = Merge(
        _filter_to_tenants(delivery_keys, layouts), warehouse, layouts, product
    )

    def fingerprint(layout: TenantLayout) -> str:
        return digest(product, layout, merge.counts(layout).checksum)

    def is_stale(layout: TenantLayout) -> bool:
        counts = merge.counts(layout)
        markers = warehouse.namespace(layout.tenant_schema).marks
        return bool(counts.inserted or counts.updated) and markers.get(
            marker_key
        ) != fingerprint(layout)

    with staging_folder(warehouse.spark) as folder:
        unreadable = (has_unreadable_answer() if strict else F.lit(False)).alias(
            "unreadable"
        )
        extra_columns = ("sender", "loaded_at", "raw", "verdict", unreadable)
        stale_tenants = {layout.tenant_id for layout in layouts if is_stale(layout)}
        to_stage = [
            *(
                layout
                for layout in layouts
                if strict or layout.tenant_id in stale_tenants
            ),
            _REJECTS_LAYOUT,
        ]
        documents = fetch(raw, _filter_to_tenants(delivery_keys, to_stage), product)
        staged = StagedRows(documents, to_stage, product, folder, extra_columns)
        reports = _build_exclusion_reports(model, staged)
        writes = [
            partial(control.written, name, rows) for name, rows in reports.items()
        ]
        control.commit(
            dict(zip(reports, run_in_parallel(warehouse.spark, writes), strict=True))
        )
        if strict:
            _enforce_strict_build(control, reports, staged)

        def load_tenant(layout: TenantLayout) -> TenantLoad:
            namespace = warehouse.namespace(layout.tenant_schema)
            is_new = product.wide_table not in namespace.tables
            columns_added = ensure_wide_table(
                namespace, product, layout.fields, run_number
            )
            if layout.tenant_id in stale_tenants:
                schema = namespace.tables[product.wide_table].schema
                merged = merge.write(staged, namespace, layout, schema)
                namespace.commit(
                    {product.wide_table: merged}, {marker_key: fingerprint(layout)}
                )
                progress("upserted", layout.tenant_schema)
            return TenantLoad(layout, is_new, columns_added, merge.counts(layout))

        loads = run_in_parallel(
            warehouse.spark, [partial(load_tenant, layout) for layout in layouts]
        )
    control.commit({}, {"runs": run_number})
    return loads
