"""Data model inferred from a set of documents: tenants, fields, rows and cells."""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.casts import typed_cell
from formloom.operators.catalog import find_definitions, resolve_definitions
from formloom.operators.documents import current_full_documents
from formloom.sources.scratch import SizedDataFrame

# Practical limit on columns per table. A form that generates new element ids for every document
# quickly exceeds it, and its tenant is then excluded so it cannot block other tenants' builds.
MAX_FIELDS = 20_000


@dataclass(frozen=True)
class Field:
    """Column definition for a form field: its column name, source element id and type."""

    name: str
    element_id: str
    column_type: str
    is_bridge: bool = False
    comment: str | None = None
    lookup_type: str | None = None


@dataclass(frozen=True)
class TenantLayout:
    """Column definitions for one tenant, sorted by name."""

    tenant_id: str
    tenant_schema: str
    fields: tuple[Field, ...]

    @property
    def bridges(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.is_bridge)

    @property
    def lookups(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.lookup_type)


@cache
def _typed_answer() -> Column:
    return typed_cell(F.col("answer"), F.col("column_type"))


class Model:
    """Documents and their field catalog, which is computed once at construction.

    Rejected tenants and fields with name collisions appear in ``catalog`` but get no tables or
    columns. Pass precomputed ``definitions`` to avoid scanning the documents for them.
    """

    def __init__(
        self,
        documents: DataFrame,
        product: Product = AWARD,
        definitions: DataFrame | None = None,
    ) -> None:
        self.documents = documents
        self.product = product
        if definitions is None:
            definitions = find_definitions(documents, product)
        self._resolved = SizedDataFrame(resolve_definitions(definitions, product))

    @property
    def tenants(self) -> DataFrame:
        """All tenant ids, with their namespace and rejection reason (``refusal``), if any."""
        tenant_rows = self._resolved.rows.filter("id IS NULL")
        return tenant_rows.select(
            "tenant_id", "sqlized_tenant_id", "tenant_schema", "refusal"
        )

    @property
    def catalog(self) -> DataFrame:
        """All fields across all tenants."""
        return self._resolved.rows.filter("id IS NOT NULL")

    @property
    def fields(self) -> DataFrame:
        """Fields that are materialized as columns."""
        return self.catalog.filter("refusal IS NULL AND NOT clashes")

    @property
    def bridges(self) -> DataFrame:
        """Fields that require a bridge table."""
        return self.fields.filter("is_bridge")

    @property
    def oversized(self) -> DataFrame:
        """Tenants excluded only for exceeding ``MAX_FIELDS``, in the same schema as ``tenants``."""
        tenant_cols = "tenant_id", "sqlized_tenant_id", "tenant_schema"
        field_counts = (
            self.catalog.filter("refusal IS NULL").groupBy(*tenant_cols).count()
        )
        oversized_tenants = field_counts.filter(F.col("count") > MAX_FIELDS)
        return oversized_tenants.selectExpr(
            *tenant_cols, "'too_many_fields' AS refusal"
        )

    def over(self, documents: DataFrame) -> Model:
        """Return a copy of this model for a subset of its documents, reusing the catalog."""
        subset_model = copy(self)
        subset_model.documents = documents
        return subset_model

    def rows(self) -> DataFrame:
        """Return the current documents that have form elements."""
        return current_full_documents(self.documents, self.product).filter(
            "has_elements"
        )

    def side(self, df: DataFrame) -> DataFrame:
        """Mark a catalog-derived DataFrame for a broadcast join if the catalog is small."""
        return self._resolved.side(df)

    def _lookup(self, fields: DataFrame) -> DataFrame:
        columns = (
            "sqlized_tenant_id",
            "tenant_schema",
            "sqlized_id",
            "id",
            "column_type",
        )
        return self.side(fields.select(*columns))

    def answered_cells(self, fields: DataFrame) -> DataFrame:
        """Return one row per current ``answer`` to any of ``fields``, with its typed ``cell``."""
        return (
            self.rows()
            .select("*", F.explode("answers").alias("id", "answer"))
            .join(self._lookup(fields), ["sqlized_tenant_id", "id"])
            .withColumn("cell", _typed_answer())
        )

    def all_cells(self, fields: DataFrame, **columns: Column) -> DataFrame:
        """Like :meth:`answered_cells`, but also include a row for each unanswered field."""
        return (
            self.rows()
            .withColumns(columns)
            .join(self._lookup(fields), "sqlized_tenant_id")
            .withColumn("answer", F.try_element_at("answers", "id"))
            .withColumn("cell", _typed_answer())
        )

    def layouts(self) -> list[TenantLayout]:
        """Collect table definitions for tenants with fields, unless rejected or oversized."""
        field = "struct(sqlized_id, id, column_type, is_bridge, nullif(comment, ''), lookup_type)"
        tenants = (
            self.catalog.filter("refusal IS NULL")
            .withColumn(
                "fields", F.count("*").over(Window.partitionBy("tenant_schema"))
            )
            .filter(F.col("fields") <= MAX_FIELDS)
            .groupBy("tenant_id", "tenant_schema")
            .agg(F.expr(f"sort_array(collect_list(if(clashes, NULL, {field})))"))
        )
        layouts = (
            TenantLayout(tenant_id, schema, tuple(Field(*field) for field in fields))
            for tenant_id, schema, fields in tenants.toLocalIterator(
                prefetchPartitions=True
            )
        )
        return sorted(layouts, key=lambda layout: layout.tenant_id)
