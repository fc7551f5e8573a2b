"""Update stored tables incrementally, writing only what changed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.operators.documents import RANK_COLUMNS, current, rank
from formloom.operators.model import Model
from formloom.operators.star import bridge_items
from formloom.plans.parallel import run_in_parallel
from formloom.sources.scratch import SizedDataFrame, checkpoint
from formloom.sources.tables import DELIVERY_COLUMNS
from formloom.sources.warehouse import DELETED_COLUMN, Namespace

CURRENT_DOCUMENTS = "current_documents"
BRIDGE_CONTENTS = "bridge_contents"

_FIELDS_TABLE = "bridge_fields"
_SOURCES_TABLE = "bridge_sources"
_FIELD_KEY = ["tenant_schema", "field"]


def find_rows_to_upsert(
    batch: DataFrame,
    namespace: Namespace,
    table: str,
    product: Product,
    *stored_columns: str,
) -> DataFrame:
    """Return the rows of a batch (one per id) that are new or outrank the stored row for their id.

    ``replaces`` holds that stored row's rank and ``stored_columns``. The ids of a small batch are
    broadcast, so a few columns of the table are scanned but the table is not shuffled.
    """
    key = list(product.identity)
    incoming = SizedDataFrame(batch, key)
    stored = namespace.read_or_empty(table, like=batch, matching=incoming.side())
    replaces = F.struct(rank().alias("rank"), *stored_columns).alias("replaces")
    joined = incoming.rows.join(stored.select(*key, replaces), key, "left")
    return joined.filter(F.isnull("replaces") | (rank() > F.col("replaces.rank")))


def merge_current(
    documents: DataFrame, namespace: Namespace, batch_id: int, product: Product = AWARD
) -> None:
    """Upsert a batch into the table of full current documents, without reading any other data.

    A stored row is only replaced by a higher-ranked one, so late and replayed batches are safe.
    Each row records the first and last batch that wrote it, and its write count.
    """
    columns = dict.fromkeys(
        [*product.identity, "tenant_id", *DELIVERY_COLUMNS, *RANK_COLUMNS]
    )
    batch_col = F.lit(batch_id)
    latest = current(documents, product).select(*columns)
    latest = latest.withColumns(
        {"first_batch": batch_col, "last_batch": batch_col, "writes": F.lit(1)}
    )
    upserts = find_rows_to_upsert(
        latest, namespace, CURRENT_DOCUMENTS, product, "first_batch", "writes"
    )
    changes = upserts.withColumns(
        {
            "first_batch": F.coalesce("replaces.first_batch", batch_col),
            "writes": F.coalesce("replaces.writes", F.lit(0)) + 1,
        }
    )
    merged = namespace.upserted(
        CURRENT_DOCUMENTS, changes.drop("replaces"), product.identity
    )
    namespace.commit({CURRENT_DOCUMENTS: merged})


def _diff_against_stored(
    namespace: Namespace,
    table: str,
    expected: DataFrame,
    key: list[str],
    value_col: str,
) -> SizedDataFrame:
    """Return rows whose ``value_col`` differs from the stored value, with NULL for deleted keys."""
    stored = namespace.read_or_empty(table, like=expected).select(
        *key, F.col(value_col).alias("before")
    )
    joined = expected.join(stored, key, "full")
    return SizedDataFrame(joined.filter(f"NOT {value_col} <=> before").drop("before"))


class _BridgeScope:
    """The subset of the stored bridges that may have changed.

    Covers documents whose source delivery changed, and fields that were added, removed or remapped
    to a different id.
    """

    def __init__(self, model: Model, namespace: Namespace) -> None:
        self._model, self._namespace = model, namespace
        self.document = ["tenant_schema", model.product.id_column]
        self.item = [*_FIELD_KEY, model.product.id_column, "value"]
        self.fields = model.bridges.selectExpr(
            "tenant_schema", "sqlized_id AS field", "id"
        )
        tenants = model.side(
            model.bridges.select("sqlized_tenant_id", "tenant_schema").distinct()
        )
        self._sources = checkpoint(
            current(model.documents, model.product)
            .filter("has_elements")
            .join(tenants, "sqlized_tenant_id")
            .select(*self.document, "load_id")
        )
        self.saved = _diff_against_stored(
            namespace, _SOURCES_TABLE, self._sources, self.document, "load_id"
        )
        self._edited = _diff_against_stored(
            namespace, _FIELDS_TABLE, self.fields, _FIELD_KEY, "id"
        )

    def _items(self, deliveries: SizedDataFrame, bridges: DataFrame) -> DataFrame:
        """Return the bridge items for ``deliveries``. Spark pushes the semi join below parsing."""
        documents = self._model.documents.join(deliveries.side(), "load_id", "semi")
        items = bridge_items(self._model.over(documents), bridges)
        return items.selectExpr(*self.item, "1L AS copies")

    def _not_saved_again(self, df: DataFrame) -> DataFrame:
        return df.join(self.saved.side(), self.document, "anti")

    def wanted_items(self) -> DataFrame:
        items = self._items(self.saved, self._model.bridges)
        if not self._edited.size:
            return items
        added_bridges = self._model.bridges.join(
            self._edited.side(), ["tenant_schema", "id"], "semi"
        )
        affected = self._sources.join(
            self._model.side(added_bridges), "tenant_schema", "semi"
        )
        backfill_deliveries = SizedDataFrame(
            self._not_saved_again(affected).select("load_id")
        )
        return items.union(self._items(backfill_deliveries, added_bridges))

    def stored_items(self, like: DataFrame) -> DataFrame:
        read = partial(self._namespace.read_or_empty, BRIDGE_CONTENTS, like)
        items = read(self.saved.side().select(self.document))
        if not self._edited.size:
            return items
        return items.unionByName(
            self._not_saved_again(read(self._edited.side().select(_FIELD_KEY)))
        )


def refresh_bridge_contents(model: Model, namespace: Namespace) -> DataFrame:
    """Incrementally sync the stored bridge items with a model and return the diff.

    The table has one row per distinct item, with its count in ``copies``. The bridge fields and
    each document's source delivery are also stored for change detection, so only changed data is
    exploded, shuffled and compared.
    """
    scope = _BridgeScope(model, namespace)
    key, expected = scope.item, scope.wanted_items()
    diff = checkpoint(
        scope.stored_items(like=expected)
        .selectExpr(*key, "copies AS before", "0L AS after")
        .union(expected.selectExpr(*key, "0L", "copies"))
        .groupBy(*key)
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
        .filter("rows_before != rows_after")
    )
    item_changes = diff.selectExpr(
        *key, "rows_after AS copies", f"rows_after = 0 AS {DELETED_COLUMN}"
    )
    source_changes = scope.saved.rows.withColumn(DELETED_COLUMN, F.isnull("load_id"))
    writes = {
        BRIDGE_CONTENTS: partial(
            namespace.upserted, BRIDGE_CONTENTS, item_changes, key
        ),
        _SOURCES_TABLE: partial(
            namespace.upserted, _SOURCES_TABLE, source_changes, scope.document
        ),
        _FIELDS_TABLE: partial(namespace.written, _FIELDS_TABLE, scope.fields),
    }
    tables = run_in_parallel(namespace.warehouse.spark, writes.values())
    namespace.commit(dict(zip(writes, tables, strict=True)))
    return diff
