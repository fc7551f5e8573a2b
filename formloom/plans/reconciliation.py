"""Reconcile deliveries, answers and amounts between the raw feed and the tenant models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD, SPARK_TYPES
from formloom.functions.awards import amount
from formloom.operators.documents import (
    RANK_COLUMNS,
    latest_per_group,
    is_accepted,
    deduplicate_deliveries,
    parse_deliveries,
)
from formloom.operators.tenants import tenant_directory
from formloom.plans.wide_tables import control_namespace
from formloom.sources.across import union_all
from formloom.sources.scratch import as_lookup, scratch_table
from formloom.sources.tables import local_table
from formloom.sources.warehouse import Namespace, Warehouse

_AMOUNT_COLUMN = "total_amount"
_STORED_METRICS_SCHEMA = (
    "tenant_id string, fact_rows long, stored_cells long, fact_amount decimal(38,0)"
)


def classify_deliveries(raw: DataFrame) -> DataFrame:
    """Return the ``tenant_id``, status, ``answers`` count and ``amount`` for each ``load_id``.

    The status column, ``fate``, is the first of these that applies: ``rejected``; ``superseded``
    within its tenant; ``other_tenant``, if another tenant's document with the same id ranks higher;
    ``tenant_refused``; ``no_elements``; ``published``. The JSON is parsed once, and the latest
    records are joined back on their unique ``load_id``, so a huge award history causes no skew.
    """
    columns = {
        name: F.col(name)
        for name in ("tenant_id", "award_id", *RANK_COLUMNS[:-1], "has_elements")
    }
    columns |= {"answers": F.size("answers"), "amount": amount()}
    accepted_values = (
        F.when(is_accepted(), value).alias(name) for name, value in columns.items()
    )
    deliveries = scratch_table(
        deduplicate_deliveries(parse_deliveries(raw), *accepted_values)
    )
    documents = deliveries.filter("tenant_id IS NOT NULL")
    latest = latest_per_group(documents, ["tenant_id", "award_id"])
    current = latest_per_group(latest, AWARD.identity)
    status = (
        F.when(F.isnull("tenant_id"), "rejected")
        .when(F.isnull("is_latest"), "superseded")
        .when(F.isnull("is_current"), "other_tenant")
        .when(F.isnotnull("refusal"), "tenant_refused")
        .when(~F.col("has_elements"), "no_elements")
        .otherwise("published")
    )
    return (
        deliveries.join(
            latest.selectExpr("load_id", "true AS is_latest"), "load_id", "left"
        )
        .join(current.selectExpr("load_id", "true AS is_current"), "load_id", "left")
        .join(as_lookup(tenant_directory(documents)), "tenant_id", "left")
        .select("load_id", "tenant_id", status.alias("fate"), "answers", "amount")
        .fillna({"answers": 0})
    )


def _stored_row_metrics(namespace: Namespace) -> DataFrame:
    """Return per-row reconciliation metrics for a tenant's wide and fact tables."""
    wide, fact = map(namespace.read, (AWARD.wide_table, AWARD.fact_table))
    non_null_flags = ", ".join(
        f"isnotnull(`{name}`)" for name in wide.columns[len(AWARD.common_names) :]
    )
    types = {column.name: column.dataType for column in fact.schema}
    amount_expr = (
        _AMOUNT_COLUMN if types.get(_AMOUNT_COLUMN) == SPARK_TYPES["number"] else "NULL"
    )
    non_null_count = (
        f"size(array_remove(array({non_null_flags})::array<boolean>, false))"
    )
    return fact.selectExpr("tenant_id", "1", "0", amount_expr).union(
        wide.selectExpr("tenant_id", "0", non_null_count, "NULL")
    )


def reconcile(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the output of :func:`classify_deliveries` and aggregate it by tenant and ``fate``.

    The ``published`` totals also include the actual row count, non-null cell count and amount from
    the tenant's tables. Those tables are not modified.
    """
    audit = warehouse.namespace(f"{control_namespace(warehouse, AWARD).name}_AUDIT")
    classified = audit.publish("delivery_fates", classify_deliveries(raw))
    expected = classified.groupBy("tenant_id", "fate").agg(
        F.count("*").alias("deliveries"),
        F.sum("answers").alias("answers"),
        F.sum("amount").alias("source_amount"),
    )
    empty_df = local_table(warehouse.spark, [], _STORED_METRICS_SCHEMA)
    actual = (
        union_all(
            [
                empty_df,
                *map(
                    _stored_row_metrics, warehouse.namespaces(having=AWARD.fact_table)
                ),
            ]
        )
        .groupBy("tenant_id")
        .agg(*(F.sum(name).alias(name) for name in empty_df.columns[1:]))
    )
    published = actual.withColumn("fate", F.lit("published"))
    return expected.join(published, ["tenant_id", "fate"], "left")
