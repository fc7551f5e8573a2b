"""Tenant activity metrics by period and subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.operators.documents import deduplicate_deliveries
from formloom.reports.profiles import SKETCH_BITS


def saves_by_subscription(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Count documents and awards per tenant, month and subscription in effect at save time.

    Documents are range-joined to validity intervals built from the subscription changes, which avoids
    sorting each tenant's documents. Spark broadcasts the intervals if their table is small.
    """
    tenant_window = Window.partitionBy("tenant_id").orderBy("changed_at", "change_id")
    intervals = history.select(
        F.col("tenant_id").alias("subscriber"),
        F.col("changed_at").alias("since"),
        F.lead("changed_at").over(tenant_window).alias("until"),
        "status",
        "tier",
    )
    join_condition = "subscriber = tenant_id AND since <= saved_at AND (until IS NULL OR saved_at < until)"
    return (
        deduplicate_deliveries(documents, "tenant_id", "award_id", "saved_at")
        .join(intervals, F.expr(join_condition), "left")
        .groupBy(
            "tenant_id",
            F.trunc("saved_at", "month").alias("month"),
            F.isnotnull("since").alias("covered"),
            "status",
            "tier",
        )
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("award_id").alias("awards"),
        )
    )


def monthly_summaries(documents: DataFrame) -> DataFrame:
    """Return the document count and an HLL sketch of saved award ids per tenant and month."""
    return (
        deduplicate_deliveries(
            documents,
            "tenant_id",
            "award_id",
            F.trunc("saved_at", "month").alias("month"),
        )
        .groupBy("tenant_id", "month")
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg("award_id", SKETCH_BITS).alias("sketch"),
        )
    )


def edited_awards(summaries: DataFrame) -> DataFrame:
    """Roll up summaries to document and approximate distinct award counts by month, quarter and year."""
    return (
        summaries.withColumn("grain", F.explode(F.lit(["month", "quarter", "year"])))
        .groupBy(
            "tenant_id", "grain", F.expr("trunc(month, grain)").alias("period_start")
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("awards"),
        )
    )
