"""Award history reports: validity periods, snapshots, status transitions and version audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.config import AWARD, Product
from formloom.functions.awards import amount
from formloom.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from formloom.operators.documents import RANK_COLUMNS, deduplicate_deliveries
from formloom.operators.sequences import (
    BlockedWindow,
    numeric_block,
    running_max,
    running_min,
    running_sum,
)
from formloom.operators.versions import version_window, versions
from formloom.sources.scratch import as_lookup, checkpoint

MAX_VERSION = 10**15

# Number of salt buckets used to spread one version number's documents in a skewed join.
_NUM_SALTS = 1024


def _ranked_state() -> Column:
    """Build a struct of tracked attributes, rank columns first so ``max`` picks the top rank."""
    return F.struct(*RANK_COLUMNS, "tenant_id", "status_key", amount().alias("amount"))


def award_periods(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per period of unchanged tenant, status and amount.

    A version takes effect no earlier than the preceding ones, so periods never overlap even when
    save timestamps are out of order.
    """
    window = version_window()
    state = F.struct("tenant_id", "status_key", amount().alias("amount"))
    lagged = window.with_previous(versions(documents, state=state), "state", "before")
    numbered = window.with_running(
        lagged.withColumn("starts", ~F.col("state").eqNullSafe(F.col("before"))),
        number=running_sum(F.col("starts").cast("int")),
        effective=running_max(F.col("saved_at")),
    )
    # Also assign each period's first version to the previous period, to supply its valid_to.
    periods = F.expr(
        "explode(if(starts AND number > 1, array(number, number - 1), array(number)))"
    )
    in_period = F.col("period") == F.col("number")
    return (
        numbered.withColumn("period", periods)
        .groupBy("award_id", "period")
        .agg(
            F.max(
                F.when(
                    in_period & F.col("starts"),
                    F.struct("load_id", "state", "effective"),
                )
            ).alias("first"),
            F.count_if(in_period).alias("versions"),
            F.max(F.when(~in_period, F.col("effective"))).alias("valid_to"),
        )
        .selectExpr(
            "award_id",
            "int(period) AS period",
            "first.load_id",
            "first.state.*",
            "versions",
            "first.effective AS valid_from",
            "valid_to",
        )
    )


def awards_at(documents: DataFrame, as_of: datetime) -> DataFrame:
    """Return each award's state just before ``as_of``, both as known now and as known then."""
    cutoff = timestamp_ntz_literal(as_of)
    return (
        documents.filter(F.col("saved_at") < cutoff)
        .select("award_id", "loaded_at", _ranked_state().alias("state"))
        .groupBy("award_id")
        .agg(
            F.max("state").alias("actual"),
            F.max(F.when(F.col("loaded_at") < cutoff, F.col("state"))).alias("known"),
        )
        .selectExpr(
            "award_id",
            *(
                f"actual.{name}"
                for name in ("load_id", "tenant_id", "status_key", "amount")
            ),
            *(
                f"known.{name} AS known_{name}"
                for name in ("load_id", "status_key", "amount")
            ),
            "known IS NULL OR known.status_key IS DISTINCT FROM actual.status_key"
            " OR known.amount IS DISTINCT FROM actual.amount AS restated",
        )
    )


def month_end_totals(
    documents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return month-end award counts and amounts by tenant and status for each month in the range.

    Each award is reduced to one row per month in which it was saved. Awards with the same state
    over the same month range are pre-aggregated before the range is exploded into months.
    """
    start_month = F.lit(start_date.replace(day=1))
    end_month = F.lit(end_date.replace(day=1))
    month_window = Window.partitionBy("award_id").orderBy("since")
    range_totals = (
        documents.withColumn(
            "since", F.greatest(F.trunc("saved_at", "month"), start_month)
        )
        .filter(F.col("since") <= end_month)
        .select("award_id", "since", _ranked_state().alias("state"))
        .groupBy("award_id", "since")
        .agg(F.max("state").alias("state"))
        .select(
            "since",
            F.coalesce(
                F.add_months(F.lead("since").over(month_window), -1), end_month
            ).alias("until"),
            F.max("state").over(month_window).alias("state"),
        )
        .groupBy("state.tenant_id", "state.status_key", "since", "until")
        .agg(F.count("*").alias("awards"), F.sum("state.amount").alias("amount"))
    )
    return (
        range_totals.withColumn(
            "month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month", "tenant_id", "status_key")
        .agg(F.sum("awards").alias("awards"), F.sum("amount").alias("total_amount"))
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, group_sizes: DataFrame
) -> DataFrame:
    """Add the exact ``median`` of a column to ``group_sizes``, whose ``size`` is the row count.

    Spark's built-in median collects a group's values in one task. This counts rows per value
    instead, and locates the median with a running total over blocks of values.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .count()
        .withColumn("block", numeric_block(F.col(value_col)))
    )
    cumulative_counts = BlockedWindow(
        tuple(group_cols), value_col, "block"
    ).with_running(value_counts, through=running_sum(F.col("count")))
    return (
        cumulative_counts.join(as_lookup(group_sizes), list(group_cols))
        .filter("2 * through >= size AND 2 * (through - count) <= size")
        .groupBy(*group_sizes.columns)
        .agg(F.avg(value_col).alias("median"))
    )


def status_moves(documents: DataFrame) -> DataFrame:
    """Count status transitions, with the median and maximum days spent in the previous status."""
    window = version_window()
    versions_with_status = versions(documents).filter("status_key IS NOT NULL")
    status_changes = window.with_previous(
        versions_with_status, "status_key", "from_status"
    ).filter("from_status IS DISTINCT FROM status_key")
    seconds_in_status = F.greatest(
        seconds_between(F.col("entered"), F.col("saved_at")), F.lit(0)
    )
    transition_key = ("tenant_id", "from_status", "to_status")
    transitions = checkpoint(
        window.with_previous(status_changes, "saved_at", "entered")
        .filter("from_status IS NOT NULL")
        .withColumnRenamed("status_key", "to_status")
        .select(*transition_key, "award_id", seconds_in_status.alias("seconds"))
    )
    transition_stats = transitions.groupBy(*transition_key).agg(
        F.count("*").alias("size"),
        F.count_distinct("award_id").alias("awards"),
        F.max("seconds").alias("longest"),
    )
    return exact_median(
        transitions, transition_key, "seconds", transition_stats
    ).selectExpr(
        *transition_key,
        "size AS transitions",
        "awards",
        f"double(median) / {SECONDS_PER_DAY} AS median_days",
        f"double(longest) / {SECONDS_PER_DAY} AS max_days",
    )


def audit_versions(documents: DataFrame, product: Product = AWARD) -> DataFrame:
    """Count the unnumbered, resent, missing, conflicting and out-of-order versions of each id."""
    id_col = product.id_column
    version_number = F.regexp_substr("version", F.lit(r"^\d{1,16}\z")).cast("bigint")
    deliveries = checkpoint(
        deduplicate_deliveries(
            documents,
            id_col,
            "loaded_at",
            F.when(version_number <= MAX_VERSION, version_number).alias("number"),
            F.unhex(F.sha2("raw", 256)).alias("content"),
        ).withColumn("salt", F.pmod(F.hash("load_id"), F.lit(_NUM_SALTS)))
    )
    # Identical payloads have the same version number, so distinct payloads can be counted per version.
    version_stats = checkpoint(
        deliveries.groupBy(id_col, "number").agg(
            F.count("*").alias("documents"),
            F.count_distinct("content").alias("texts"),
            F.min("loaded_at").alias("first_loaded"),
            F.collect_set("salt").alias("salts"),
        )
    )
    desc_window = BlockedWindow((id_col,), "number", "block", descending=True)
    numbered = version_stats.filter("number IS NOT NULL").withColumn(
        "block", numeric_block(F.col("number"))
    )
    earliest_loads = desc_window.with_running(
        numbered, from_here=running_min(F.col("first_loaded"))
    )
    superseded_times = desc_window.with_previous(
        earliest_loads, "from_here", "overtaken_at"
    ).select(id_col, "number", "overtaken_at", F.explode("salts").alias("salt"))
    late_arrivals = (
        deliveries.join(superseded_times, [id_col, "number", "salt"])
        .filter("loaded_at > overtaken_at")
        .selectExpr(id_col, "true AS overtaken")
    )
    return (
        version_stats.unionByName(late_arrivals, allowMissingColumns=True)
        .groupBy(id_col)
        .agg(
            F.sum("documents").alias("documents"),
            F.expr("sum(if(number IS NULL, documents, 0))").alias("unnumbered"),
            F.expr("sum(documents - texts)").alias("resent"),
            F.max("number").alias("max_version"),
            F.expr("coalesce(max(number) - min(number) + 1 - count(number), 0)").alias(
                "missing"
            ),
            F.expr("count_if(number IS NOT NULL AND texts > 1)").alias("conflicts"),
            F.count("overtaken").alias("out_of_order"),
        )
    )
