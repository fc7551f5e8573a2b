"""Metrics for the served tenant models, queried only by their SQL names, as analysts would."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.config import AWARD
from formloom.functions.awards import SPONSOR
from formloom.plans.parallel import run_in_parallel
from formloom.sources.across import union_all
from formloom.sources.tables import local_table

_TABLE_STATS_SCHEMA = (
    "tenant_schema string, wide_columns int, bridge_tables long, fact_columns int"
)
_KEYS_SCHEMA = (
    "tenant_schema string, group_key string, is_fact boolean, update_date timestamp_ntz"
)


def _inspect_tenant(
    spark: SparkSession, tenant_schema: str, database: str
) -> tuple[tuple, DataFrame]:
    """Return a tenant's table stats and the sponsor group keys of its fact and bridge tables."""
    views = spark.sql(
        f"SHOW VIEWS IN `{database}` LIKE '{AWARD.bridge_prefix}*'"
    ).collect()
    bridges = [view.viewName for view in views if not view.isTemporary]
    wide, fact = (
        f"`{database}`.{name}" for name in (AWARD.wide_table, AWARD.fact_table)
    )
    fact_columns = spark.table(fact).columns
    key_col = f"{SPONSOR}_group_key"
    if key_col in fact_columns and AWARD.bridge_table(SPONSOR) in bridges:
        keys_query = f"""SELECT :tenant, string({key_col}), true, update_date FROM {fact} UNION ALL
            SELECT :tenant, {key_col}, false, NULL FROM `{database}`.{AWARD.bridge_table(SPONSOR)}"""
    else:
        keys_query = f"SELECT :tenant, string(NULL), true, update_date FROM {fact}"
    stats = (
        tenant_schema,
        len(spark.table(wide).columns),
        len(bridges),
        len(fact_columns),
    )
    return stats, spark.sql(keys_query, {"tenant": tenant_schema})


def served_table_metrics(
    spark: SparkSession, tenant_databases: Mapping[str, str]
) -> DataFrame:
    """Count the columns, tables, rows and sponsored awards in each tenant's database.

    Facts are matched to bridges in a single aggregation over all tenants, avoiding per-tenant joins.
    """
    results = run_in_parallel(
        spark,
        [
            partial(_inspect_tenant, spark, *tenant)
            for tenant in tenant_databases.items()
        ],
    )
    counts = (
        union_all(
            [local_table(spark, [], _KEYS_SCHEMA), *(keys for _, keys in results)]
        )
        .groupBy("tenant_schema", "group_key")
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.bool_or(~F.col("is_fact")).alias("joins"),
            F.max("update_date").alias("update_date"),
        )
        .groupBy("tenant_schema")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.max("update_date").alias("last_update"),
            F.sum(F.when(F.col("joins"), F.col("facts"))).alias("sponsored"),
        )
    )
    table_stats = local_table(
        spark, [stats for stats, _ in results], _TABLE_STATS_SCHEMA
    )
    return table_stats.join(counts, "tenant_schema", "left").fillna(0)
