"""Jobs that build, refresh and repair the tenant models."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formloom.config import AWARD, PROPOSAL, type_name
from formloom.errors import RunStopped
from formloom.jobs.inputs import (
    LAST_RUN,
    award_model,
    deliveries,
    documents,
    open_warehouse,
)
from formloom.operators.deliveries import indexed_definitions
from formloom.plans.build import build_models, model_table_sizes, run_report
from formloom.plans.delivery_index import update_index
from formloom.plans.lookup_stars import publish_lookups, read_lookup_stars
from formloom.plans.maintenance import prune_stale_rows, retype_columns
from formloom.plans.provisioning import provision, provisioning_actions
from formloom.plans.reconciliation import reconcile
from formloom.plans.star_tables import (
    audit_published,
    publish_star_tables,
    read_bridges,
)
from formloom.plans.wide_tables import (
    control_namespace,
    evolve_wide_tables,
    load_wide_tables,
    next_run_number,
)
from formloom.reports.drift import pending_changes
from formloom.reports.served import served_table_metrics
from formloom.sources.across import (
    common_columns,
    read_with_table_names,
    union_all,
    unpivot_tables,
)
from formloom.sources.listings import list_columns, list_schemas
from formloom.sources.scratch import checkpoint
from formloom.sources.tables import local_table, read_table
from formloom.sources.warehouse import SERVED_AS, Warehouse


def _ensure_last_run_warehouse(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    last_run: datetime,
    run: Callable[[DataFrame, Warehouse], object],
) -> Warehouse:
    """Open the warehouse, seeding it with ``run`` as of ``last_run`` if it has no wide tables."""
    warehouse = open_warehouse(spark, store)
    if not warehouse.namespaces(having=AWARD.wide_table):
        run(deliveries(spark, data_dir, before=last_run), warehouse)
    return warehouse


def build_tenant_models(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build every tenant's wide, fact and bridge tables for awards, and return their sizes."""
    warehouse = open_warehouse(spark, store)
    build_models(deliveries(spark, data_dir), warehouse, AWARD)
    return model_table_sizes(warehouse, AWARD)


def build_proposal_models(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build every tenant's proposal models, leaving other products' tables unchanged."""
    warehouse = open_warehouse(spark, store)
    build_models(deliveries(spark, data_dir, PROPOSAL), warehouse, PROPOSAL)
    return model_table_sizes(warehouse, PROPOSAL)


def refresh_tenant_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Refresh the models from the last run and report the changes per tenant."""
    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, build_models
    )
    return run_report(warehouse, build_models(deliveries(spark, data_dir), warehouse))


def resume_tenant_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Simulate recovery: abort a refresh after its first upsert, rerun it and return fact rows."""

    def abort_run(step: str, tenant_schema: str) -> None:
        raise RunStopped(f"stopped once {tenant_schema} was {step}")

    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, build_models
    )
    with suppress(RunStopped):
        build_models(deliveries(spark, data_dir), warehouse, progress=abort_run)

    reopened = Warehouse(spark, warehouse.root)
    build_models(deliveries(spark, data_dir), reopened)
    fact = AWARD.fact_table
    output_cols = ("award_id", "award_key", "update_date", "status_key")
    fact_tables = {
        (ns.name, fact): ns.tables[fact] for ns in reopened.namespaces(having=fact)
    }
    facts_df = read_with_table_names(
        reopened, fact_tables, common_columns(AWARD, *output_cols)
    )
    return facts_df.select("tenant_schema", *output_cols)


def serve_tenant_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
    prefix: str = "",
) -> DataFrame:
    """Build and refresh the models, expose them to SQL, and return table metrics for each run.

    The initial build is skipped if the store already contains models.
    """
    warehouse = open_warehouse(spark, store)

    def build_and_report(before: datetime | None) -> DataFrame:
        run_id = next_run_number(control_namespace(warehouse, AWARD))
        build_models(
            deliveries(spark, data_dir, before=before), warehouse, serve=prefix
        )
        namespaces = warehouse.namespaces(having=AWARD.fact_table)
        databases = {
            ns.name: ns.marks[SERVED_AS] for ns in namespaces if SERVED_AS in ns.marks
        }
        return checkpoint(
            served_table_metrics(spark, databases).selectExpr(f"{run_id} AS run", "*")
        )

    cutoffs = (
        [None] if warehouse.namespaces(having=AWARD.wide_table) else [last_run, None]
    )
    return union_all([build_and_report(cutoff) for cutoff in cutoffs])


def publish_lookup_stars(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish facts, lookup bridges and dimensions (sponsor, unit, etc.), and return their join."""
    warehouse = open_warehouse(spark, store)
    layouts = [
        load.layout for load in load_wide_tables(deliveries(spark, data_dir), warehouse)
    ]
    publish_star_tables(warehouse, layouts, split=None)
    sponsors, units = (
        read_table(spark, data_dir, name) for name in ("sponsors", "org_units")
    )
    sponsor_df = sponsors.selectExpr("NULL", "'sponsor'", "sponsor_id", "sponsor_name")
    unit_df = units.selectExpr("tenant_id", "'unit'", "unit_id", "unit_name")
    lookup_df = sponsor_df.union(unit_df).toDF(
        "tenant_id", "lookup_type", "reference", "name"
    )
    publish_lookups(warehouse, layouts, lookup_df)
    return read_lookup_stars(warehouse)


def reconcile_tenant_models(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the models and reconcile deliveries, answers and amounts per tenant."""
    warehouse = open_warehouse(spark, store)
    build_models(deliveries(spark, data_dir), warehouse)
    return reconcile(deliveries(spark, data_dir), warehouse)


def provision_tenants(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate tenant names and create namespaces and wide tables missing from the listings."""
    listings = (
        read_table(spark, data_dir, f"warehouse_{kind}")
        for kind in ("schemas", "columns")
    )
    actions = provisioning_actions(documents(spark, data_dir), *listings)
    return provision(actions, open_warehouse(spark, store))


def preview_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Dry-run a refresh: list each tenant's pending additions without modifying the store."""
    warehouse = open_warehouse(spark, store)
    if not store:
        evolve_wide_tables(documents(spark, data_dir, before=last_run), warehouse)
    return pending_changes(
        award_model(spark, data_dir), list_schemas(warehouse), list_columns(warehouse)
    )


def evolve_wide_schemas(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Add columns for new fields to the last run's wide tables, and list all columns."""
    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, load_wide_tables
    )
    index = update_index(
        deliveries(spark, data_dir), control_namespace(warehouse, AWARD)
    )
    evolve_wide_tables(
        documents(spark, data_dir), warehouse, AWARD, indexed_definitions(index)
    )
    columns = [
        (
            ns.name,
            c.name,
            position,
            type_name(c.dataType),
            c.metadata.get("comment"),
            run_id,
        )
        for ns in warehouse.namespaces(having=AWARD.wide_table)
        for position, c in enumerate(ns.tables[AWARD.wide_table].columns, start=1)
        if (run_id := c.metadata.get("added_in_run"))
    ]
    schema = (
        "tenant_schema string, column_name string, position int, column_type string,"
        " comment string, added_in_run int"
    )
    return local_table(spark, columns, schema)


def upsert_wide_awards(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Upsert current awards into the last run's wide tables and return the tables unpivoted."""
    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, load_wide_tables
    )
    load_wide_tables(deliveries(spark, data_dir), warehouse)
    unpivoted_df = unpivot_tables(
        warehouse, AWARD.wide_table, AWARD, ["award_id", "update_date"]
    )
    return unpivoted_df.selectExpr(
        "tenant_schema",
        "award_id",
        "update_date",
        "column_name",
        "column_type AS stored_type",
        "value",
    )


def publish_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the wide tables, overwrite each tenant's fact table, and return the facts unpivoted."""
    warehouse = open_warehouse(spark, store)
    loads = load_wide_tables(deliveries(spark, data_dir), warehouse)
    publish_star_tables(warehouse, [load.layout for load in loads], split=None)
    return unpivot_tables(warehouse, AWARD.fact_table, AWARD, ["award_key"]).select(
        "tenant_schema", "award_key", "position", "column_name", "comment", "value"
    )


def publish_bridges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the wide tables, overwrite each tenant's bridge tables, and return all bridge rows."""
    warehouse = open_warehouse(spark, store)
    loads = load_wide_tables(deliveries(spark, data_dir), warehouse)
    publish_star_tables(warehouse, [load.layout for load in loads], key_mode=None)
    return read_bridges(warehouse)


def audit_published_keys(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the models and count key violations in the published tables."""
    warehouse = open_warehouse(spark, store)
    build_models(deliveries(spark, data_dir), warehouse)
    return audit_published(warehouse)


def prune_stale_awards(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Refresh the wide tables, then delete and return the stale rows left after the upsert."""
    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, load_wide_tables
    )
    load_wide_tables(deliveries(spark, data_dir), warehouse)
    return prune_stale_rows(documents(spark, data_dir), warehouse)


def retype_stored_columns(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Migrate columns in the last run's wide tables whose field type has changed."""
    warehouse = _ensure_last_run_warehouse(
        spark, data_dir, store, last_run, load_wide_tables
    )
    return retype_columns(award_model(spark, data_dir), warehouse)
