"""Jobs that describe form fields and compare them with an existing warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formloom.config import AWARD, PROPOSAL
from formloom.jobs.inputs import award_model, deliveries, documents
from formloom.operators.documents import parse_documents
from formloom.operators.model import Model
from formloom.reports import drift, fields, keys, matching, profiles, staging
from formloom.sources.tables import read_table


def _read_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_columns")


def stg_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``stg_award_fields`` view with each field's latest definition."""
    return staging.register_view("fields", documents(spark, data_dir))


def field_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field's definition history and when each definition was last used."""
    return fields.definition_history(documents(spark, data_dir))


def field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's column type and whether it needs a bridge table."""
    return fields.column_types(documents(spark, data_dir))


def normalize_field_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every award and proposal field id to a sanitized column name."""
    return fields.column_names(
        documents(spark, data_dir), documents(spark, data_dir, PROPOSAL)
    )


def field_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field ids whose column name would collide with another field or a common column."""
    return fields.name_collisions(documents(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field to its location in the tenant's model, with its label quoted for SQL."""
    return fields.data_dictionary(documents(spark, data_dir))


def recover_respelled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers the pivot misses because their id is spelled differently in the catalog."""
    return fields.respelled_answers(award_model(spark, data_dir))


def match_fields_across_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equivalent fields across tenants by comparing names, labels and answers."""
    return matching.match_fields(award_model(spark, data_dir))


def match_migrated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fields across all tenants, including migrated tenants that kept their own naming."""
    raw = deliveries(spark, data_dir).union(
        read_table(spark, data_dir, "migrated_award_versions")
    )
    product = replace(AWARD, ids_per_tenant=True)
    return matching.match_fields(Model(parse_documents(raw, product), product))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each field has a column in the warehouse's wide table."""
    return drift.missing_columns(
        documents(spark, data_dir), _read_stored_columns(spark, data_dir)
    )


def tenant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tenant's fields, bridge fields and columns missing from the warehouse."""
    return drift.tenant_layouts(
        documents(spark, data_dir), _read_stored_columns(spark, data_dir)
    )


def stored_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouse field columns, flagging obsolete columns and outdated types or comments."""
    return drift.outdated_columns(
        award_model(spark, data_dir), _read_stored_columns(spark, data_dir)
    )


def bridge_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report existing, missing and obsolete bridge tables in the warehouse."""
    return drift.outdated_bridges(
        award_model(spark, data_dir), _read_stored_columns(spark, data_dir)
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, cast failures and most frequent value."""
    return profiles.profile_fields(award_model(spark, data_dir))


def suggest_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest types for text fields that hold numbers, dates, booleans or structured values."""
    return profiles.suggest_types(award_model(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality across versions to tell code lists from free text."""
    return profiles.answer_cardinality(documents(spark, data_dir))


def approx_number_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate median, p90 and p99 of each numeric field."""
    return profiles.number_quantiles(award_model(spark, data_dir))


def frequent_bridge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that account for at least 1% of a bridge field's items."""
    return profiles.frequent_items(award_model(spark, data_dir))


def fact_value_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List group keys hashed from the answer alongside bridge keys hashed from the field name."""
    return keys.group_keys(award_model(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary, unique and foreign key violations in each fact and bridge table."""
    return keys.audit_key_modes(award_model(spark, data_dir))
