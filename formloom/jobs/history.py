"""Jobs that report how awards changed over time."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formloom.jobs.inputs import LAST_RUN, award_model, documents
from formloom.plans.parallel import run_in_parallel
from formloom.reports import activity, changes, history
from formloom.sources.tables import read_table


def added_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the form fields and admin team members added or removed in each award version."""
    return changes.list_changes(documents(spark, data_dir))


def answer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of answer changes with the user, old value and new value."""
    return changes.answer_changes(documents(spark, data_dir))


def award_change_feed(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """List wide table inserts, updates and deletes since the last run, with the changed columns."""
    tasks = [
        partial(award_model, spark, data_dir, cutoff) for cutoff in (last_run, None)
    ]
    return changes.change_feed(*run_in_parallel(spark, tasks))


def awards_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return each award's point-in-time state, as known then and now, to explain restatements."""
    return history.awards_at(documents(spark, data_dir), moment)


def month_end_portfolio(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 1, 1),
    last: date = date(2024, 12, 1),
) -> DataFrame:
    """Aggregate awards and amounts by tenant and status at each month end."""
    return history.month_end_totals(documents(spark, data_dir), first, last)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize award status transitions per tenant, with time spent in the previous status."""
    return history.status_moves(documents(spark, data_dir))


def version_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each award for missing, conflicting, redelivered and out-of-order versions."""
    return history.audit_versions(documents(spark, data_dir))


def documents_by_tenant_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saves by subscription status at save time to show usage while suspended or closed."""
    subscriptions = read_table(spark, data_dir, "tenant_history")
    return activity.saves_by_subscription(documents(spark, data_dir), subscriptions)
