"""Tests for physical plan properties that affect performance at scale.

All documents, including the malformed ones, are synthetic test data.
"""

import re

import pytest

from formloom import parse_documents
from formloom.jobs.inputs import documents
from formloom.jobs.registry import JOBS
from formloom.operators.versions import version_window, versions
from formloom.session import apply_default_settings
from formloom.sources.scratch import BROADCAST_LIMIT_SETTING, as_lookup
from tests.samples import make_award, make_deliveries


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def configure(spark):
    """Yield a function that applies Spark session settings for the duration of one test."""
    applied_keys = []
    yield lambda settings: applied_keys.extend(apply_default_settings(spark, settings))
    for key in applied_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "answer_change_log",
        "documents_by_tenant_status",
        "month_end_portfolio",
        "schema_drift",
    ],
)
def test_plan_parses_json_once_and_avoids_expensive_operators(
    spark, awkward, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward.folder))
    assert plan.count("parseJson") == 1
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_key_audit_shuffles_keys_once(spark, awkward, plan_of):
    plan = plan_of(JOBS["key_audit"](spark, awkward.folder))
    assert len(re.findall(r"hashpartitioning\(.*\bkey#", plan)) == 1
    assert "Expand" not in plan and "SortMergeJoin" not in plan


def test_zero_padded_string_versions_are_distributed_across_blocks(raw):
    history_df = parse_documents(
        raw(make_deliveries(*(make_award("t", "A", f"{n:012}") for n in range(20_000))))
    )
    versions_df = versions(history_df)
    block_sizes = [
        row["count"] for row in versions_df.groupBy("version_block").count().collect()
    ]
    assert len(block_sizes) > 40 and max(block_sizes) < 2500
    lagged_df = version_window().with_previous(versions_df, "load_id", "before")
    assert lagged_df.filter("load_id != coalesce(before, 0) + 1").isEmpty()


def test_uses_skew_join_when_lookup_exceeds_broadcast_limit(spark, plan_of, configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id < 50000, 0, id) AS key"
    )
    joined_df = skewed_df.join(
        as_lookup(skewed_df.groupBy("key").count()), "key"
    ).selectExpr("sum(id + count)")
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
