"""Test each batch job against its reference implementation and, where available, its SQL."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from formloom import PROPOSAL, register_views
from formloom.jobs import sql
from formloom.jobs.inputs import documents
from formloom.jobs.registry import JOBS
from formloom.sources.tables import SCHEMAS
from tests.plain.terms import InputTables
from tests.samples import write_tables
from tests.support import (
    assert_job_columns,
    assert_job_result,
    assert_same_rows,
    collect_rows,
)


def run_jobs_concurrently(request, spark, folder):
    """Run the jobs for all selected tests that use the requesting fixture.

    Running them concurrently saves minutes of test time.
    """

    def run_job(name):
        result = JOBS[name](spark, str(folder))
        return result.dtypes, collect_rows(result)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (t.callspec.params["name"] for t in tests)
        }


@pytest.fixture(scope="module")
def on_awkward_input(request, spark, awkward):
    return run_jobs_concurrently(request, spark, awkward.folder)


@pytest.fixture(scope="module")
def on_given_tables(request, spark, data_root):
    return run_jobs_concurrently(request, spark, data_root / "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_edge_cases(on_awkward_input, awkward, name):
    dtypes, rows = on_awkward_input[name].result()
    assert_job_columns(name, dtypes)
    assert rows
    assert_job_result(name, rows, awkward)


@pytest.mark.parametrize("name", sql.NAMES)
def test_job_matches_duckdb_sql(on_given_tables, data_root, name):
    dtypes, rows = on_given_tables[name].result()
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{data_root}/sf0.001/{table}.parquet'"
            )
        expected = conn.execute(sql.build_statement(name))
        assert list(dict(dtypes)) == [column[0] for column in expected.description]
        assert_same_rows(rows, expected.fetchall())


def test_registers_staging_views_for_given_product(spark, awkward):
    register_views(documents(spark, awkward.folder, PROPOSAL), PROPOSAL)
    current_df = spark.sql("""SELECT proposal_id, tenant_schema
        FROM stg_proposal_documents JOIN stg_proposal_tenants USING (tenant_id)""")
    assert_same_rows(
        current_df, [(doc.id, doc.schema) for doc in awkward.proposals.current]
    )
    assert spark.table("stg_proposal_fields").count() == len(awkward.proposals.catalog)


@pytest.mark.parametrize(
    "name",
    [
        "audit_published_keys",
        "match_fields_across_tenants",
        "publish_facts",
        "publish_lookup_stars",
        "reconcile_tenant_models",
        "serve_tenant_models",
    ],
)
def test_job_handles_empty_tables(spark, tmp_path, name):
    empty_tables = InputTables(write_tables(tmp_path))
    assert JOBS[name](spark, empty_tables.folder).isEmpty()
