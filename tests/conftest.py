import os
from pathlib import Path

import pytest

from formloom.session import get_session
from formloom.sources.tables import DELIVERY_SCHEMA, local_table
from formloom.sources.warehouse import Warehouse
from tests.plain.terms import InputTables
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose timestamps that are not timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> InputTables:
    return InputTables(
        write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def raw(spark):
    """Return a factory that builds a raw deliveries DataFrame from rows."""
    return lambda rows: local_table(spark, rows, DELIVERY_SCHEMA)
