"""Helpers for comparing results and checking jobs against their reference implementations."""

from __future__ import annotations

import math
import tomllib
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from formloom.sources.warehouse import Namespace
from tests.plain import (
    documents,
    estimates,
    fields,
    history,
    marts,
    models,
    portfolio,
    raw_store,
)
from tests.plain.terms import InputTables

_REFERENCE_MODULES = (documents, fields, history, marts, models, portfolio, raw_store)
_RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in row) for row in rows]


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), (
        f"{len(extra)} unexpected rows, such as {extra[:3]};"
        f" {len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_job_columns(name: str, dtypes: list[tuple[str, str]]) -> None:
    """Check the names, types and order of a job's columns."""
    expected = StructType.fromDDL(_RESULT_COLUMNS[name])
    assert dtypes == [
        (column.name, column.dataType.simpleString()) for column in expected
    ]


def assert_job_result(
    name: str, result: DataFrame | Iterable[tuple], tables: InputTables
) -> None:
    """Check a job's result against the reference implementation of the same name."""
    if hasattr(estimates, name):
        getattr(estimates, name)(tables, collect_rows(result))
    else:
        reference_fn = next(
            getattr(module, name)
            for module in _REFERENCE_MODULES
            if hasattr(module, name)
        )
        assert_same_rows(result, reference_fn(tables))


def snapshot_tables(namespace: Namespace) -> dict[str, tuple]:
    """Return the schema and sorted JSON-serialized rows of each table in a namespace."""
    return {
        name: (
            table.schema,
            sorted(collect_rows(namespace.read(name).selectExpr("to_json(struct(*))"))),
        )
        for name, table in namespace.tables.items()
    }
