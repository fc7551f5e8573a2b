"""Example-based and property-based tests for column expressions."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formloom.config import FIELD_TYPES
from formloom.functions import casts, helpers, values
from formloom.sources.tables import local_table
from tests.plain import terms

TEXTS = st.text("ab Z09.,-_\"'\\[]{}E\n\té日😀", max_size=12)
NUMBERS = st.integers(-(10**30), 10**30) | st.integers(-(10**9), 10**9).map(
    lambda n: n / 10**7
)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=5,
)
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, inputs, *columns):
    df = local_table(spark, [(value,) for value in inputs], "input string")
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def parsed(printed):
    return json.loads(printed, parse_int=Decimal, parse_float=Decimal)


@batch_settings
@given(st.lists(VALUES, min_size=40, max_size=60))
def test_compact_json_text_and_json_type_match_reference(spark, batch):
    json_strings = [json.dumps(value, indent=1) for value in batch]
    value = F.parse_json("input")
    result = evaluate(
        spark,
        json_strings,
        values.compact_json(value),
        values.text(value),
        values.json_type(value),
    )
    assert result == [
        (terms.compact(v), terms.text(v), terms.get_json_type(v))
        for v in map(parsed, json_strings)
    ]


@batch_settings
@given(
    st.lists(
        (NUMBERS | VALUES).filter(lambda value: value is not None),
        min_size=40,
        max_size=60,
    )
)
def test_order_key_matches_reference_sort_order(spark, batch):
    json_strings = [
        *map(json.dumps, batch),
        "-1",
        "-1.5",
        "-1.55",
        "-10",
        "9",
        "10",
        '"9"',
        '"10"',
    ]
    sort_keys = dict(
        zip(
            json_strings,
            evaluate(spark, json_strings, values.order_key(F.parse_json("input"))),
            strict=True,
        )
    )
    assert sorted(json_strings, key=sort_keys.get) == sorted(
        json_strings, key=lambda text: terms.order(parsed(text))
    )


def test_compact_json_expands_exponents_and_preserves_strings(spark):
    cases = {
        "1e3": "1000",
        "-1.25E-7": "-0.000000125",
        '{"b":[1e21,"1.0E5"],"a":2.50}': '{"a":2.5,"b":[1000000000000000000000,"1.0E5"]}',
        '"[1.0]"': '"[1.0]"',
    }
    assert evaluate(spark, cases, values.compact_json(F.parse_json("input"))) == list(
        cases.values()
    )


def test_expressions_read_input_column_when_alias_shadows_it(spark):
    value = F.col("v")
    df = spark.sql(
        "SELECT parse_json(json) AS v FROM VALUES ('1e3'), ('\"a\"') AS t(json)"
    )
    shadowing_col = F.parse_json(F.lit('"other"')).alias("v")
    result = df.select(
        shadowing_col,
        values.text(value).alias("text"),
        values.order_key(value).alias("key"),
    )
    assert [tuple(row)[1:] for row in result.collect()] == [
        ("1000", "30041000"),
        ("a", "4a"),
    ]


@pytest.mark.parametrize(
    ("column_type", "fits", "misfits"),
    [
        (
            "number",
            {"2.5": 3, "-2.5": -3, " +7 ": 7, "0.49": 0},
            ["", "$1,200", "1e3", "1.", "1\n", "9" * 39],
        ),
        ("boolean", {"YES": True, " 0": False, "t": True}, ["", "on", "2", "true\t"]),
        (
            "date",
            {"2024-02-29T23:59:59-08:00": date(2024, 2, 29)},
            ["2023-02-29", "03/04/2022", "2024", "today"],
        ),
        (
            "timestamp",
            {"2024-03-10 02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500000)},
            ["2024-03-10T02:30", "2024-03-10T02:30:60", "2024-03-10T02:30:00.1234567"],
        ),
    ],
)
def test_text_parsers_cast_valid_input_and_return_null_otherwise(
    spark, column_type, fits, misfits
):
    result = evaluate(
        spark, [*fits, *misfits], casts.TEXT_PARSERS[column_type](F.col("input"))
    )
    assert result == [*fits.values(), *[None] * len(misfits)]


@pytest.mark.parametrize("source", FIELD_TYPES)
def test_convert_cell_matches_reference_for_all_type_pairs(spark, source):
    json_strings = ["1", "2.5", '"yes"', '"2024-01-02T03:04:05"', '["a"]', "null", '""']
    cell = casts.cast_variant(F.parse_json("input"), source)
    result = evaluate(
        spark,
        json_strings,
        *(
            casts.show(casts.convert_cell(cell, source, target), target)
            for target in FIELD_TYPES
        ),
    )
    reference_cells = (
        terms.to_json_value(terms.read(parsed(text), source)) for text in json_strings
    )
    assert result == [
        tuple(terms.show(terms.read(value, target), target) for target in FIELD_TYPES)
        for value in reference_cells
    ]


def test_sanitizes_column_names_and_tenant_ids(spark):
    columns = {
        "a__b--c": "a_b_c",
        "What?": "What_",
        "café": "caf_",
        "日本": "_",
        "": "_",
        "-1": "_1",
    }
    columns |= {
        "Start": "_Start",
        "current date": "_current_date",
        "date": "date",
        "1" * 300: "_" + "1" * 249,
    }
    assert evaluate(spark, columns, helpers.sqlize_column("input")) == list(
        columns.values()
    )
    tenants = {
        "north-u": "north_u",
        "A--b": "A__b",
        "a.b c": "a.b c",
        "😀" * 300: "😀" * 254,
        None: None,
    }
    assert evaluate(spark, tenants, helpers.sqlize_tenant_id("input")) == list(
        tenants.values()
    )
    assert len(set(helpers.RESERVED_WORDS)) == 91


@batch_settings
@given(st.lists(TEXTS, min_size=30, max_size=40))
def test_sanitized_names_are_valid_and_escaped_literals_round_trip(spark, labels):
    result = evaluate(
        spark, labels, helpers.sqlize_column("input"), helpers.escape_comment("input")
    )
    names, literals = zip(*result, strict=True)
    assert all(re.fullmatch("[A-Za-z_][A-Za-z0-9_]{0,249}", name) for name in names)
    assert spark.sql(f"SELECT array({', '.join(literals)})").first()[0] == labels


def test_helpers_are_callable_in_sql_after_registering_twice(spark):
    helpers.register_functions(spark)
    helpers.register_functions(spark)
    calls = {
        "sqlize_tenant_id('a-b')": "a_b",
        "sqlize_column('2nd priority')": "_2nd_priority",
        "escape_comment(NULL)": "''",
        "to_json(array_compare(array(1), array(1, 2, 2, 3)))": "[2,2,3]",
        "to_json(array_compare(array('a', NULL), array('b', NULL)))": '["b"]',
        "to_json(array_compare(array(), array('a', NULL)))": '["a",null]',
    }
    assert list(spark.sql(f"SELECT {', '.join(calls)}").first()) == list(calls.values())
