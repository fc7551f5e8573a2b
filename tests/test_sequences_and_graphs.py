"""Test blocked windows against native Spark windows, and graph operators on worst-case graphs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formloom.operators.graphs import connected_components, find_ancestors, find_roots
from formloom.operators.sequences import (
    BlockedWindow,
    numeric_block,
    running_max,
    running_min,
    running_sum,
)
from formloom.sources.tables import local_table
from tests.plain.terms import group_by
from tests.support import assert_same_rows


@pytest.mark.parametrize("descending", [False, True])
def test_blocked_window_matches_native_window(spark, descending):
    rng = random.Random(3)
    partition_sizes = {"hot": 900, "sparse": 6, "single": 1, None: 20}
    rows = [
        (key, step, rng.choice([None, rng.randint(-50, 50)]))
        for key, size in partition_sizes.items()
        for step in rng.sample(range(-100, 9000), size)
    ]
    df = local_table(spark, rows, "key string, step int, value int").withColumn(
        "block", numeric_block(F.col("step"))
    )
    blocked_window = BlockedWindow(("key",), "step", "block", descending)
    value = F.col("value")
    result = blocked_window.with_running(
        blocked_window.with_previous(df, "value", "before"),
        total=running_sum(value),
        most=running_max(value),
        least=running_min(value),
    )
    native_window = Window.partitionBy("key").orderBy(
        F.desc("step") if descending else "step"
    )
    assert_same_rows(
        result,
        df.select(
            "*", *(f(value).over(native_window) for f in (F.lag, F.sum, F.max, F.min))
        ),
    )


def test_numeric_block_bounds_block_count_and_size(spark):
    sizes_df = spark.range(4_000_000).groupBy(numeric_block(F.col("id"))).count()
    block_count, max_block_size = sizes_df.agg(F.count("*"), F.max("count")).first()
    assert block_count <= 250 and max_block_size <= 32_000


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(500, 501), (501, 502), (502, 500), (503, 502), (504, 503), (600, 600)]
    roots_df = find_roots(local_table(spark, chain + cycles, "node int, parent int"))
    assert_same_rows(roots_df, [(node, 0, node) for node, _ in chain])


def test_find_ancestors_traverses_cycle_once(spark):
    edges = [
        (0, None),
        *((node, node - 1) for node in range(1, 12)),
        (20, 21),
        (21, 22),
        (22, 20),
        (23, 20),
    ]
    result = find_ancestors(local_table(spark, edges, "node int, parent int")).collect()
    assert {node: sorted(ancestors) for node, ancestors in result} == {
        **{node: list(range(node + 1)) for node in range(12)},
        **dict.fromkeys((20, 21, 22), [20, 21, 22]),
        23: [20, 21, 22, 23],
    }


def test_connected_components_on_path_star_and_pairs(spark):
    path = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1500)]
    pairs = [(2000, 2001), (2001, 2000), (3000, 3000)]
    labels = connected_components(
        local_table(spark, path + star + pairs, "a int, b int")
    ).collect()
    rows_by_component = group_by(labels, lambda row: row.component)
    components = {
        label: sorted(row.node for row in rows)
        for label, rows in rows_by_component.items()
    }
    assert sorted(components.values()) == [
        list(range(201)),
        list(range(1000, 1500)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_connected_components_planning_scales_to_many_iterations(spark):
    edges_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert [row["count"] for row in sizes_df.collect()] == [50_001]
