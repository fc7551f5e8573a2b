"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so query plans stay small and losing an executor
costs only one iteration. Skew from high-degree nodes is handled by partial aggregation or by
many-to-one joins that Spark can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.sources.scratch import checkpoint, scratch_table


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` that has a ``parent``, and its distance in ``steps``.

    Unlisted nodes are treated as roots. Nodes whose path leads into a cycle are dropped. Each
    iteration doubles the distance covered by every unresolved node (pointer jumping). If an
    iteration resolves no nodes, the remaining ones can never reach a root.
    """
    paths = checkpoint(
        edges.selectExpr("node", "parent AS root", "1L AS steps", "false AS done")
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = reduce(
            DataFrame.union, resolved, paths.filter("NOT done")
        ).selectExpr(
            "node AS root",
            "root AS next_root",
            "steps AS next_steps",
            "done AS next_done",
        )
        paths = scratch_table(
            paths.filter("NOT done")
            .join(next_hops, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_done, true) AS done",
            )
        )
        resolved.append(paths.filter("done"))
        any_resolved, any_unresolved = paths.selectExpr(
            "any(done)", "any(NOT done)"
        ).first()
        if not (any_resolved and any_unresolved):
            return reduce(DataFrame.union, resolved).drop("done")


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``lineage`` array containing itself and all its ancestors.

    Every ``parent`` must be listed as a node. Cycles are traversed once. Each iteration doubles the
    lineage length, so this is intended for hierarchies that are shallow relative to their size.
    """
    is_unresolved = "parent IS NOT NULL AND NOT array_contains(lineage, parent)"
    paths = checkpoint(nodes.selectExpr("node", "parent", "array(node) AS lineage"))
    while not paths.filter(is_unresolved).isEmpty():
        next_hops = paths.selectExpr(
            "node AS parent", "parent AS further", "lineage AS inherited"
        )
        paths = scratch_table(
            paths.join(next_hops, "parent", "left").selectExpr(
                "node",
                "further AS parent",
                "coalesce(array_union(lineage, inherited), lineage) AS lineage",
            )
        )
    return paths.drop("parent")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    return edges.filter("a != b").selectExpr(both_directions).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in "ab"
    )
    target = f"min(least({a}, {b})).node"
    if seed % 2 == 0:
        # Merging leaves into their neighbour contracts a star in one step. Two adjacent leaves
        # would only swap labels, so apply this on alternate iterations.
        target = f"if(count(*) = 1, min(b), {target})"
    return edges.groupBy("a").agg(F.expr(target)).toDF("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected to another by an ``a``-``b`` edge.

    Nodes can be of any sortable type, and the label is one of the component's nodes. Each iteration
    merges every node into the lowest-hash node in its closed neighbourhood and drops the resulting
    self-loops. Reseeding the hash each iteration shrinks the graph by a constant factor for any
    topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = checkpoint(_symmetrize_edges(edges))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = scratch_table(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = checkpoint(
            _symmetrize_edges(
                edges.filter("a < b")
                .join(mapping.toDF("a", "merged_a"), "a")
                .join(mapping.toDF("b", "merged_b"), "b")
                .selectExpr("merged_a AS a", "merged_b AS b")
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
