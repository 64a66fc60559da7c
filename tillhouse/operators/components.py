"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than its diameter, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column DataFrame of undirected edges with the smallest node in its `component`."""
    src, dst = edges.columns
    parent_edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS parent"
    )
    parent_edges = parent_edges.filter("node != parent")
    while True:
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)).distinct())
        if _has_converged(parent_edges):
            roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
            return parent_edges.union(roots).withColumnRenamed("parent", "component")


def _min_parents(parent_edges: DataFrame) -> DataFrame:
    return parent_edges.groupBy("node").agg(expr("min(parent) AS smallest"))


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _min_parents(parent_edges).withColumnRenamed("node", "parent")
    return lookup_join(parent_edges, grandparents, "parent").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    joined = lookup_join(parent_edges, _min_parents(parent_edges), "node")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _has_converged(parent_edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    endpoints = parent_edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(1) > 1 AS is_tangled")
    )
    return node_status.filter("is_tangled").isEmpty()
