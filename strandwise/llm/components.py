"""Connected components for graphs whose edges do not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandwise.operators.distribution import HOT_KEY_ROWS, salt_hot_keys
from strandwise.sources.workspace import scratch_table


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. num_nodes - 1``. Runs within a single task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(edges: DataFrame, hub_links: int = HOT_KEY_ROWS) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, given edges from a ``node`` to a smaller ``parent``.

    The root is the smallest node in a component. Each iteration reattaches a node and all its parents to the
    smallest parent of its smallest parent, which halves every chain without adding edges. Iteration stops
    when no edge changes. Nodes with more than ``hub_links`` edges are salted in both joins.
    """
    edges = scratch_table(edges.select("node", "parent").distinct())
    may_have_hot_keys = edges.count() > hub_links

    def salted_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
        df, lookup, join_keys = (
            salt_hot_keys(df, lookup, [key], hub_links)
            if may_have_hot_keys
            else (df, lookup, [key])
        )
        return df.join(lookup, join_keys, how).drop(*join_keys[1:])

    while True:
        min_parents = scratch_table(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        targets = salted_join(
            min_parents, min_parents.toDF("least", "above"), "least", "left"
        )
        updated_edges = salted_join(edges, targets, "node", "inner").selectExpr(
            "if(parent = least, node, parent) AS node",
            "coalesce(above, least) AS parent",
            "parent != least OR above IS NOT NULL AS moved",
        )
        edges = scratch_table(
            updated_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")
