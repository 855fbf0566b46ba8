"""Connected components over a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import checkpoint

_LINKS_PER_TASK = 2_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Each iteration makes a
    node's smallest neighbour its parent, moves its other edges to that parent, and points the node
    at its grandparent (pointer jumping). Path lengths halve each time, until only stars remain.

    No task has to collect all edges of a node: parents use partial aggregation, and both sides of
    each join are materialized, so adaptive query execution can split skewed partitions.
    """
    edges = checkpoint(edges.distinct())
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, edges.count() // _LINKS_PER_TASK)
    while True:
        parents = checkpoint(_find_parents(edges).coalesce(n_partitions))
        if parents.filter("unsettled").isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        edges = checkpoint(
            _contract_links(edges, parents).distinct().coalesce(n_partitions)
        )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the parent of each node that has a smaller neighbour.

    A node with any other edge is not yet the leaf of a star and is flagged as ``unsettled``.
    """
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("smaller")),
        F.struct(F.col("low").alias("node"), F.lit(None).alias("smaller")),
    )
    nodes = edges.select(F.inline(endpoints)).groupBy("node")
    nodes = nodes.agg(
        F.min("smaller").alias("parent"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter(F.col("parent").isNotNull())


def _contract_links(edges: DataFrame, parents: DataFrame) -> DataFrame:
    high_parents = parents.selectExpr("node AS high", "parent")
    low_parents = parents.filter("unsettled").selectExpr(
        "node AS low", "parent AS grandparent"
    )
    return (
        edges.join(high_parents, "high")
        .join(low_parents, "low", "left")
        .selectExpr(
            "if(low = parent, high, low) AS high",
            "if(low = parent, coalesce(grandparent, low), parent) AS low",
        )
    )


def reduce_to_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to one ``(high, low)`` per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
