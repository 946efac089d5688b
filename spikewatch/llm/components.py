"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.sources.scratch import Materializer


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve edges from a ``node`` to a smaller ``root`` into edges to its component's minimum.

    Each iteration keeps the edge to a node's smallest neighbour, reattaches its other edges to that
    neighbour, and applies one step of pointer jumping, so any chain converges in a logarithmic
    number of iterations. Adjacency lists are never collected: rows are partially aggregated before
    the shuffle, and both joins read materialized tables, which lets adaptive query execution split
    the skewed partitions of high-degree nodes.
    """
    root_bounds = (F.min("root").alias("lowest"), F.max("root").alias("highest"))
    while True:
        nodes = materialize(edges.groupBy("node").agg(*root_bounds))
        roots = nodes.selectExpr("node", "lowest AS root")
        parents = roots.toDF("root", "above")
        if (
            nodes.filter("lowest < highest").isEmpty()
            and roots.join(parents, "root").isEmpty()
        ):
            return roots
        reattached = edges.join(nodes, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        with_parents = reattached.join(parents, "root", "left")
        edges = materialize(
            with_parents.selectExpr("node", "coalesce(above, root) AS root").distinct()
        )
