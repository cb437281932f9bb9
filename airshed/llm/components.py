"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from airshed.operators.lookup import Lookup
from airshed.session import materialize


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where the root is the smallest node in its component.

    ``raw_edges`` has two node columns; direction, duplicates and self-loops are ignored. Each iteration picks a node's
    minimum smaller neighbour as its parent, points the node at its grandparent, and rewires all other edges to their
    endpoints' parents. A path of n nodes takes about log n iterations. No task collects a component or neighbourhood.
    """
    edges = materialize(_normalize_edges(raw_edges))
    while True:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = Lookup.of(min_neighbours, ["high"])
        low_parents = Lookup(
            parents.values.toDF("low", "low_parent"), ["low"], parents.is_small
        )
        with_parents = low_parents.attach(
            parents.attach(edges, spread_by="low"), "left", spread_by="high"
        )

        is_parent_edge = col("low") == col("parent")
        if with_parents.filter(
            ~is_parent_edge | col("low_parent").isNotNull()
        ).isEmpty():
            return edges.toDF("node", "root")
        new_high = when(is_parent_edge, col("high")).otherwise(col("parent"))
        edges = materialize(
            _normalize_edges(
                with_parents.select(new_high, coalesce("low_parent", "low"))
            )
        )


def _normalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("one", "other").filter("one != other")
    return edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find in place on local edges. ``roots`` maps each node to its component's minimum on entry and exit."""
    while len(src):
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
