"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.frames import skew_join_groups
from pedalcast.sources.folders import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root `node` to its `root`, the smallest node in its component.

    Each edge connects a node id `high` to a smaller id `low`. No step increases the edge count, and the graph converges
    to stars around the roots in a number of steps logarithmic in the length of the longest path.
    """
    edges = store(edges.select("high", "low").distinct())
    while True:
        neighbours = _summarize_neighbours(edges)
        # Convergence check: in a star, a node with a smaller neighbour has degree 1.
        if neighbours.filter(
            (F.col("least") < F.col("node")) & (F.col("count") > 1)
        ).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(_large_star(edges, neighbours))


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from `left` to `right`. Runs within one task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """For each `node`, compute its degree (`count`) and the minimum of itself and its neighbours (`least`)."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return store(
        endpoints.groupBy("node").agg(
            F.min("low").alias("least"), F.count("*").alias("count")
        )
    )


def _large_star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join_groups(
        edges, neighbours.withColumnRenamed("node", "low"), ["low"]
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = store(
        edges.groupBy("high").agg(
            F.min("low").alias("least"), F.count("*").alias("count")
        )
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = skew_join_groups(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return store(new_edges.distinct())
