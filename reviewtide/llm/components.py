"""Connected components, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reviewtide.llm.tasks import settle
from reviewtide.operators.joins import shuffle_lookup_join


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(size)`` to the smallest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges as longs ``left`` and ``right``.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"), so even long chains converge quickly. Each step is a grouped minimum
    and a shuffle join, so adjacency lists are never built and no edges are collected to the driver. The
    edges are checkpointed after each pair of steps.
    """
    oriented_edges = edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    star_edges = settle(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(star_edges):
        star_edges = settle(_small_star(_large_star(star_edges)))
    return star_edges


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(name)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = shuffle_lookup_join(
        edges, _get_min_neighbours(edges, "root"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = shuffle_lookup_join(edges, _get_min_neighbours(edges, "node"), ["node"])
    endpoint = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.filter((col("is_upper") == 1) & (col("links") > 1)).count() == 0
