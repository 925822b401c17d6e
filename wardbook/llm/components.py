"""Connected components: a distributed Spark implementation and an in-memory union-find for use within a task."""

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

from wardbook.operators.joins import join_aggregate
from wardbook.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in a (`node`, `other`) edge list with its component's minimum node as `root`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain, which takes a
    logarithmic number of iterations. A node's neighbours are aggregated rather than collected, and each
    iteration is materialized in the shared scratch directory.
    """
    oriented = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = materialize(oriented.where("node != root").distinct())
    while not _is_star_forest(edges):
        large_star = join_aggregate(
            edges, _find_min_neighbours(edges).toDF("root", "least"), "root"
        )
        large_star = large_star.select("node", coalesce("least", "root").alias("root"))
        child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        small_star = join_aggregate(
            large_star, _find_min_neighbours(large_star), "node", "inner"
        ).select(child, "least")
        edges = materialize(small_star.toDF("node", "root").distinct())
    return edges.union(edges.select("root").distinct().select("root", "root"))


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the sets of each (`src`, `dst`) pair in place. `roots` maps each element to the minimum of its set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either no outgoing edges, or one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("goes_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("goes_down").alias("goes_down"), count("*").alias("edges")
    )
    return degrees.where("goes_down = 1 AND edges > 1").isEmpty()
