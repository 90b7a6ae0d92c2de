"""Connected components, computed either on a distributed edge DataFrame or locally within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.staging import stored


def connected_components(
    edges_df: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Given edges `a`, `b`, map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    Each iteration hooks every node to its smallest neighbour, shortcuts to the grandparent, and moves the remaining
    edges to the parents (Liu and Tarjan, 2019), halving the length of a chain. Only aggregations and equi-joins are
    used, so Spark handles high-degree nodes by partial aggregation or skew-join splitting. Intermediate results are
    materialised under `staging_dir`.
    """
    edges = stored(_orient_edges(edges_df, F.col("a"), F.col("b")), staging_dir)
    while not _is_star_forest(edges):
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), staging_dir
        )
        grandparents = parents.toDF("root", "grandparent")
        joined_df = edges.join(parents, "node").join(grandparents, "root", "left")
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = stored(
            _orient_edges(joined_df, new_src, F.coalesce("grandparent", "root")),
            staging_dir,
        )
    return edges


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to `n_nodes` - 1, given edges `src`, `dst`."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return (
        edges.where(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, goes_down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("goes_down").alias("down"), F.count("*").alias("links")
    )
    return degrees.where("down > 0 AND links > 1").count() == 0
