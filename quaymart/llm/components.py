"""Connected components of a distributed edge list, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.session import materialize


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each a and b under their lesser root."""
    while len(a):
        a, b = parent[a], parent[b]
        while not np.array_equal(up := parent[a], a):
            a = up
        while not np.array_equal(up := parent[b], b):
            b = up
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)


def _points_to_least(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the least v of its u."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), where component is the least node reachable.

    Each round links every node's larger neighbours, then its smaller ones, to the least of them, until
    all edges point to a least node.  The edges of each round are written to the checkpoint folder.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .where("u <> v").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_points_to_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _points_to_least(large)
        edges = materialize(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "edges")
        # done when no node that others point to points on, and every node points to one
        if edges.groupBy("u").count().where("count > 1").isEmpty() and \
                edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
