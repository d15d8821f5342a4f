"""Connected components of a graph given as edges, for graphs of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktrail.session import ensure_checkpoint_dir


def _falling(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``u`` to the smaller node ``v``."""
    return edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return _falling(
        both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _falling(moved.union(least.select("u", F.col("low").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); the component is its smallest node.

    Large-star and small-star steps alternate until the edges form stars, a
    number of rounds that grows with the logarithm of the graph's size.  Only
    minima per node are gathered, never lists of neighbours.  Edges from a
    node to itself are ignored.  Each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = _falling(edges).checkpoint()
    before, now = None, _state(stars)
    while now != before:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, now = now, _state(stars)
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.union(roots)
