"""Connected components of an edge list, by alternating stars.

The large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a pair of aggregations and
joins, and the number of rounds grows with the logarithm of the graph's size.
Vertex ids only need an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """``(u, m)``: the smallest ``v`` of each ``u``.

    Written out before it is joined: both sides of the join are then plain
    shuffles, so that adaptive execution can split the root of a giant component.
    """
    return materialize(edges.groupBy("u").agg(F.min("v").alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest member of u's closed neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_smallest(both), "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them; edges come as (larger, smaller)."""
    members = edges.unionByName(edges.select("u", F.col("u").alias("v")))
    return (
        members.join(_smallest(edges), "u")
        .where("v != m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Tells edge lists apart in one small aggregation."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the undirected ``edges(u, v)``.

    The component is its smallest id. Loops, repeated edges and nulls are ignored,
    so a vertex with no other edge has no row. Rounds go on until the edge list
    no longer changes; each is checkpointed, so a lost executor costs one round.
    """
    edges = materialize(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    before, now = None, _digest(edges)
    while now != before:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        before, now = now, _digest(edges)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
