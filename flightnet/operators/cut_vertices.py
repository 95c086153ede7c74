"""Vertices whose removal splits an undirected graph, and what each would cut off.

Two edges of a spanning tree belong to one block if some circle runs through both.
Removing a vertex leaves one piece for each block it lies in. The blocks follow from
the tree's numbering: an edge outside the tree joins the blocks at both its ends, and a
vertex shares its block with a child if anything below the child is connected past the
vertex (Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm", 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.operators.components import component_labels
from flightnet.operators.forest import extremes_below, rooted, spanning_forest
from flightnet.session import stored


def cut_vertices(edges: DataFrame) -> DataFrame:
    """``(id, n_pieces, n_cut_off)`` for every vertex whose removal disconnects its component of ``edges(u, v)``.

    ``n_pieces`` are the parts that remain of the component, ``n_cut_off`` the vertices
    outside the largest of them. Directions, loops, repeated edges and nulls don't matter.
    """
    forest = spanning_forest(edges)
    vertices = rooted(forest)
    place = lambda c: vertices.select(F.col("id").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("low", "high")], *(["root"] if c == "u" else []))
    others = stored(forest.edges.where("not in_forest").join(place("u"), "u").join(place("v"), "v").drop("edge", "in_forest"))
    seen = others.select("root", F.explode(F.map_from_arrays(F.array("low_u", "low_v"), F.array("low_v", "low_u"))).alias("low", "seen"))
    values = seen.unionByName(vertices.select("root", "low", F.col("low").alias("seen"))).groupBy("root", "low").agg(F.min("seen").alias("lowest"), F.max("seen").alias("highest"))
    reach = extremes_below(vertices, values)
    # A vertex other than a root stands for the tree edge above it.
    apart = ~F.col("low_v").between(F.col("low_u"), F.col("high_u")) & ~F.col("low_u").between(F.col("low_v"), F.col("high_v"))
    across = others.where(apart).select("u", "v")
    above = vertices.where("low >= 0").select(F.col("id").alias("parent"), F.col("low").alias("from"), F.col("high").alias("to"))
    past = vertices.join(reach, "id").join(above, "parent").where("lowest < from or highest > to").select(F.col("parent").alias("u"), F.col("id").alias("v"))
    blocks = component_labels(across.unionByName(past)).withColumnRenamed("component", "block")
    edge_blocks = stored(vertices.where("low >= 0").join(blocks, "id", "left").select("id", "root", "parent", F.coalesce("block", "id").alias("block"), ((F.col("high") - F.col("low") + 1) / 2).cast("long").alias("n")))
    total = vertices.where("low < 0").select("root", (F.col("high") / 2).cast("long").alias("rest"))
    own = edge_blocks.select(F.col("id").alias("parent"), F.col("block").alias("own_block"))
    below = edge_blocks.groupBy("root", "parent", "block").agg(F.sum("n").alias("n")).join(own, "parent", "left")
    # Children in the block of the edge above stay connected with the part above.
    hanging = below.where("own_block is null or block != own_block").groupBy("root", "parent").agg(
        F.count(F.lit(1)).alias("pieces"), F.sum("n").alias("hanging"), F.max("n").alias("largest"), F.max("own_block").isNotNull().alias("has_parent")
    )
    return hanging.join(total, "root").select(
        F.col("parent").alias("id"),
        (F.col("pieces") + F.col("has_parent").cast("long")).alias("n_pieces"),
        (F.col("rest") - F.greatest("largest", F.col("rest") - F.col("hanging"))).alias("n_cut_off"),
    ).where("n_pieces > 1")
