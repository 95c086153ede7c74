"""Strongly connected components: vertices that reach each other there and back.

Every vertex draws a random number. The smallest draw that reaches a vertex and the
smallest one it reaches spread along the edges, both at once; where they are the same
vertex's, there is a way there and back. Edges between vertices that differ in either
can't lie on a circle and go. New draws settle what is left. Each round splits all
remaining parts at random places, so rounds grow with the logarithm of the graph's
size, whatever the number of groups; the steps of a round follow its longest way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.session import stored


def _spread(edges: DataFrame, draw: int) -> DataFrame:
    """``(id, origin, goal)``: the smallest draws among all vertices that reach ``id`` and among those it reaches."""
    own = F.struct(F.xxhash64("id", F.lit(draw)).alias("draw"), "id")
    state = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", own.alias("origin"), own.alias("goal"))
    state = stored(state.withColumn("moved", F.lit(True)))
    moving = True
    while moving:
        sent = state.where("moved").select("id", "origin", "goal")
        nothing = F.lit(None).cast(state.schema["origin"].dataType)
        onward = edges.join(sent.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "origin", nothing.alias("goal"))
        back = edges.join(sent.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), nothing.alias("origin"), "goal")
        heard = onward.unionByName(back).withColumns({"had_origin": nothing, "had_goal": nothing})
        had = state.select("id", "origin", "goal", F.col("origin").alias("had_origin"), F.col("goal").alias("had_goal"))
        best = had.unionByName(heard).groupBy("id").agg(*[F.min(c).alias(c) for c in ("origin", "goal", "had_origin", "had_goal")])
        state = stored(best.select("id", "origin", "goal", ((F.col("origin") != F.col("had_origin")) | (F.col("goal") != F.col("had_goal"))).alias("moved")))
        moving = not state.where("moved").isEmpty()
    return state.drop("moved")


def round_trip_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, round_trip_group)`` of all ``vertices(id)``: the smallest id that each reaches and is reached by over ``edges(src, dst)``."""
    edges, groups, draw = stored(edges.where("src != dst").select("src", "dst").distinct()), [], 0
    while not edges.isEmpty():
        reached = _spread(edges, draw)
        together = F.col("origin") == F.col("goal")
        groups.append(reached.where(together).select("id", F.col("origin.id").alias("pivot")))
        rest = reached.where(~together).select("id", F.struct("origin", "goal").alias("part"))
        of = lambda c, part: rest.select(F.col("id").alias(c), F.col("part").alias(part))
        edges = stored(edges.join(of("src", "part"), "src").join(of("dst", "other"), "dst").where("part = other").select("src", "dst"))
        draw += 1
    if not groups:
        return vertices.select("id", F.col("id").alias("round_trip_group"))
    members = reduce(DataFrame.unionByName, groups)
    names = members.groupBy("pivot").agg(F.min("id").alias("round_trip_group"))
    return vertices.join(members.join(names, "pivot").drop("pivot"), "id", "left").select("id", F.coalesce("round_trip_group", "id").alias("round_trip_group"))
