"""Spanning forests of undirected graphs, rooted and numbered in logarithmic rounds.

No step follows a path vertex by vertex, so long chains take a few rounds more, not
one round for each of their vertices:

* Trees grow as in Boruvka's algorithm: every tree picks its first edge to another
  tree, and pointer jumping finds the tree that results.
* A walk around each tree passes every edge once each way. Pointer jumping again
  gives every step its distance from the end of the walk; what lies below a vertex is
  what the walk visits between entering and leaving it.
* Extremes over such stretches of the walk come from blocks of eight, of eight times
  eight and so on, a few of which cover any stretch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.operators.numbering import numbered
from flightnet.session import stored


class Forest(NamedTuple):
    """``edges(edge, u, v, in_forest)`` and ``roots(id, root)``, the root being one vertex of each tree."""

    edges: DataFrame
    roots: DataFrame


def undirected(edges: DataFrame) -> DataFrame:
    """The different pairs of ``edges(u, v)`` with ``u < v``; loops and nulls go."""
    return edges.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _jumped(pointers: DataFrame) -> DataFrame:
    """``pointers(id, to)`` followed to where they end; an end points to itself."""
    moving = True
    while moving:
        ahead = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        jumped = stored(pointers.join(ahead, "to").select("id", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")))
        moving = not jumped.where("moved").isEmpty()
        pointers = jumped.select("id", "to")
    return pointers


def spanning_forest(edges: DataFrame) -> Forest:
    """A spanning forest of ``edges(u, v)``; vertices without an edge to another one are left out."""
    # Hashing has dealt out the pairs, so that these numbers favour no part of the graph.
    edges = stored(undirected(edges).withColumn("edge", F.monotonically_increasing_id()))
    roots = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct().withColumn("root", F.col("id"))
    between, taken = edges.select("edge", F.col("u").alias("a"), F.col("v").alias("b")), None
    while True:
        both = between.unionByName(between.select("edge", F.col("b").alias("a"), F.col("a").alias("b")))
        picks = stored(both.groupBy("a").agg(F.min(F.struct("edge", "b")).alias("pick")).select("a", "pick.*"))
        if picks.isEmpty():
            break
        taken = picks.select("edge") if taken is None else taken.unionByName(picks.select("edge"))
        # First edges form no circle, but two trees may pick the same one; the smaller of them stays the root.
        theirs = picks.select(F.col("a").alias("b"), F.col("edge").alias("their_edge"))
        stays = (F.col("edge") == F.col("their_edge")) & (F.col("a") < F.col("b"))
        merged = _jumped(picks.join(theirs, "b").select(F.col("a").alias("id"), F.when(stays, F.col("a")).otherwise(F.col("b")).alias("to")))
        of = lambda c: merged.select(F.col("id").alias(c), F.col("to").alias(f"new_{c}"))
        between = stored(between.join(of("a"), "a").join(of("b"), "b").where("new_a != new_b").select("edge", F.col("new_a").alias("a"), F.col("new_b").alias("b")))
        roots = stored(roots.join(of("root"), "root", "left").select("id", F.coalesce("new_root", "root").alias("root")))
    if taken is None:
        return Forest(edges.withColumn("in_forest", F.lit(True)), roots)
    marked = taken.distinct().withColumn("in_forest", F.lit(True))
    return Forest(stored(edges.join(marked, "edge", "left").select("edge", "u", "v", F.col("in_forest").isNotNull().alias("in_forest"))), roots)


def _steps_to_end(steps: DataFrame) -> DataFrame:
    """``(at, left)``: how many steps follow each of ``steps(at, next)``; the last of a walk has no next."""
    going = stored(steps.withColumn("left", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long")))
    while not going.where("next is not null").isEmpty():
        ahead = going.select(F.col("at").alias("aim"), F.col("next").alias("then"), F.col("left").alias("more"))
        # Steps that have reached the end look for numbers of their own that don't exist, so that they don't meet in one task.
        aimed = going.withColumn("aim", F.coalesce("next", -1 - F.col("at")))
        going = stored(aimed.join(ahead, "aim", "left").select("at", F.col("then").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")))
    return going.select("at", "left")


def rooted(forest: Forest) -> DataFrame:
    """Every vertex of the forest as ``(id, root, parent, low, high)``.

    Vertex ``x`` lies at or below ``y`` of the same tree if ``y.low <= x.low <= y.high``. A root
    has no parent, and its ``low`` is -1. Below ``y``, itself included, are ``(high - low + 1) / 2``
    vertices.
    """
    tree = forest.edges.where("in_forest")
    arcs = numbered(
        tree.select("edge", F.explode(F.array(F.struct(F.col("u").alias("from"), F.lit(True).alias("forth")), F.struct(F.col("v").alias("from"), F.lit(False).alias("forth")))).alias("arc")).select("edge", "arc.*"),
        "from", "edge", name="at",
    )
    # Whoever arrives at a vertex leaves it by the arc after the one that leads back.
    turns = arcs.groupBy(F.col("from").alias("id")).agg(F.min("at").alias("first"), F.max("at").alias("last")).join(forest.roots, "id")
    onward = F.when(F.col("at") < F.col("last"), F.col("at") + 1).when(F.col("id") != F.col("root"), F.col("first"))
    leads = arcs.withColumnRenamed("from", "id").join(turns, "id").select("edge", (~F.col("forth")).alias("forth"), onward.alias("next"))
    walk = _steps_to_end(arcs.join(leads, ["edge", "forth"]).select("at", "next"))
    passed = arcs.join(walk, "at").groupBy("edge").agg(F.max(F.when(F.col("forth"), F.col("left"))).alias("there"), F.max(F.when(~F.col("forth"), F.col("left"))).alias("back"))
    down = F.col("there") > F.col("back")
    below = tree.join(passed, "edge").select(
        F.when(down, F.col("v")).otherwise(F.col("u")).alias("id"),
        F.when(down, F.col("u")).otherwise(F.col("v")).alias("parent"),
        F.least("there", "back").alias("low"),
        F.greatest("there", "back").alias("high"),
    )
    members = forest.roots.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    tops = members.select(F.col("root").alias("id"), "root", F.lit(None).cast(tree.schema["u"].dataType).alias("parent"), F.lit(-1).cast("long").alias("low"), (2 * F.col("n") - 2).alias("high"))
    return stored(below.join(forest.roots, "id").select("id", "root", "parent", "low", "high").unionByName(tops))


def _covering(first: Column, end: Column, levels: int) -> Column:
    """The blocks ``(level, block)`` that together cover the places from ``first`` to before ``end``."""
    starts = [F.shiftright(first + ((1 << 3 * k) - 1), 3 * k) for k in range(levels + 1)]
    ends = [F.shiftright(end, 3 * k) for k in range(levels + 1)]
    none = F.array().cast("array<bigint>")
    between = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(none)
    blocks = []
    for k in range(levels):
        edges = F.concat(between(starts[k], starts[k + 1] * 8), between(ends[k + 1] * 8, ends[k]))
        numbers = F.when(starts[k + 1] < ends[k + 1], edges).otherwise(between(starts[k], ends[k]))
        blocks.append(F.arrays_zip(F.array_repeat(F.lit(k), F.size(numbers)).alias("level"), numbers.alias("block")))
    return F.concat(*blocks)


def extremes_below(vertices: DataFrame, values: DataFrame) -> DataFrame:
    """``(id, lowest, highest)``: extremes of ``values(root, low, lowest, highest)`` at or below each vertex but the roots.

    ``vertices`` are those of ``rooted``; each of them but the roots has a value.
    """
    longest = vertices.agg(F.max("high")).first()[0] or 0
    levels = max(1, -(-(int(longest) + 2).bit_length() // 3))
    extremes = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("low", 3 * k).alias("block")) for k in range(levels)]))
    blocks = stored(values.where("low >= 0").select("root", "lowest", "highest", each.alias("b")).groupBy("root", "b.level", "b.block").agg(*extremes))
    asked = vertices.where("low >= 0").select("id", "root", F.explode(_covering(F.col("low"), F.col("high") + 1, levels)).alias("b"))
    return asked.select("id", "root", "b.*").join(blocks, ["root", "level", "block"]).groupBy("id").agg(*extremes)
