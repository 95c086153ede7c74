"""What the network would lose if one airline stopped flying, for every airline at once.

A connection is lost only with the one airline that flies it alone. Whether such losses
split the network depends on everything that the others fly, so for each airline all
other edges are contracted. Airlines share most of that work: they are split into eight
groups, each group contracts the edges of the other seven, and what is left is split
again. An edge is in one group at a time, and only vertices on edges of the group stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.operators.components import component_labels
from flightnet.operators.graph import coded
from flightnet.operators.network import Network
from flightnet.operators.numbering import numbered
from flightnet.session import stored

# Airlines are split into 2^3 groups at a time.
SPLIT_BITS = 3
# A vertex of a group is one number: the group, then so many bits for the vertex.
VERTEX_BITS = 40


def _only_airline() -> Column:
    """The airline of all rows of a group; null if they have several, or one that is not known."""
    return F.when((F.count("airline_id") == F.count(F.lit(1))) & (F.min("airline_id") == F.max("airline_id")), F.min("airline_id")).alias("airline_id")


def _in_group(group: Column, vertex: str) -> Column:
    return F.shiftleft(group, VERTEX_BITS).bitwiseOR(F.col(vertex))


def _contracted(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``edges(u, v, ...)`` between the components of ``labels(id, component)``, each once; those inside one go."""
    for end in ("u", "v"):
        edges = edges.join(labels.select(F.col("id").alias(end), F.col("component").alias("to")), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    return edges.where("u != v").distinct()


def _ends(edges: DataFrame, *others: str) -> DataFrame:
    return edges.select(*others, F.explode(F.array("u", "v")).alias("id")).distinct()


def cut_off(links: DataFrame) -> DataFrame:
    """``(airline_id, n_cut_off)``: the vertices outside the largest piece of each component without the airline's ``links(u, v, airline_id)``.

    Links without an airline always stay. Airlines that split nothing may be missing.
    """
    always = component_labels(links.where("airline_id IS NULL"))
    sizes = _ends(links).join(always, "id", "left").groupBy(F.coalesce("component", "id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    edges = stored(_contracted(links.where("airline_id IS NOT NULL").select("u", "v", "airline_id"), always))
    nodes = numbered(sizes.join(_ends(edges), "id", "left_semi"), "id")
    airlines = numbered(edges.select("airline_id").distinct(), "airline_id", name="place")
    number_of = lambda end: nodes.select(F.col("id").alias(end), F.col("number").alias(f"number_{end}"))
    edges = edges.join(airlines, "airline_id").join(number_of("u"), "u").join(number_of("v"), "v")
    edges = stored(edges.select("place", F.col("number_u").alias("u"), F.col("number_v").alias("v")))
    nodes = nodes.select(F.lit(0).cast("long").alias("group"), F.col("number").alias("vertex"), "n")

    n_airlines, level = airlines.count(), 0
    while 1 << SPLIT_BITS * level < n_airlines:
        level += 1
    while level and not edges.isEmpty():
        level -= 1
        own = F.shiftright("place", SPLIT_BITS * level)
        # The parts of a group that hold any airline.
        last = F.lit((n_airlines - 1) >> SPLIT_BITS * level)
        parts = lambda group: F.explode(F.sequence(F.shiftleft(group, SPLIT_BITS), F.least(F.shiftleft(group + 1, SPLIT_BITS) - 1, last)))
        others = edges.select("u", "v", own.alias("own"), parts(F.shiftright("place", SPLIT_BITS * (level + 1))).alias("part")).where("part != own")
        labels = stored(component_labels(others.select(_in_group(F.col("part"), "u").alias("u"), _in_group(F.col("part"), "v").alias("v"))))
        inside = stored(_contracted(edges.select("place", _in_group(own, "u").alias("u"), _in_group(own, "v").alias("v")), labels))
        split = nodes.select(parts(F.col("group")).alias("part"), "vertex", "n").select(_in_group(F.col("part"), "vertex").alias("id"), "n")
        merged = split.join(labels, "id", "left").groupBy(F.coalesce("component", "id").alias("id")).agg(F.sum("n").alias("n"))
        vertex = lambda c: F.col(c).bitwiseAND(F.lit((1 << VERTEX_BITS) - 1))
        nodes = stored(merged.join(_ends(inside), "id", "left_semi").select(F.shiftright("id", VERTEX_BITS).alias("group"), vertex("id").alias("vertex"), "n"))
        edges = inside.select("place", vertex("u").alias("u"), vertex("v").alias("v"))

    # Every group is one airline now, and its edges join the pieces that it would leave.
    whole = component_labels(edges.select(_in_group(F.col("place"), "u").alias("u"), _in_group(F.col("place"), "v").alias("v")))
    pieces = nodes.select("group", _in_group(F.col("group"), "vertex").alias("id"), "n").join(whole, "id")
    lost = pieces.groupBy("group", "component").agg((F.sum("n") - F.max("n")).alias("n")).groupBy(F.col("group").alias("place")).agg(F.sum("n").alias("n_cut_off"))
    return lost.join(airlines, "place").select("airline_id", "n_cut_off")


def losses(flights: DataFrame) -> DataFrame:
    """``(airline_id, n_pairs_lost, n_unserved, n_cut_off)`` from ``flights(src, dst, airline_id)``, for airlines that lose anything.

    Repeated flights and those that end where they start change nothing.
    """
    pairs = stored(flights.where("src != dst").groupBy("src", "dst").agg(_only_airline()))
    known = F.col("airline_id").isNotNull()
    ends = pairs.select("airline_id", F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(_only_airline())
    links = stored(pairs.groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(_only_airline()))
    count = lambda rows, name: rows.where(known).groupBy("airline_id").agg(F.count(F.lit(1)).alias(name))
    return count(pairs, "n_pairs_lost").join(count(ends, "n_unserved"), "airline_id", "left").join(cut_off(links), "airline_id", "left").na.fill(0)


def shutdown_impact(net: Network) -> DataFrame:
    """``(airline_id, n_pairs_lost, n_unserved, n_cut_off)`` for each airline, as if it alone stopped flying.

    ``n_pairs_lost`` are ordered pairs of airport codes without any other direct
    connection, ``n_unserved`` codes that keep none at all, and ``n_cut_off`` those outside
    the largest piece of what was connected before.
    """
    flights = net.legs().where(coded("src_code") & coded("dest_code")).select(F.col("src_code").alias("src"), F.col("dest_code").alias("dst"), "airline_id")
    return net.airlines.select("airline_id").join(losses(flights), "airline_id", "left").na.fill(0)
