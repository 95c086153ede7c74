"""The trip graph and its structural queries.

Vertices are the distinct, non-empty icao codes of accepted airports;
edges are legs between two coded airports, one directed edge per leg
(parallel edges and self-loops kept). Airports without a code stay out of
the graph but remain in every other query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.operators.components import component_labels
from flightnet.operators.network import Network
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL
from flightnet.session import materialize, spread


@dataclass(frozen=True)
class TripGraph:
    """Directed multigraph: ``vertices(id)`` and ``edges(src, route_id, dst)``."""

    vertices: DataFrame
    edges: DataFrame

    def materialized(self) -> "TripGraph":
        """The same graph with vertices and edges checkpointed once.

        Iterative searches read the edges at every level; without this each
        read would re-run the feed validation that defines them.
        """
        return TripGraph(materialize(self.vertices), materialize(self.edges))

    def adjacency(self) -> DataFrame:
        """Distinct directed pairs ``(src, dst)`` with their edge multiplicity ``mult``."""
        return self.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def coded(c: str):
    """Whether column ``c`` holds an airport code."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def codes(net: Network) -> DataFrame:
    """``(id)``: the vertices of the trip graph."""
    return net.airports.where(coded("icao")).select(F.col("icao").alias("id")).distinct()


def coded_legs(net: Network, *columns: str) -> DataFrame:
    """``(src, .., dst)`` of every leg between two codes, with further ``columns`` of it."""
    legs = net.legs().where(coded("src_code") & coded("dest_code"))
    return legs.select(F.col("src_code").alias("src"), *columns, F.col("dest_code").alias("dst"))


def trip_graph(net: Network) -> TripGraph:
    return TripGraph(codes(net), coded_legs(net, "route_id"))


# ---------------------------------------------------------------- structure
def graph_stats(graph: TripGraph) -> DataFrame:
    """One row: vertices, edges, distinct pairs, self-loops and vertices on no edge.

    Vertex rows and rows of distinct pairs are stacked and added up in one
    aggregation, without joining one-row results. Edges are spread by both ends
    first: a hub's pairs don't meet in one task, and both uses share the shuffle.
    """
    edges = spread(graph.edges.select("src", "dst"), "src", "dst")
    touched = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    zero = F.lit(0).cast("long")
    vertex_rows = graph.vertices.join(
        touched.withColumn("_touched", F.lit(True)), "id", "left"
    ).select(
        F.lit(1).alias("n_vertices"), zero.alias("n_edges"), F.lit(0).alias("n_pairs"), zero.alias("n_self_loops"),
        F.when(F.col("_touched").isNull(), 1).otherwise(0).alias("n_lonely"),
    )
    pair_rows = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).select(
        F.lit(0).alias("n_vertices"), F.col("mult").alias("n_edges"), F.lit(1).alias("n_pairs"),
        F.when(F.col("src") == F.col("dst"), F.col("mult")).otherwise(zero).alias("n_self_loops"), F.lit(0).alias("n_lonely"),
    )
    rows = vertex_rows.unionByName(pair_rows)
    return rows.agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in rows.columns])


def airport_degree(graph: TripGraph) -> DataFrame:
    """Per vertex: edges and distinct neighbouring codes leaving and arriving (0 when none)."""
    pairs = graph.adjacency()
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("mult").alias("out_edges"), F.count(F.lit(1)).alias("out_neighbors")
    )
    inc = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("mult").alias("in_edges"), F.count(F.lit(1)).alias("in_neighbors")
    )
    zero = F.lit(0).cast("long")
    return (
        graph.vertices.join(out, "id", "left")
        .join(inc, "id", "left")
        .select(
            "id",
            *[F.coalesce(F.col(c), zero).cast("long").alias(c)
              for c in ("out_edges", "in_edges", "out_neighbors", "in_neighbors")],
        )
    )


# ---------------------------------------------------------------- components
def connected_components(graph: TripGraph) -> DataFrame:
    """``(id, component)``: each vertex labelled with the smallest id of its weak component."""
    labels = component_labels(graph.edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    return graph.vertices.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(graph: TripGraph, components: DataFrame) -> DataFrame:
    """Vertices and edges (counted at their source) per component."""
    nv = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    per_src = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("k"))
    ne = per_src.join(components, "id").groupBy("component").agg(F.sum("k").alias("n_edges"))
    return nv.join(ne, "component", "left").select(
        "component", "n_vertices", F.coalesce(F.col("n_edges"), F.lit(0)).cast("long").alias("n_edges")
    )


def component_country_spread(net: Network, components: DataFrame) -> DataFrame:
    """Accepted airports and distinct countries per component (a shared code maps to all its airports)."""
    airports = net.airports.where(coded("icao")).select(F.col("icao").alias("id"), "country")
    return (
        components.join(airports, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_airports"), F.countDistinct("country").alias("n_countries"))
    )


GRAPH_VERTICES_SQL = ACCEPTED_NETWORK_SQL + """
SELECT id FROM vertices
"""

TRIP_GRAPH_STATS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges) p) AS n_pairs,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM vertices v
         WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = v.id OR e.dst = v.id)) AS n_lonely
"""

AIRPORT_DEGREE_SQL = ACCEPTED_NETWORK_SQL + """
SELECT v.id,
       (SELECT count(*) FROM edges e WHERE e.src = v.id) AS out_edges,
       (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_edges,
       (SELECT count(DISTINCT e.dst) FROM edges e WHERE e.src = v.id) AS out_neighbors,
       (SELECT count(DISTINCT e.src) FROM edges e WHERE e.dst = v.id) AS in_neighbors
FROM vertices v
"""

_COMPONENTS_CTE = """,
undirected AS MATERIALIZED (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT u.b, reach.root FROM reach JOIN undirected u ON u.a = reach.id WHERE reach.root < u.b),
components AS MATERIALIZED (SELECT id, min(root) AS component FROM reach GROUP BY id)
"""

CONNECTED_COMPONENTS_SQL = ACCEPTED_NETWORK_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + _COMPONENTS_CTE + """
SELECT id, component FROM components
"""

COMPONENT_SIZES_SQL = ACCEPTED_NETWORK_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + _COMPONENTS_CTE + """
SELECT c.component, count(*) AS n_vertices,
       (SELECT count(*) FROM edges e JOIN components x ON e.src = x.id WHERE x.component = c.component) AS n_edges
FROM components c GROUP BY c.component
"""

COMPONENT_COUNTRY_SPREAD_SQL = ACCEPTED_NETWORK_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + _COMPONENTS_CTE + """
SELECT c.component, count(*) AS n_airports, count(DISTINCT a.country) AS n_countries
FROM components c JOIN airports a ON a.icao = c.id GROUP BY c.component
"""
