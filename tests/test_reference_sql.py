"""Each query against its reference SQL, run independently in DuckDB over the raw feeds."""

from __future__ import annotations

import pytest

from flightnet.operators import  lookups, network
from flightnet.plans import jobs
from flightnet.streaming import routes
from oracle import as_multiset, duckdb_rows, spark_rows


ROUTE_ID_CASES = {
    "route_legs": (jobs.route_legs, lookups.ROUTE_LEGS_SQL),
    "routes_with_stops": (jobs.routes_with_stops, lookups.ROUTES_WITH_ONE_STOP_SQL),
    "codeshare_routes": (jobs.codeshare_routes, lookups.CODESHARE_ROUTES_SQL),
    "dangling_routes": (jobs.dangling_routes, lookups.DANGLING_ROUTES_SQL),
    "ingest_routes": (jobs.ingest_routes, lookups.INGEST_ROUTES_SQL),
    "graph_edges": (jobs.graph_edges, lookups.GRAPH_EDGES_SQL),
    "edges_route_airline": (jobs.edges_route_airline, lookups.EDGES_ROUTE_AIRLINE_SQL),
    "edges_outbound": (jobs.edges_outbound, lookups.EDGES_OUTBOUND_SQL),
    "edges_inbound": (jobs.edges_inbound, lookups.EDGES_INBOUND_SQL),
}


@pytest.mark.parametrize("name", sorted(ROUTE_ID_CASES))
def test_route_id_queries_match_reference_sql(spark, odd, name):
    job, sql = ROUTE_ID_CASES[name]
    expected = duckdb_rows(odd, sql, numbered=True)
    assert as_multiset(spark_rows(job(spark, odd))) == as_multiset(expected)
