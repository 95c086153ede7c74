"""Trip search and components against plain-Python breadth-first search and union-find."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import strategies as st

import brute
from flightnet.operators import graph
from flightnet.operators.graph import TripGraph
from flightnet.plans import jobs


def trip_set(df):
    return Counter((r.hops, tuple(r.airports), tuple(r.route_ids)) for r in df.collect())


def brute_set(rows):
    return Counter(rows)


@pytest.fixture(scope="module")
def odd_graph(spark, odd):
    g = jobs.trip_graph(spark, odd)
    vertices = {r.id for r in g.vertices.collect()}
    edges = [(r.src, r.route_id, r.dst) for r in g.edges.collect()]
    return g, vertices, edges


def test_components_match_union_find(odd_graph):
    g, vertices, edges = odd_graph
    got = {r.id: r.component for r in graph.connected_components(g).collect()}
    assert got == brute.components(vertices, edges)


def test_batch_hops_and_trips_match_bfs(spark, odd, odd_graph):
    _, vertices, edges = odd_graph
    hops = jobs.batch_trip_hops(spark, odd).collect()
    expected_trips = Counter()
    for r in hops:
        exp = brute.shortest_trips(vertices, edges, r.src_code, r.dst_code, r.hop_limit)
        assert (r.hops, r.n_trips) == ((exp[0][0] if exp else None), len(exp)), r
        for h, a, rr in exp:
            expected_trips[(r.request_id, h, a, rr)] += 1
    got = Counter((r.request_id, r.hops, tuple(r.airports), tuple(r.route_ids))
                  for r in jobs.batch_shortest_trips(spark, odd).collect())
    assert got == expected_trips


codes = st.sampled_from(["A", "B", "C", "D", "E", "F"])
