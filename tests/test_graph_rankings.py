"""Ranks, round-trip groups and transfer demand on random graphs, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from flightnet.operators.graph import TripGraph
from flightnet.operators.round_trips import round_trip_groups


def graph(spark, vertices: list[str], edges: list[tuple[str, str]]) -> TripGraph:
    rows = [(s, i, d) for i, (s, d) in enumerate(edges)]
    return TripGraph(spark.createDataFrame([(v,) for v in vertices], "id string"), spark.createDataFrame(rows, "src string, route_id long, dst string"))


def mixed_graph(seed: int) -> tuple[list[str], list[tuple[str, str]]]:
    """Parts with parallel edges, loops, dead ends, rings that never settle, and lone vertices."""
    rng = random.Random(seed)
    edges = []
    for part in range(8):
        n = rng.randint(3, 30)
        edges += [(f"{part}.{rng.randrange(n)}", f"{part}.{int(n * rng.random() ** 2)}") for _ in range(int(n * rng.choice([0.8, 1.5, 3])))]
    edges += [("h", f"s{i}") for i in range(9)] + [(f"s{i}", "h") for i in range(9)] + [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)] + [("r0", "r1")] * 3
    return sorted({v for e in edges for v in e} | {"alone", "apart"}), edges


def test_groups_reach_each_other_there_and_back(spark):
    ids, edges = mixed_graph(2)
    # A chain of rings: each reaches the next, none the one before.
    for k in range(40):
        edges += [(f"k{k:02}a", f"k{k:02}b"), (f"k{k:02}b", f"k{k:02}a"), (f"k{k:02}a", f"k{k + 1:02}a")]
    ids = sorted({*ids, *(v for e in edges for v in e)})
    onward = defaultdict(set)
    for s, d in edges:
        onward[s].add(d)
    reach = {}
    for v in ids:
        seen, ahead = {v}, [v]
        while ahead:
            new = onward[ahead.pop()] - seen
            seen |= new
            ahead += new
        reach[v] = seen
    g = graph(spark, ids, edges)
    found = {r.id: r.round_trip_group for r in round_trip_groups(g.vertices, g.edges).collect()}
    assert found == {v: min(w for w in reach[v] if v in reach[w]) for v in ids}
