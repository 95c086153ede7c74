"""Flying distances against Dijkstra's algorithm in plain Python."""

from __future__ import annotations

import heapq
import math

import pytest

from flightnet.operators import distances
from flightnet.operators.network import Network
from flightnet.plans import jobs
from flightnet.session import materialize


def km(a, b) -> float:
    unit = lambda p: (math.cos(p[0]) * math.cos(p[1]), math.cos(p[0]) * math.sin(p[1]), math.sin(p[0]))
    return 2 * 6371 * math.asin(min(1.0, math.dist(unit([math.radians(x) for x in a]), unit([math.radians(x) for x in b])) / 2))


def test_distances_match_dijkstra(spark, odd):
    net = jobs.network(spark, odd)
    places = {r.airport_id: (r.icao, (r.latitude, r.longitude)) for r in net.airports.collect()
              if r.icao and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    out: dict[str, list] = {}
    for a, b in {(r.src_airport_id, r.dst_airport_id) for r in net.legs().select("src_airport_id", "dst_airport_id").collect()}:
        if a in places and b in places:
            out.setdefault(places[a][0], []).append((places[b][0], km(places[a][1], places[b][1])))
    got = {r.id: r for r in jobs.distance_from_airport(spark, odd).collect()}
    src = next(r.id for r in got.values() if r.via is None)
    best, queue = {}, [(0.0, src)]
    while queue:
        far, code = heapq.heappop(queue)
        if code not in best:
            best[code] = far
            for to, leg in out.get(code, []):
                heapq.heappush(queue, (far + leg, to))
    assert {i: r.km for i, r in got.items()} == pytest.approx(best, abs=1e-4)
    for code in got:
        seen = set()
        while got[code].via is not None:
            assert code not in seen
            seen.add(code)
            code = got[code].via
        assert code == src


def test_unknown_code_gives_no_rows(spark, odd):
    assert distances.distances_from(jobs.network(spark, odd), "no such code").count() == 0


def test_few_codes_are_sent_to_the_lengths(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(distances, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df))
    airports = spark.createDataFrame([(i, f"name {i}", f"C{i}", "city", "country", 0.0, float(i)) for i in range(5)], "airport_id long, name string, icao string, city string, country string, latitude double, longitude double")
    routes = spark.createDataFrame([(i, 0, None, None, i, i + 1) for i in range(4)], "route_id long, stops int, codeshare string, airline_id long, src_airport_id long, dst_airport_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r.id: r.via for r in distances.distances_from(Network(None, None, airports, routes), "C0").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {"C0": None, **{f"C{i + 1}": f"C{i}" for i in range(4)}}
    assert sum("BroadcastHashJoin [src#" in plan for plan in plans) >= 4
