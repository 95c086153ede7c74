"""Expected values on the hand-written network (see small_network.py)."""

from __future__ import annotations

from collections import Counter

import pytest

from flightnet.operators import graph, lookups, traffic
from flightnet.operators.ingest import validate
from flightnet.operators.network import Network
from flightnet.plans import jobs
from flightnet.sources.feeds import read_feeds
from small_network import write_small_network


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_small_network(spark, str(tmp_path_factory.mktemp("small")))


@pytest.fixture(scope="module")
def load(spark, folder):
    return validate(read_feeds(spark, folder))


@pytest.fixture(scope="module")
def net(load):
    return Network.from_load(load)


@pytest.fixture(scope="module")
def tg(net):
    return graph.trip_graph(net)


def report(load):
    return {(r.entity, r.status): r.n_rows for r in load.report().collect()}


def test_statuses(load):
    assert report(load) == {
        ("country", "loaded"): 5,
        ("airline", "loaded"): 4, ("airline", "placeholder"): 2, ("airline", "unknown_country"): 2,
        ("airport", "loaded"): 7, ("airport", "unknown_country"): 1, ("airport", "malformed"): 1,
        ("route", "loaded"): 10, ("route", "unknown_airport"): 1, ("route", "unknown_airline"): 1,
        ("route", "malformed"): 1,
    }


def test_accepted_rows(net):
    airlines = {r.airline_id: r for r in net.airlines.collect()}
    assert sorted(airlines) == [10, 11, 12, 13]
    assert airlines[12].active is False and airlines[10].active is True
    assert airlines[13].country is None
    assert airlines[10].alias is None
    airports = {r.airport_id: r for r in net.airports.collect()}
    assert sorted(airports) == [1, 2, 3, 4, 5, 6, 7]
    assert airports[3].country == "Cap d'Or, North" and airports[3].time_zone is None
    assert airports[2].name == 'Bravo "B"' and airports[2].latitude == -11.25 and airports[2].altitude == -5
    assert airports[6].iata is None and airports[7].icao is None
    countries = [r.name for r in net.countries.collect()]
    assert countries.count("Borin") == 2 and "Cap d'Or, North" in countries


def test_rejects_and_report_laws(load):
    rejects = load.rejects().collect()
    assert Counter((r.entity, r.status) for r in rejects) == Counter({
        ("airline", "placeholder"): 2, ("airline", "unknown_country"): 2,
        ("airport", "unknown_country"): 1, ("airport", "malformed"): 1,
        ("route", "unknown_airport"): 1, ("route", "unknown_airline"): 1, ("route", "malformed"): 1,
    })
    assert {r.record_id for r in rejects if r.entity == "airport"} == {8, 9}
    short = [r for r in rejects if r.status == "malformed" and r.entity == "route"][0]
    assert short.raw[:4] == ["AA", "10", "AAA", "1"] and short.raw[5] is None


def test_relationships(net):
    assert net.outbound().count() == 9
    assert net.inbound().count() == 10
    assert net.route_airline().count() == 9
    assert net.airport_country().count() == 10
    assert net.airline_country().count() == 3


def test_legs_graph_sizes(net, tg):
    assert net.legs().count() == 9
    assert tg.vertices.count() == 6
    assert tg.edges.count() == 8


def test_lookups(net):
    assert [r.name for r in lookups.airports_in_country(net, "Cap d'Or, North").collect()] == ["O'Neil"]
    assert lookups.airports_in_country(net, "Cap d\\'Or, North").count() == 0
    assert [r.name for r in lookups.active_airlines_in_country(net, "Arden").collect()] == ["Arden Air"]
    assert lookups.routes_with_stops(net, 1).count() == 1
    assert lookups.codeshare_routes(net).count() == 2
    assert [tuple(r) for r in traffic.country_with_most_airports(net).collect()] == [("Arden", 3)]
    assert {r.missing for r in lookups.dangling_routes(net).collect()} == {"src"}
    assert {r.airport_id for r in lookups.isolated_airports(net).collect()} == {6}


def test_city_traffic(net):
    got = {r.city: (r.out_count, r.in_count, r.total) for r in traffic.city_traffic(net).collect()}
    assert got == {"Springfield": (5, 3, 8), "Dale": (3, 3, 6), "Cove": (1, 1, 2), "End": (0, 1, 1), "Gap": (0, 1, 1)}
    top = [r.city for r in traffic.top_cities(net, 3).collect()]
    assert top == ["Springfield", "Dale", "Cove"]


def trips(df):
    return sorted((r.hops, tuple(r.airports)) for r in df.collect())


def test_components(tg):
    got = {r.id: r.component for r in graph.connected_components(tg).collect()}
    assert got == {"AAAA": "AAAA", "BBBB": "AAAA", "CCCC": "AAAA", "DDDD": "AAAA", "EEEE": "AAAA", "FFFF": "FFFF"}


def test_batch_requests(spark, folder):
    got = {r.request_id: (r.hops, r.n_trips) for r in jobs.batch_trip_hops(spark, folder).collect()}
    assert got == {1: (2, 3), 2: (3, 3), 3: (None, 0), 4: (0, 1), 5: (None, 0), 6: (None, 0),
                   7: (None, 0), 8: (None, 0)}
    paths = Counter(r.request_id for r in jobs.batch_shortest_trips(spark, folder).collect())
    assert paths == Counter({1: 3, 2: 3, 4: 1})
    status = {r.request_id: r.status for r in jobs.validate_trip_requests(spark, folder).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "same_ends", 5: "ok", 6: "unknown_src",
                      7: "unknown_dst", 8: "bad_limit"}
    volume = sorted(tuple(r) for r in jobs.trip_request_volume(spark, folder).collect())
    assert [v[1:] for v in volume] == [(7, 3), (1, 0)]
