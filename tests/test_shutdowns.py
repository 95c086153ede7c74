"""Losses by airline, against taking each airline out of the network in turn."""

from __future__ import annotations

import random

from flightnet.operators.shutdowns import losses
from flightnet.plans import jobs


def outside_largest(vertices: set, pairs: set) -> int:
    """Vertices outside the largest piece of ``vertices`` that ``pairs`` connect."""
    near: dict = {v: set() for v in vertices}
    for u, v in pairs:
        if u in near:
            near[u].add(v)
            near[v].add(u)
    left, largest = set(vertices), 0
    while left:
        piece, ahead = set(), [next(iter(left))]
        while ahead:
            piece.add(v := ahead.pop())
            ahead += near[v] - piece
        left -= piece
        largest = max(largest, len(piece))
    return len(vertices) - largest


def components(pairs: set) -> list[set]:
    found: dict = {}
    for u, v in pairs:
        a, b = found.setdefault(u, {u}), found.setdefault(v, {v})
        if a is not b:
            a |= b
            found.update(dict.fromkeys(b, a))
    return list({id(c): c for c in found.values()}.values())


def one_by_one(flights: list[tuple]) -> dict:
    flights = [f for f in flights if f[0] != f[1]]
    pairs = {f[:2] for f in flights}
    wholes, out = components(pairs), {}
    for airline in {f[2] for f in flights} - {None}:
        kept = {f[:2] for f in flights if f[2] != airline}
        served = {v for p in kept for v in p}
        out[airline] = (len(pairs - kept), len({v for p in pairs for v in p} - served), sum(outside_largest(whole, kept) for whole in wholes))
    return out


def test_random_networks(spark):
    # Airlines of several parts of the network, sparse and dense ones; 70 of them are split three times.
    rng, flights = random.Random(5), []
    for part in range(12):
        n = rng.randint(2, 30)
        for _ in range(int(n * rng.choice([0.8, 1.2, 2.5]))):
            airline = None if rng.random() < 0.05 else rng.choice([rng.randrange(70), part, 99])
            flights += [(f"{part}-{rng.randrange(n)}", f"{part}-{rng.randrange(n)}", airline)] * rng.choice([1, 1, 2])
    want = {a: lost for a, lost in one_by_one(flights).items() if any(lost)}
    rows = losses(spark.createDataFrame(flights, "src string, dst string, airline_id long")).collect()
    assert {r.airline_id: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
    assert max(n_cut_off for *_, n_cut_off in want.values()) > 10


def test_every_airline_has_a_row(spark, sf001):
    net = jobs.network(spark, sf001)
    legs = net.legs().where("src_code != '' AND dest_code != ''").select("src_code", "dest_code", "airline_id").collect()
    want = dict.fromkeys((r.airline_id for r in net.airlines.collect()), (0, 0, 0)) | one_by_one([tuple(r) for r in legs])
    rows = jobs.airline_shutdown_impact(spark, sf001).collect()
    assert {r.airline_id: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)


def test_networks_without_losses(spark):
    schema = "src string, dst string, airline_id long"
    assert losses(spark.createDataFrame([], schema)).collect() == []
    assert losses(spark.createDataFrame([("a", "b", 1), ("a", "b", 2), ("c", "c", 3), ("d", "e", None)], schema)).collect() == []
