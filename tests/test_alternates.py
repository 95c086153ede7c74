from __future__ import annotations

import math
import random

import pytest

from flightnet.operators import alternates
from flightnet.operators.alternates import alternate_airports
from flightnet.session import stored


def km(a: tuple, b: tuple) -> float:
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def check(spark, airports: list[tuple]) -> None:
    rows = alternate_airports(spark.createDataFrame(airports, "airport_id long, latitude double, longitude double")).collect()
    valid = {i: (lat, lon) for i, lat, lon in airports if lat is not None and abs(lat) <= 90 and abs(lon) <= 180}
    found = {r.airport_id: (r.alternate_id, r.km) for r in rows}
    assert len(found) == len(rows) == (len(valid) if len(valid) > 1 else 0)
    for i, (other, distance) in found.items():
        all_km = {j: km(valid[i], p) for j, p in valid.items() if j != i}
        least = min(all_km.values())
        assert other == min(j for j, d in all_km.items() if d <= least + 1e-6)
        assert distance == pytest.approx(least, abs=2e-6)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    spots = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(150)]
    # A crowded city, shared positions, both poles, the 180th meridian, and neighbours less than 1 mm apart.
    spots += [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(150)] + [(10.0, 20.0)] * 3 + [(0.0, -0.0), (-0.0, 0.0)]
    spots += [(90.0, 0.0), (89.9, 10.0), (89.9, -170.0), (-90.0, 5.0), (-89.5, 90.0), (5.0, 180.0), (5.0, -180.0), (5.001, -179.999)]
    spots += [(60.0, 60.0), (60.000000002, 60.0), (60.1, 60.0), (60.100000001, 60.0), (91.0, 0.0), (0.0, 181.0), (None, 5.0)]
    rng.shuffle(spots)
    check(spark, [(i, *p) for i, p in enumerate(spots)])


def test_few_airports_far_apart(spark):
    check(spark, [(1, 90.0, 0.0), (2, -90.0, 0.0)])
    check(spark, [(1, 10.0, 0.0)])
    check(spark, [(7, 1.0, 1.0), (3, 1.0, 1.0)])


def test_writes_few_rows_for_each_airport(spark, monkeypatch):
    written = []

    def counted(df):
        out = stored(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(alternates, "stored", counted)
    rng = random.Random(4)
    spots = [(i, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(400)]
    check(spark, spots)
    assert sum(written) < 12 * len(spots)
