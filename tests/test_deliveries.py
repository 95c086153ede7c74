"""Line ids and listing changes on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from flightnet import schemas
from flightnet.operators import deliveries

T0 = dt.datetime(2026, 1, 1)


def test_copies_take_neighbouring_ids_beyond_one_run(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "COPIES_PER_RUN", 3)
    line = lambda airline_id, at: ("AA", airline_id, "AAA", 1, "BBB", 2, "", 0, "738", at)
    rows = [line(2, T0)] * 8 + [line(None, T0), line(1, T0 + dt.timedelta(seconds=59)), line(1, T0 + dt.timedelta(minutes=1))]
    got = deliveries.numbered_route_lines(spark.createDataFrame(rows, schemas.ROUTE_FEED).repartition(3)).collect()
    minute = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
    places = sorted((r.route_id - minute * 10**9, r.airline_id) for r in got)
    assert places == [(1, None), *[(p, 2) for p in range(2, 10)], (10, 1), (10**9 + 1, 1)]


def test_route_that_pauses_gives_a_row_each_time(spark):
    at = [T0 + dt.timedelta(hours=h) for h in (0, 6, 30)]
    rows = [(at[0], 1, 2, 3), (at[0], 1, 2, 3), (at[2], 1, 2, 3), (at[1], None, 2, 3), (at[2], None, 2, 3)]
    got = deliveries.route_changes(spark.createDataFrame(rows, schemas.ROUTE_LISTING)).collect()
    assert {(at.index(r.delivered_at), r.airline_id, r.change) for r in got} == {
        (1, 1, "disappeared"), (1, None, "appeared"), (2, 1, "appeared")}
    assert len(got) == 3


def test_empty_tables(spark):
    assert deliveries.route_changes(spark.createDataFrame([], schemas.ROUTE_LISTING)).count() == 0
    assert deliveries.numbered_route_lines(spark.createDataFrame([], schemas.ROUTE_FEED)).count() == 0
