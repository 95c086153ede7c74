"""Late route lines against a plain running maximum, and ad hoc SQL over the views."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from flightnet import schemas
from flightnet.operators import quality
from flightnet.operators.ingest import validate
from flightnet.operators.network import Network
from flightnet.plans import jobs
from flightnet.sources.feeds import read_feeds, with_line_ids
from oracle import as_multiset, spark_rows


def brute_late_lines(path: str, hours: int = 6) -> set[int]:
    stamps = pq.read_table(path, columns=["received_at"]).column("received_at").to_pylist()
    window = hours * 3600
    late, latest = set(), None
    for i, ts in enumerate(stamps):
        if latest is not None and ts is not None and int(ts.timestamp()) // window < int(latest.timestamp()) // window:
            late.add(i)
        if ts is not None and (latest is None or ts > latest):
            latest = ts
    return late


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_late_lines_match_running_maximum(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r.line_id for r in quality.late_route_lines(read_feeds(spark, folder)).collect()}
    assert got == brute_late_lines(f"{folder}/route_feed.parquet")


def test_late_lines_across_blocks(spark, sf01):
    # Two-line blocks, so the prefix maximum over earlier blocks is exercised.
    original = quality.LATE_BLOCK_BITS
    quality.LATE_BLOCK_BITS = 1
    try:
        got = {r.line_id for r in quality.late_route_lines(read_feeds(spark, sf01)).collect()}
    finally:
        quality.LATE_BLOCK_BITS = original
    assert got == brute_late_lines(f"{sf01}/route_feed.parquet")


def test_adhoc_sql_binds_parameters(spark, sf001):
    net = Network.from_load(validate(read_feeds(spark, sf001)))
    got = net.sql("SELECT count(*) AS n FROM airports WHERE altitude >= :a", {"a": 1000}).first().n
    assert got == net.airports.where("altitude >= 1000").count()
    legs = net.sql("SELECT count(*) AS n FROM legs").first().n
    assert legs == net.legs().count()
    assert jobs.adhoc_sql(spark, sf001).count() > 0


def test_adhoc_sql_refuses_writes(spark, sf001):
    net = Network.from_load(validate(read_feeds(spark, sf001)))
    with pytest.raises(ValueError):
        net.sql("DROP VIEW airports")


def test_late_lines_are_the_same_in_one_file_and_in_many(spark, sf001, scratch):
    lines = pq.read_table(f"{sf001}/route_feed.parquet")
    for k, start in enumerate(range(0, len(lines), 500)):
        pq.write_table(lines.slice(start, 500), f"{scratch}/part-{k:03}.parquet")
    whole = read_feeds(spark, sf001)
    split = replace(whole, routes=with_line_ids(spark.read.schema(schemas.ROUTE_FEED).parquet(scratch)))
    one, many = (as_multiset(spark_rows(quality.late_route_lines(f).drop("line_id"))) for f in (whole, split))
    assert one and one == many
