"""CSV round trip, store save/load/reset, the whole load and the restartable stream."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from flightnet.operators.ingest import validate
from flightnet.plans import jobs
from flightnet.sources.feeds import read_feeds
from flightnet.streaming import routes as streams
from oracle import as_multiset, spark_rows
from small_network import write_small_network


def test_stream_ingest_survives_restart(spark, odd, scratch):
    # Split the route feed into four files; stream two, stop, add two, restart from the checkpoint.
    lines = read_feeds(spark, odd).route_lines
    staged = f"{scratch}/staged"
    lines.repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{scratch}/landing"
    os.makedirs(source)
    load = validate(read_feeds(spark, odd))
    airports, airlines = streams.fixed_lookups(load, f"{scratch}/lookups")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for batch in (parts[:2], parts[2:]):
        for name in batch:
            shutil.copy(f"{staged}/{name}", f"{source}/{name}")
        stream = streams.route_stream(spark, source, max_files_per_trigger=1)
        streams.start_route_ingest(stream, airports, airlines, out, ckpt).awaitTermination()
    got = streams.read_appended(spark, f"{out}/routes")
    expected = load.routes.drop("route_id")
    assert as_multiset(spark_rows(got.drop("route_id"))) == as_multiset(spark_rows(expected))
    assert got.select("route_id").distinct().count() == got.count()
    rejects = streams.read_appended(spark, f"{out}/rejects")
    assert rejects.count() == load.route_status.where("status <> 'loaded'").count()


def test_stream_ingest_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    folder, held = write_small_network(spark, f"{scratch}/feeds"), []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(1)), name, lambda df, *level: held.append(df) or df)
    assert jobs.stream_route_ingest(spark, folder, f"{scratch}/target").count() == jobs.ingest_routes(spark, folder).count()
    assert not held


def test_raw_route_lines_are_put_together_after_the_joins(spark, scratch, capsys):
    validate(read_feeds(spark, write_small_network(spark, scratch))).route_status.select("status", "raw").explain()
    above, joined = capsys.readouterr().out.split("Join", 1)
    assert " AS raw#" in above and " AS raw#" not in joined


def test_multi_file_route_feed(spark, odd, scratch):
    # The same feeds, with the route feed split into three part files.
    for name in ("country_feed", "airline_feed", "airport_feed", "trip_request"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    lines = read_feeds(spark, odd).route_lines
    lines.repartition(3).write.parquet(f"{scratch}/route_feed.parquet")
    split = jobs.ingest_routes(spark, scratch)
    whole = jobs.ingest_routes(spark, odd)
    assert split.select("route_id").distinct().count() == split.count()
    assert as_multiset(spark_rows(split.drop("route_id"))) == as_multiset(spark_rows(whole.drop("route_id")))
    assert sorted(r.route_id for r in split.collect()) == sorted(r.route_id for r in jobs.ingest_routes(spark, scratch).collect())
    assert streams.route_feed_source(spark, scratch) == (f"{scratch}/route_feed.parquet", None)
    streamed = jobs.stream_route_ingest(spark, scratch)
    assert as_multiset(spark_rows(streamed.drop("route_id"))) == as_multiset(spark_rows(whole.drop("route_id")))


def test_running_counts_survive_restart(spark, odd, scratch):
    # Stream half of the route files, stop, land the rest, restart from the same checkpoint.
    lines = read_feeds(spark, odd).route_lines
    staged = f"{scratch}/staged"
    lines.repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{scratch}/landing"
    os.makedirs(source)
    load = validate(read_feeds(spark, odd))
    airports, airlines = streams.fixed_lookups(load, f"{scratch}/lookups")
    counts = {"status": streams.status_counts, "city": streams.city_counts}
    for batch in (parts[:2], parts[2:]):
        for name in batch:
            shutil.copy(f"{staged}/{name}", f"{source}/{name}")
        stream = streams.route_stream(spark, source, max_files_per_trigger=1)
        for label, count in counts.items():
            counted = lambda batch, count=count: count(batch, airports, airlines)
            streams.start_counts(stream, counted, f"{scratch}/{label}", f"{scratch}/{label}-ckpt").awaitTermination()
    statuses = {r.status: r.n_rows for r in streams.running_counts(spark, f"{scratch}/status").collect()}
    expected = {r.status: r.n_rows for r in load.report().collect() if r.entity == "route"}
    assert statuses == expected
    cities = spark_rows(streams.running_counts(spark, f"{scratch}/city"))
    assert as_multiset(cities) == as_multiset(spark_rows(jobs.city_traffic(spark, odd)))


def test_stream_jobs_resume_and_replay_a_half_written_batch(spark, odd, scratch, monkeypatch):
    for name in ("country_feed", "airline_feed", "airport_feed"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    read_feeds(spark, odd).route_lines.repartition(3).write.parquet(f"{scratch}/route_feed.parquet")
    rejects_of, seen = streams.rejects_of, []

    def stopped(entity, checked):
        seen.append(entity)
        if len(seen) == 2:
            raise RuntimeError("stopped after the second batch's routes, before its rejects")
        return rejects_of(entity, checked)

    monkeypatch.setattr(streams, "rejects_of", stopped)
    with pytest.raises(StreamingQueryException):
        jobs.stream_route_ingest(spark, scratch, f"{scratch}/target", files_per_trigger=1)
    expected = as_multiset(spark_rows(jobs.ingest_routes(spark, odd).drop("route_id")))
    for _ in range(2):
        got = jobs.stream_route_ingest(spark, scratch, f"{scratch}/target", files_per_trigger=1)
        assert as_multiset(spark_rows(got.drop("route_id"))) == expected
        assert got.select("route_id").distinct().count() == got.count()
    assert len(seen) == 4
    hours = [spark_rows(jobs.stream_arrivals_per_hour(spark, scratch, f"{scratch}/hours", files_per_trigger=2)) for _ in range(2)]
    assert hours[0] and as_multiset(hours[0]) == as_multiset(hours[1])
