"""Counting laws and approximation bounds against the exact figures."""

from __future__ import annotations

from flightnet.plans import jobs


def test_report_accounts_for_every_row(spark, odd):
    report = jobs.load_report(spark, odd).collect()
    feeds = {"country": "country_feed", "airline": "airline_feed", "airport": "airport_feed", "route": "route_feed"}
    for entity, feed in feeds.items():
        raw = spark.read.parquet(f"{odd}/{feed}.parquet").count()
        assert sum(r.n_rows for r in report if r.entity == entity) == raw
    loaded_routes = [r.n_rows for r in report if r.entity == "route" and r.status == "loaded"][0]
    assert loaded_routes == jobs.ingest_routes(spark, odd).count()


def test_city_totals_are_twice_the_legs(spark, odd):
    legs = jobs.route_legs(spark, odd).count()
    assert sum(r.total for r in jobs.city_traffic(spark, odd).collect()) == 2 * legs


def test_route_ids_unique_and_stable(spark, odd):
    a = jobs.ingest_routes(spark, odd)
    assert a.select("route_id").distinct().count() == a.count()
    b = sorted(r.route_id for r in jobs.ingest_routes(spark, odd).collect())
    assert b == sorted(r.route_id for r in a.collect())


def test_rejects_plus_accepted_give_back_raw(spark, odd):
    rejects = jobs.load_rejects(spark, odd).groupBy("entity").count().collect()
    n = {r.entity: r["count"] for r in rejects}
    assert n["route"] + jobs.ingest_routes(spark, odd).count() == spark.read.parquet(f"{odd}/route_feed.parquet").count()
    assert n["airport"] + jobs.ingest_airports(spark, odd).count() == spark.read.parquet(f"{odd}/airport_feed.parquet").count()


def test_approximations_within_bounds(spark, sf01):
    exact_pairs = jobs.route_legs(spark, sf01).select("src_city", "dest_city").distinct().count()
    est = jobs.approx_distinct_city_pairs(spark, sf01).first().est_pairs
    assert abs(est - exact_pairs) <= 0.02 * exact_pairs
    exact = {}
    legs = jobs.route_legs(spark, sf01).select("route_id").count()
    for r in jobs.network(spark, sf01).legs().select("src_airport_id", "dst_airport_id").collect():
        exact.setdefault(r.src_airport_id, set()).add(r.dst_airport_id)
    for r in jobs.approx_destinations_per_airport(spark, sf01).collect():
        assert abs(r.est_destinations - len(exact[r.airport_id])) <= 0.05 * len(exact[r.airport_id])
    top = jobs.top_airports(spark, sf01).collect()
    shares = {r.airport_id: r.est_share for r in jobs.approx_hub_share(spark, sf01).collect()}
    for r in top:
        assert abs(shares[r.airport_id] - r.total / (2 * legs)) <= 0.01 * r.total / (2 * legs)
    cities = [(r.city, r.total) for r in jobs.top_cities(spark, sf01).collect()]
    assert [(r.city, r.est_total) for r in jobs.approx_top_cities(spark, sf01).collect()] == cities
