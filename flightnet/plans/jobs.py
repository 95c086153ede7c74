"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw feeds (``country_feed.parquet`` and so on). Each
job reads the feeds, validates them lazily and runs one operator, so
Spark plans the whole chain — scan, validation joins and the query — as
one optimised plan with pruned columns and pushed-down filters.

Parameterised queries take their parameters as keyword arguments. When a
parameter is not given, the job derives a sensible one from the data
itself (for example the country with most airports, or the first stored
trip request whose two codes are known airports), so a job always
exercises real input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightnet import schemas
from flightnet.operators import airline_trips, alternates, approx, deliveries, distances, loading, lookups, quality, round_trips, search, shutdowns, traffic
from flightnet.operators import graph as graph_ops
from flightnet.operators import requests as requests_ops
from flightnet.operators.cut_vertices import cut_vertices
from flightnet.operators.ingest import Load, validate
from flightnet.operators.network import Network
from flightnet.operators.pagerank import page_ranks
from flightnet.session import scratch_path, stored
from flightnet.sources import graph_files, store
from flightnet.sources.csv import read_feed_csv, write_feed_csv
from flightnet.sources.feeds import read_feed, read_feeds, read_trip_requests
from flightnet.streaming import routes as streams


def network(spark: SparkSession, folder: str) -> Network:
    """The accepted network, validated lazily from the raw feeds in ``folder``."""
    return Network.from_load(validate(read_feeds(spark, folder)))


def busiest_country(net: Network) -> str | None:
    """Name of the country with most accepted airports (one scalar to the driver)."""
    row = traffic.country_with_most_airports(net).first()
    return row["country"] if row else None


# ---------------------------------------------------------------- listings and lookups
def route_legs(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.route_legs(network(spark, folder))


def airports_in_country(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    net = network(spark, folder)
    return lookups.airports_in_country(net, country if country is not None else busiest_country(net))


def routes_with_stops(spark: SparkSession, folder: str, stops: int = 1) -> DataFrame:
    return lookups.routes_with_stops(network(spark, folder), stops)


def codeshare_routes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.codeshare_routes(network(spark, folder))


def active_airlines_in_country(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    net = network(spark, folder)
    if country is None:
        row = (
            net.airlines.where(F.col("active") & F.col("country").isNotNull())
            .groupBy("country").count()
            .orderBy(F.desc("count"), "country").first()
        )
        country = row["country"] if row else ""
    return lookups.active_airlines_in_country(net, country)


def dangling_routes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.dangling_routes(network(spark, folder))


def isolated_airports(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.isolated_airports(network(spark, folder))


def airports_without_code(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.airports_without_code(network(spark, folder))


def icao_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.icao_code_collisions(network(spark, folder))


# ---------------------------------------------------------------- counts and rankings
def airports_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.airports_per_country(network(spark, folder))


def country_with_most_airports(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.country_with_most_airports(network(spark, folder))


def active_airlines_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.active_airlines_per_country(network(spark, folder))


def country_pair_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.country_pair_traffic(network(spark, folder))


def domestic_international_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.domestic_international_by_country(network(spark, folder))


def city_outbound_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.city_outbound_counts(network(spark, folder))


def city_inbound_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.city_inbound_counts(network(spark, folder))


def city_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.city_traffic(network(spark, folder))


def top_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traffic.top_cities(network(spark, folder), k)


def busiest_city_pairs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traffic.busiest_city_pairs(network(spark, folder), k)


def top_airports(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traffic.top_airports(network(spark, folder), k)


def stops_profile(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.stops_profile(network(spark, folder))


def equipment_usage(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.equipment_usage(network(spark, folder))


def routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.routes_per_airline(network(spark, folder))


def airline_airport_reach(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.airline_airport_reach(network(spark, folder))


# ---------------------------------------------------------------- relationships
def edges_outbound(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).outbound()


def edges_inbound(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).inbound()


def edges_airport_country(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).airport_country()


def edges_airline_country(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).airline_country()


def edges_route_airline(spark: SparkSession, folder: str) -> DataFrame:
    return network(spark, folder).route_airline()


# ---------------------------------------------------------------- trip graph
def trip_graph(spark: SparkSession, folder: str):
    return graph_ops.trip_graph(network(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return trip_graph(spark, folder).vertices


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return trip_graph(spark, folder).edges


def trip_graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.graph_stats(trip_graph(spark, folder))


def airport_degree(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.airport_degree(trip_graph(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.connected_components(trip_graph(spark, folder))


def critical_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes whose closure splits the network, and how many codes each cuts off."""
    return cut_vertices(trip_graph(spark, folder).edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))


def airline_shutdown_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the network would lose with each airline: connections, served codes, and codes cut off from the rest."""
    return shutdowns.shutdown_impact(network(spark, folder))


def round_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of airport codes that reach each other there and back."""
    g = trip_graph(spark, folder)
    return round_trips.round_trip_groups(g.vertices, g.edges)


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """How important each airport code is, links from important ones weighing more."""
    g = trip_graph(spark, folder)
    return page_ranks(stored(g.vertices), stored(g.adjacency()))


def alternate_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other airport of each accepted one."""
    return alternates.alternate_airports(network(spark, folder).airports)


def transfer_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the stored trip requests change planes at each airport code."""
    g = hop_graph(spark, folder)
    return search.transfer_demand(g, *search.trip_answers(g, stored_requests(spark, folder)))


def single_airline_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The airlines that can carry each stored trip request all the way."""
    return airline_trips.single_airline_trips(network(spark, folder), stored_requests(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    g = trip_graph(spark, folder)
    return graph_ops.component_sizes(g, graph_ops.connected_components(g))


def component_country_spread(spark: SparkSession, folder: str) -> DataFrame:
    net = network(spark, folder)
    g = graph_ops.trip_graph(net)
    return graph_ops.component_country_spread(net, graph_ops.connected_components(g))


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trip requests as ``(request_id, src, dst, hop_limit)``; a null limit means the default."""
    return read_trip_requests(spark, folder).select(
        "request_id", F.col("src_code").alias("src"), F.col("dst_code").alias("dst"),
        F.coalesce(F.col("max_hops"), F.lit(search.DEFAULT_MAX_HOPS)).cast("int").alias("hop_limit"),
    )


def sample_trip(spark: SparkSession, folder: str, g=None) -> tuple[str, str]:
    """Codes of the first stored request whose two distinct codes are both graph vertices.

    Falls back to the two smallest vertex codes when no request qualifies.
    """
    v = (g or trip_graph(spark, folder)).vertices
    req = read_trip_requests(spark, folder)
    row = (
        req.join(v.withColumnRenamed("id", "src_code"), "src_code", "left_semi")
        .join(v.withColumnRenamed("id", "dst_code"), "dst_code", "left_semi")
        .where(F.col("src_code") != F.col("dst_code"))
        .orderBy("request_id").select("src_code", "dst_code").first()
    )
    if row:
        return row["src_code"], row["dst_code"]
    codes = [r["id"] for r in v.orderBy("id").limit(2).collect()]
    return (codes[0], codes[-1]) if codes else ("", "")


def trip_ends(spark: SparkSession, folder: str, g, src: str | None, dst: str | None) -> tuple[str, str]:
    """The given ends, or those of :func:`sample_trip` when neither is given."""
    if (src is None) != (dst is None):
        raise ValueError("give both ends of the trip, or neither")
    return sample_trip(spark, folder, g) if src is None else (src, dst)


def search_graph(spark: SparkSession, folder: str):
    """The trip graph, checkpointed once for the iterative searches."""
    return trip_graph(spark, folder).materialized()


def hop_graph(spark: SparkSession, folder: str):
    """The trip graph for searches that list no routes: these read its edges once, so only the vertices are written out."""
    g = trip_graph(spark, folder)
    return graph_ops.TripGraph(stored(g.vertices), g.edges)


def shortest_trips(spark: SparkSession, folder: str, src: str | None = None, dst: str | None = None) -> DataFrame:
    g = search_graph(spark, folder)
    src, dst = trip_ends(spark, folder, g, src, dst)
    return search.shortest_trips(g, src, dst)


def shortest_trips_bounded(
    spark: SparkSession, folder: str, src: str | None = None, dst: str | None = None, max_hops: int = 3
) -> DataFrame:
    g = search_graph(spark, folder)
    src, dst = trip_ends(spark, folder, g, src, dst)
    return search.shortest_trips(g, src, dst, max_hops)


def reachable_within_hops(spark: SparkSession, folder: str, src: str | None = None, k: int = 2) -> DataFrame:
    g = hop_graph(spark, folder)
    if src is None:
        src = sample_trip(spark, folder, g)[0]
    return search.reachable_within(g, src, k)


def hop_distribution(spark: SparkSession, folder: str, src: str | None = None) -> DataFrame:
    g = hop_graph(spark, folder)
    if src is None:
        src = sample_trip(spark, folder, g)[0]
    return search.hop_distribution(g, src)


def distance_from_airport(spark: SparkSession, folder: str, src: str | None = None) -> DataFrame:
    """Least flying distance from ``src``, or from the code that most legs leave, to every code it reaches."""
    net = network(spark, folder).with_stored_legs()
    if src is None:
        row = graph_ops.airport_degree(graph_ops.TripGraph(graph_ops.codes(net), graph_ops.coded_legs(net))).orderBy(F.desc("out_edges"), "id").first()
        src = row["id"] if row else ""
    return distances.distances_from(net, src)


def batch_trip_hops(spark: SparkSession, folder: str) -> DataFrame:
    answers, _ = search.trip_answers(hop_graph(spark, folder), stored_requests(spark, folder))
    return answers.select(
        "request_id", F.col("src").alias("src_code"), F.col("dst").alias("dst_code"),
        "hop_limit", "hops", "n_trips",
    )


def batch_shortest_trips(spark: SparkSession, folder: str) -> DataFrame:
    g = search_graph(spark, folder)
    answers, reached = search.trip_answers(g, stored_requests(spark, folder))
    return search.trip_paths(g, answers, reached)


# ---------------------------------------------------------------- requests
def validate_trip_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests_ops.validate_trip_requests(trip_graph(spark, folder), read_trip_requests(spark, folder))


def trip_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    answers, _ = search.trip_answers(hop_graph(spark, folder), stored_requests(spark, folder))
    return requests_ops.trip_request_volume(read_trip_requests(spark, folder), answers)


# ---------------------------------------------------------------- approximate summaries
def approx_top_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return approx.approx_top_cities(network(spark, folder), k)


def approx_hub_share(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return approx.approx_hub_share(network(spark, folder), k)


def approx_distinct_city_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_city_pairs(network(spark, folder))


def approx_destinations_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_destinations_per_airport(network(spark, folder))


# ---------------------------------------------------------------- ingest and raw-feed quality
def load(spark: SparkSession, folder: str) -> Load:
    return validate(read_feeds(spark, folder))


def ingest_countries(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).countries


def ingest_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).airlines


def ingest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).airports


def ingest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).routes


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).rejects()


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder).report()


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_null_profile(read_feeds(spark, folder))


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_quotes(read_feeds(spark, folder))


def duplicate_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_route_lines(read_feeds(spark, folder))


def late_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_route_lines(read_feeds(spark, folder))


def numbered_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.numbered_route_lines(read_feed(spark, folder, "route_feed"))


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.route_changes(read_feed(spark, folder, "route_listing"))


def airport_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which an airport that had service was in no route listing."""
    return deliveries.airport_outages(read_feed(spark, folder, "route_listing"))


# ---------------------------------------------------------------- files: CSV, store, whole load
def _target(spark: SparkSession, target: str | None, label: str) -> str:
    return target if target is not None else scratch_path(spark, label)


def csv_scan(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the airport feed as quoted CSV files, then read them back with an explicit schema."""
    path = _target(spark, target, "airport-csv")
    write_feed_csv(read_feeds(spark, folder).airports, path)
    return read_feed_csv(spark, path, schemas.AIRPORT_FEED)


def load_network(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole load of the feeds into ``target``; returns counts per entity."""
    return loading.load_feeds(spark, read_feeds(spark, folder), _target(spark, target, "network-load"))


def repair_and_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load of the feeds into ``target`` with misspelt countries mended; returns rows by status before and after."""
    return loading.repair_and_reload(spark, read_feeds(spark, folder), _target(spark, target, "repaired-load"))


def recover_route_ends(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load of the feeds into ``target`` with airports found by their codes; returns the changed route lines."""
    return loading.recover_route_ends(spark, read_feeds(spark, folder), _target(spark, target, "recovered-load"))


def store_round_trip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the accepted network twice into ``target`` and report what reads back."""
    path = _target(spark, target, "network-store")
    net = network(spark, folder).materialized()
    store.save_network(net, path)
    store.save_network(net, path)
    return store.store_summary(spark, path, "n_rows_read")


def stored_country_profiles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the accepted network into ``target``, then profile each country from the saved tables.

    ``traffic.country_profiles(store.load_network(spark, target))`` asks again without a new load.
    """
    path = _target(spark, target, "network-store")
    store.save_network(network(spark, folder).materialized(), path)
    return traffic.country_profiles(store.load_network(spark, path))


def export_graph_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the accepted network into ``target`` as files for a graph database's bulk loader; returns rows per kind."""
    return graph_files.export_graph_files(network(spark, folder).materialized(), _target(spark, target, "graph-files"))


def store_reset(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the network into ``target``, reset it twice, and report the empty tables."""
    path = _target(spark, target, "network-store")
    store.save_network(network(spark, folder).materialized(), path)
    store.reset_store(spark, path)
    store.reset_store(spark, path)
    return store.store_summary(spark, path, "n_rows")


# ---------------------------------------------------------------- SQL access
AIRPORTS_ABOVE_SQL = """
SELECT a.country, count(*) AS n_airports, count(DISTINCT l.route_id) AS n_departing_legs
FROM airports a LEFT JOIN legs l ON l.src_airport_id = a.airport_id
WHERE a.altitude >= :min_altitude
GROUP BY a.country
"""


def adhoc_sql(
    spark: SparkSession, folder: str, statement: str = AIRPORTS_ABOVE_SQL, args: dict | None = None
) -> DataFrame:
    """Run a read-only SQL statement with bound parameters over the network's views."""
    return network(spark, folder).sql(statement, args if args is not None else {"min_altitude": 1000})


# ---------------------------------------------------------------- streaming
def _stream_setup(spark: SparkSession, folder: str, work: str, files_per_trigger: int):
    airports, airlines = streams.fixed_lookups(load(spark, folder), f"{work}/lookups")
    source, glob = streams.route_feed_source(spark, folder)
    return streams.route_stream(spark, source, glob, files_per_trigger), airports, airlines


def stream_route_ingest(
    spark: SparkSession, folder: str, target: str | None = None, files_per_trigger: int = streams.FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the route feed through validation into an appended routes table; return that table.

    A further call with the same ``target`` goes on from the progress saved there. That
    holds for every stream job.
    """
    work = _target(spark, target, "route-stream")
    lines, airports, airlines = _stream_setup(spark, folder, work, files_per_trigger)
    streams.start_route_ingest(lines, airports, airlines, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return streams.read_appended(spark, f"{work}/out/routes")


def _counted_stream(spark: SparkSession, folder: str, work: str, files_per_trigger: int, count) -> DataFrame:
    lines, airports, airlines = _stream_setup(spark, folder, work, files_per_trigger)
    counted = lambda batch: count(batch, airports, airlines)
    streams.start_counts(lines, counted, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return streams.running_counts(spark, f"{work}/counts")


def stream_load_report(
    spark: SparkSession, folder: str, target: str | None = None, files_per_trigger: int = streams.FILES_PER_TRIGGER
) -> DataFrame:
    return _counted_stream(spark, folder, _target(spark, target, "status-stream"), files_per_trigger, streams.status_counts)


def stream_city_traffic(
    spark: SparkSession, folder: str, target: str | None = None, files_per_trigger: int = streams.FILES_PER_TRIGGER
) -> DataFrame:
    return _counted_stream(spark, folder, _target(spark, target, "city-stream"), files_per_trigger, streams.city_counts)


def stream_arrivals_per_hour(
    spark: SparkSession, folder: str, target: str | None = None, files_per_trigger: int = streams.FILES_PER_TRIGGER
) -> DataFrame:
    return _counted_stream(spark, folder, _target(spark, target, "hourly-stream"), files_per_trigger, streams.hourly_counts)
