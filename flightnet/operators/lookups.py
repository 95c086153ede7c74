"""Parameterised lookups and per-row listings over the accepted network.

All of them are narrow plans: a filter that Spark pushes towards the scan,
a projection, and at most one join. Parameters are bound as column
literals, never spliced into query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.operators.network import Network
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL, NUMBERED_NETWORK_SQL

AIRPORT_LOOKUP_COLUMNS = ("name", "altitude", "latitude", "longitude", "city", "iata", "icao", "time_zone")
LEG_LISTING_COLUMNS = ("route_id", "src_name", "src_code", "dest_name", "dest_code")


def route_legs(net: Network) -> DataFrame:
    """Legs with the names, codes and cities of both ends."""
    return net.legs().select(
        "route_id", "stops", "codeshare", "src_name", "src_code", "src_city",
        "dest_name", "dest_code", "dest_city",
    )


def airports_in_country(net: Network, country: str) -> DataFrame:
    """Accepted airports whose cleaned country name equals ``country`` exactly."""
    return net.airports.where(F.col("country") == F.lit(country)).select(*AIRPORT_LOOKUP_COLUMNS)


def routes_with_stops(net: Network, stops: int) -> DataFrame:
    """Legs with exactly ``stops`` stops."""
    return net.legs().where(F.col("stops") == F.lit(stops)).select(*LEG_LISTING_COLUMNS, "stops")


def codeshare_routes(net: Network) -> DataFrame:
    """Legs whose codeshare flag is exactly ``Y``."""
    return net.legs().where(F.col("codeshare") == F.lit("Y")).select(*LEG_LISTING_COLUMNS, "codeshare")


def active_airlines_in_country(net: Network, country: str) -> DataFrame:
    """Active accepted airlines based in ``country``; each airline once."""
    return net.airlines.where(F.col("active") & (F.col("country") == F.lit(country))).select(
        "name", "iata", "icao", "callsign", "alias"
    )


def dangling_routes(net: Network) -> DataFrame:
    """Accepted routes missing a source or destination airport, and which end is missing."""
    src_null, dst_null = F.col("src_airport_id").isNull(), F.col("dst_airport_id").isNull()
    return net.routes.where(src_null | dst_null).select(
        "route_id", "airline_id", "src_airport_id", "dst_airport_id",
        F.when(src_null & dst_null, "both").when(src_null, "src").otherwise("dst").alias("missing"),
    )


def _leg_endpoints(legs: DataFrame) -> DataFrame:
    """Distinct airport ids per leg (a self-loop yields its airport once)."""
    return legs.select(
        F.explode(F.array_distinct(F.array("src_airport_id", "dst_airport_id"))).alias("airport_id")
    )


def isolated_airports(net: Network) -> DataFrame:
    """Accepted airports that no leg leaves or reaches."""
    # One row per airport, so that a hub's legs don't meet in one task of the join.
    touched = _leg_endpoints(net.legs()).distinct()
    return net.airports.join(touched, "airport_id", "left_anti").select(
        "airport_id", "icao", "name", "city", "country"
    )


def airports_without_code(net: Network) -> DataFrame:
    """Accepted airports with no icao code, which the trip graph leaves out, and their leg counts."""
    no_code = (F.col("icao").isNull()) | (F.col("icao") == "")
    airports = net.airports.where(no_code).select("airport_id", "name", "country")
    legs = net.legs().where(
        F.col("src_code").isNull() | (F.col("src_code") == "")
        | F.col("dest_code").isNull() | (F.col("dest_code") == "")
    )
    counts = _leg_endpoints(legs).groupBy("airport_id").agg(F.count(F.lit(1)).alias("n_legs"))
    return airports.join(counts, "airport_id", "left").select(
        "airport_id", "name", "country", F.coalesce(F.col("n_legs"), F.lit(0)).cast("long").alias("n_legs")
    )


def icao_code_collisions(net: Network) -> DataFrame:
    """Codes held by two or more accepted airports, with the ids of those airports."""
    coded = net.airports.where(F.col("icao").isNotNull() & (F.col("icao") != "")).select("icao", "airport_id")
    shared = coded.groupBy("icao").agg(F.count(F.lit(1)).alias("n_airports")).where(F.col("n_airports") > 1)
    return (
        coded.join(shared, "icao", "left_semi")
        .groupBy("icao")
        .agg(
            F.count(F.lit(1)).alias("n_airports"),
            F.sort_array(F.collect_list("airport_id")).alias("airport_ids"),
        )
    )


# With the country chosen as the one with most accepted airports (ties: smallest name).
AIRPORTS_IN_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT name, altitude, latitude, longitude, city, iata, icao, time_zone
FROM airports
WHERE country = (SELECT country FROM airports GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
"""

# With the country chosen as the one with most active airlines (ties: smallest name).
ACTIVE_AIRLINES_IN_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT name, iata, icao, callsign, alias FROM airlines
WHERE active AND country = (SELECT country FROM airlines WHERE active AND country IS NOT NULL
                            GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
"""

ISOLATED_AIRPORTS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT airport_id, icao, name, city, country FROM airports a
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.src_airport_id = a.airport_id OR l.dst_airport_id = a.airport_id)
"""

AIRPORTS_WITHOUT_CODE_SQL = ACCEPTED_NETWORK_SQL + """
SELECT a.airport_id, a.name, a.country,
       (SELECT count(*) FROM legs l WHERE l.src_airport_id = a.airport_id OR l.dst_airport_id = a.airport_id) AS n_legs
FROM airports a WHERE a.icao IS NULL OR a.icao = ''
"""

ICAO_CODE_COLLISIONS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT icao, count(*) AS n_airports, list_sort(list(airport_id)) AS airport_ids
FROM airports WHERE icao <> '' GROUP BY icao HAVING count(*) > 1
"""

# The following expect route_feed with its file row numbers (see NUMBERED_NETWORK_SQL).
ROUTE_LEGS_SQL = NUMBERED_NETWORK_SQL + """
SELECT route_id, stops, codeshare, src_name, src_code, src_city, dest_name, dest_code, dest_city FROM legs
"""

ROUTES_WITH_ONE_STOP_SQL = NUMBERED_NETWORK_SQL + """
SELECT route_id, src_name, src_code, dest_name, dest_code, stops FROM legs WHERE stops = 1
"""

CODESHARE_ROUTES_SQL = NUMBERED_NETWORK_SQL + """
SELECT route_id, src_name, src_code, dest_name, dest_code, codeshare FROM legs WHERE codeshare = 'Y'
"""

DANGLING_ROUTES_SQL = NUMBERED_NETWORK_SQL + """
SELECT route_id, airline_id, src_airport_id, dst_airport_id,
       CASE WHEN src_airport_id IS NULL AND dst_airport_id IS NULL THEN 'both'
            WHEN src_airport_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM routes WHERE src_airport_id IS NULL OR dst_airport_id IS NULL
"""

INGEST_ROUTES_SQL = NUMBERED_NETWORK_SQL + """
SELECT * FROM routes
"""

GRAPH_EDGES_SQL = NUMBERED_NETWORK_SQL + """
SELECT src, route_id, dst FROM edges
"""

EDGES_ROUTE_AIRLINE_SQL = NUMBERED_NETWORK_SQL + """
SELECT r.route_id AS source_route_id, r.src_airport_id AS source_src_airport_id,
       r.dst_airport_id AS source_dst_airport_id, r.codeshare AS source_codeshare, r.stops AS source_stops,
       r.equipment AS source_equipment, a.airline_id AS target_airline_id, a.name AS target_name,
       a.alias AS target_alias, a.iata AS target_iata, a.icao AS target_icao, a.callsign AS target_callsign,
       a.country AS target_country, a.active AS target_active
FROM routes r JOIN airlines a ON r.airline_id = a.airline_id
"""

EDGES_OUTBOUND_SQL = NUMBERED_NETWORK_SQL + """
SELECT a.airport_id, a.name, a.city, a.country, a.iata, a.icao, a.latitude, a.longitude, a.altitude,
       a.time_zone, a.dst_rule, a.tz_name,
       r.route_id, r.airline_id, r.src_airport_id, r.dst_airport_id, r.codeshare, r.stops, r.equipment,
       r.received_at
FROM airports a JOIN routes r ON r.src_airport_id = a.airport_id
"""

EDGES_INBOUND_SQL = NUMBERED_NETWORK_SQL + """
SELECT r.route_id, r.airline_id, r.src_airport_id, r.dst_airport_id, r.codeshare, r.stops, r.equipment,
       r.received_at,
       a.airport_id, a.name, a.city, a.country, a.iata, a.icao, a.latitude, a.longitude, a.altitude,
       a.time_zone, a.dst_rule, a.tz_name
FROM routes r JOIN airports a ON r.dst_airport_id = a.airport_id
"""
