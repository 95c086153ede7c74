"""Explicit schemas for the raw feeds and the accepted network tables.

The raw feeds hold text exactly as delivered; only the id columns and the
route's stops/received_at are typed. The accepted tables carry the typed,
cleaned values that every query reads.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

# Raw feeds, in feed column order.
COUNTRY_FEED = _schema(("name", S), ("iso_code", S), ("dafif_code", S))
AIRLINE_FEED = _schema(
    ("airline_id", L), ("name", S), ("alias", S), ("iata", S), ("icao", S),
    ("callsign", S), ("country", S), ("active", S),
)
AIRPORT_FEED = _schema(
    ("airport_id", L), ("name", S), ("city", S), ("country", S), ("iata", S), ("icao", S),
    ("latitude", S), ("longitude", S), ("altitude", S), ("time_zone", S), ("dst_rule", S),
    ("tz_name", S),
)
ROUTE_FEED = _schema(
    ("airline", S), ("airline_id", L), ("src_airport", S), ("src_airport_id", L),
    ("dst_airport", S), ("dst_airport_id", L), ("codeshare", S), ("stops", I),
    ("equipment", S), ("received_at", T),
)
TRIP_REQUEST = _schema(
    ("request_id", L), ("src_code", S), ("dst_code", S), ("max_hops", I), ("requested_at", T),
)
ROUTE_LISTING = _schema(("delivered_at", T), ("airline_id", L), ("src_airport_id", L), ("dst_airport_id", L))

FEED_SCHEMAS = {
    "country_feed": COUNTRY_FEED,
    "airline_feed": AIRLINE_FEED,
    "airport_feed": AIRPORT_FEED,
    "route_feed": ROUTE_FEED,
}

# Accepted network tables.
COUNTRIES = _schema(("name", S), ("iso_code", S), ("dafif_code", S))
AIRLINES = _schema(
    ("airline_id", L), ("name", S), ("alias", S), ("iata", S), ("icao", S),
    ("callsign", S), ("country", S), ("active", B),
)
AIRPORTS = _schema(
    ("airport_id", L), ("name", S), ("city", S), ("country", S), ("iata", S), ("icao", S),
    ("latitude", D), ("longitude", D), ("altitude", I), ("time_zone", S), ("dst_rule", S),
    ("tz_name", S),
)
ROUTES = _schema(
    ("route_id", L), ("airline_id", L), ("src_airport_id", L), ("dst_airport_id", L),
    ("codeshare", S), ("stops", I), ("equipment", S), ("received_at", T),
)

TABLE_SCHEMAS = {
    "country": COUNTRIES,
    "airline": AIRLINES,
    "airport": AIRPORTS,
    "route": ROUTES,
}

# Quarantine of rejected raw rows.
REJECTS = _schema(
    ("entity", S), ("status", S), ("record_id", L), ("src_airport_id", L),
    ("dst_airport_id", L), ("airline_id", L), ("raw", ArrayType(S)),
)

# Trip results.
TRIPS = _schema(("hops", I), ("airports", ArrayType(S)), ("route_ids", ArrayType(L)))
