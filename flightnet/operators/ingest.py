"""Cleaning and validating the raw feeds into the accepted network.

Every raw row gets exactly one status, the first rule that applies:

* airlines: ``placeholder`` (name exactly ``Unknown`` or ``Private flight``),
  ``unknown_country`` (country neither '' nor an existing country name);
* airports: ``malformed`` (a short line, or latitude, longitude or altitude
  that does not parse), ``unknown_country``;
* routes: ``malformed`` (short line), ``unknown_airport``, ``unknown_airline``;
* anything else is ``loaded``; countries are always loaded.

Later entities are checked against the *accepted* earlier ones, so a
rejected country removes its airports and airlines, and those remove their
routes. Name lookups only test existence against distinct names, so a
country listed twice never clones a row.

Plan shape: the country names are a fixed, small lookup and are broadcast.
Route validation joins the route lines with the accepted airports (twice)
and airline ids through left joins on unique keys, so no row is ever
multiplied. Airports grow with the feeds: each task looks up only its share
of them, and route lines pass by unsorted, so a hub with a large part of all
lines takes no more memory than any other airport.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet import schemas
from flightnet.functions.cleaning import (
    PLACEHOLDER_AIRLINES,
    any_null,
    clean_text,
    first_status,
    is_number,
    is_whole,
    marker_to_null,
    raw_fields,
)
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL
from flightnet.sources.feeds import Feeds

LOADED = "loaded"
ENTITY_ORDER = ("country", "airline", "airport", "route")

# Columns of an accepted airport that checked routes carry for each end; unused ones are pruned.
END_COLUMNS = tuple(c for c in schemas.AIRPORTS.fieldNames() if c != "airport_id")


def accept_countries(country_feed: DataFrame) -> DataFrame:
    """Every country row, cleaned; repeated names and rows are kept."""
    return country_feed.select(
        *[clean_text(F.col(c)).alias(c) for c in schemas.COUNTRIES.fieldNames()]
    )


def country_names(countries: DataFrame) -> DataFrame:
    """Distinct non-null country names with a ``_known`` flag, for existence tests.

    The country feed is a fixed list of a few hundred names, so the result
    is broadcast-sized whatever the scale of the other feeds.
    """
    return (
        countries.where(F.col("name").isNotNull())
        .select(F.col("name").alias("_country_name"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )


def _with_known_country(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(F.broadcast(names), df["country"] == names["_country_name"], "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    )


def check_airlines(airline_feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw airlines with cleaned, typed columns, ``status`` and ``raw``."""
    raw_cols = schemas.AIRLINE_FEED.fieldNames()
    cleaned = airline_feed.select(
        F.col("airline_id"),
        *[clean_text(F.col(c)).alias(c) for c in ("name", "alias", "iata", "icao", "callsign", "country")],
        (F.col("active") == "Y").alias("_active"),
        raw_fields(raw_cols).alias("raw"),
    )
    checked = _with_known_country(cleaned, country_names(countries))
    status = first_status(
        (F.coalesce(F.col("name").isin(*PLACEHOLDER_AIRLINES), F.lit(False)), "placeholder"),
        (~(F.coalesce(F.col("country") == "", F.lit(False)) | F.col("_known")), "unknown_country"),
    )
    return checked.select(
        "airline_id", "name", "alias", "iata", "icao", "callsign",
        F.nullif(F.col("country"), F.lit("")).alias("country"),
        F.coalesce(F.col("_active"), F.lit(False)).alias("active"),
        status.alias("status"),
        "raw",
    )


def check_airports(airport_feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw airports with cleaned, typed columns, ``status`` and ``raw``."""
    raw_cols = schemas.AIRPORT_FEED.fieldNames()
    text_cols = ("name", "city", "country", "iata", "icao", "time_zone", "dst_rule", "tz_name")
    malformed = (
        any_null(raw_cols)
        | ~is_number(F.col("latitude"))
        | ~is_number(F.col("longitude"))
        | ~is_whole(F.col("altitude"))
    )
    cleaned = airport_feed.select(
        F.col("airport_id"),
        *[clean_text(F.col(c)).alias(c) for c in text_cols],
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("altitude").try_cast("int").alias("altitude"),
        malformed.alias("_malformed"),
        raw_fields(raw_cols).alias("raw"),
    )
    checked = _with_known_country(cleaned, country_names(countries))
    status = first_status(
        (F.col("_malformed"), "malformed"),
        (~F.col("_known"), "unknown_country"),
    )
    return checked.select(*schemas.AIRPORTS.fieldNames(), status.alias("status"), "raw")


def _end(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("airport_id").alias(f"_{prefix}_key"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in END_COLUMNS],
        F.lit(True).alias(f"{prefix}_found"),
    )


def check_routes(route_feed: DataFrame, airports: DataFrame, airlines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw route lines with ``status``, ``raw`` and both resolved airport ends.

    ``route_feed`` carries the ten feed columns plus ``line_id`` (without
    it, as in a stream, route_id is left null);
    ``airports`` and ``airlines`` are the accepted tables.
    The ends are joined in the same pass that validates them, so legs
    need no second lookup. Columns to ``keep`` are passed on as they are.
    Texts are cleaned and ``raw`` is put together after the joins, which so
    move each field once.
    """
    raw_cols = schemas.ROUTE_FEED.fieldNames()
    line_id = F.col("line_id") if "line_id" in route_feed.columns else F.lit(None).cast("long")
    lines = route_feed.select(
        line_id.alias("route_id"), *raw_cols,
        any_null(["codeshare", "stops", "equipment"]).alias("_malformed"),
        *[c for c in keep if c not in raw_cols],
    )
    src = _end(airports, "src")
    dst = _end(airports, "dst")
    carriers = airlines.select(F.col("airline_id").alias("_carrier_id"), F.lit(True).alias("_carrier_found"))
    joined = (
        lines.join(src, lines["src_airport_id"] == src["_src_key"], "left")
        .join(dst, lines["dst_airport_id"] == dst["_dst_key"], "left")
        .join(carriers, lines["airline_id"] == carriers["_carrier_id"], "left")
    )
    missing_airport = (
        (F.col("src_airport_id").isNotNull() & F.col("src_found").isNull())
        | (F.col("dst_airport_id").isNotNull() & F.col("dst_found").isNull())
    )
    missing_airline = F.col("airline_id").isNotNull() & F.col("_carrier_found").isNull()
    status = first_status(
        (F.col("_malformed"), "malformed"),
        (missing_airport, "unknown_airport"),
        (missing_airline, "unknown_airline"),
    )
    ends = [f"{p}_{c}" for p in ("src", "dst") for c in END_COLUMNS]
    return joined.select(
        "route_id", "airline_id", "src_airport_id", "dst_airport_id",
        marker_to_null(F.col("codeshare")).alias("codeshare"), "stops",
        marker_to_null(F.col("equipment")).alias("equipment"), "received_at",
        status.alias("status"), raw_fields(raw_cols).alias("raw"), *ends, *keep,
    )


def accepted(checked: DataFrame, schema) -> DataFrame:
    return checked.where(F.col("status") == LOADED).select(*schema.fieldNames())


def legs_from_checked_routes(checked_routes: DataFrame) -> DataFrame:
    """Legs: loaded routes whose two airport ids are both given."""
    return checked_routes.where(
        (F.col("status") == LOADED)
        & F.col("src_airport_id").isNotNull()
        & F.col("dst_airport_id").isNotNull()
    ).select(*_leg_columns_from_checked())


# Columns of a leg: the contract columns first, then ids and countries.
LEG_COLUMNS = (
    "route_id", "stops", "codeshare", "src_name", "src_code", "src_city",
    "dest_name", "dest_code", "dest_city",
    "airline_id", "src_airport_id", "dst_airport_id", "src_country", "dest_country",
)


def _leg_columns_from_checked() -> list:
    return [
        F.col("route_id"), F.col("stops"), F.col("codeshare"),
        F.col("src_name"), F.col("src_icao").alias("src_code"), F.col("src_city"),
        F.col("dst_name").alias("dest_name"), F.col("dst_icao").alias("dest_code"),
        F.col("dst_city").alias("dest_city"),
        F.col("airline_id"), F.col("src_airport_id"), F.col("dst_airport_id"),
        F.col("src_country"), F.col("dst_country").alias("dest_country"),
    ]


def rejects_of(entity: str, checked: DataFrame) -> DataFrame:
    """Rejected rows of one entity in the quarantine layout."""
    rejected = checked.where(F.col("status") != LOADED)
    null_long = F.lit(None).cast("long")
    if entity == "route":
        ids = [null_long.alias("record_id"), F.col("src_airport_id"), F.col("dst_airport_id"), F.col("airline_id")]
    else:
        key = "airline_id" if entity == "airline" else "airport_id"
        ids = [F.col(key).alias("record_id"), null_long.alias("src_airport_id"),
               null_long.alias("dst_airport_id"), null_long.alias("airline_id")]
    return rejected.select(F.lit(entity).alias("entity"), "status", *ids, "raw")


def status_counts(entity: str, checked: DataFrame) -> DataFrame:
    return checked.groupBy("status").count().select(
        F.lit(entity).alias("entity"), "status", F.col("count").alias("n_rows")
    )


@dataclass(frozen=True)
class Load:
    """Result of validating the feeds: per-row statuses and accepted tables."""

    countries: DataFrame
    airline_status: DataFrame
    airport_status: DataFrame
    route_status: DataFrame

    @property
    def airlines(self) -> DataFrame:
        return accepted(self.airline_status, schemas.AIRLINES)

    @property
    def airports(self) -> DataFrame:
        return accepted(self.airport_status, schemas.AIRPORTS)

    @property
    def routes(self) -> DataFrame:
        return accepted(self.route_status, schemas.ROUTES)

    @property
    def legs(self) -> DataFrame:
        return legs_from_checked_routes(self.route_status)

    def rejects(self) -> DataFrame:
        """Every rejected airline, airport and route row with its status."""
        return (
            rejects_of("airline", self.airline_status)
            .unionByName(rejects_of("airport", self.airport_status))
            .unionByName(rejects_of("route", self.route_status))
        )

    def report(self) -> DataFrame:
        """Raw rows per (entity, status); every row read is counted once."""
        countries = self.countries.groupBy().count().select(
            F.lit("country").alias("entity"), F.lit(LOADED).alias("status"), F.col("count").alias("n_rows")
        ).where(F.col("n_rows") > 0)
        return (
            countries.unionByName(status_counts("airline", self.airline_status))
            .unionByName(status_counts("airport", self.airport_status))
            .unionByName(status_counts("route", self.route_status))
        )


def validate(feeds: Feeds) -> Load:
    """Validate the four feeds lazily; nothing runs until a result is used."""
    countries = accept_countries(feeds.countries)
    airline_status = check_airlines(feeds.airlines, countries)
    airport_status = check_airports(feeds.airports, countries)
    airlines = accepted(airline_status, schemas.AIRLINES)
    airports = accepted(airport_status, schemas.AIRPORTS)
    route_status = check_routes(feeds.routes, airports.hint("shuffle_hash"), airlines)
    return Load(countries, airline_status, airport_status, route_status)


INGEST_COUNTRIES_SQL = ACCEPTED_NETWORK_SQL + """
SELECT name, iso_code, dafif_code FROM countries
"""

INGEST_AIRLINES_SQL = ACCEPTED_NETWORK_SQL + """
SELECT * FROM airlines
"""

INGEST_AIRPORTS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT * FROM airports
"""

LOAD_REPORT_SQL = ACCEPTED_NETWORK_SQL + """
SELECT 'country' AS entity, 'loaded' AS status, count(*) AS n_rows FROM countries
UNION ALL SELECT 'airline', status, count(*) FROM airline_status GROUP BY status
UNION ALL SELECT 'airport', status, count(*) FROM airport_status GROUP BY status
UNION ALL SELECT 'route', status, count(*) FROM route_status GROUP BY status
"""
