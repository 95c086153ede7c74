"""Reference SQL (DuckDB dialect) for the accepted network.

The raw feeds are expected as views named ``country_feed``,
``airline_feed``, ``airport_feed`` and ``route_feed``. The common table
expressions below restate the validation rules independently of the Spark
code, so tests can check each Spark query against plain SQL. Queries
append their final ``SELECT`` to :data:`ACCEPTED_NETWORK_SQL`.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    """Apostrophe un-escaping followed by marker-to-null, as SQL text."""
    return f"nullif(regexp_replace({col}, '\\\\+''', '''', 'g'), '\\N')"


_NUMBER = "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"
_WHOLE = "'[+-]?[0-9]+'"

_AIRPORT_RAW = (
    "airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
    "altitude", "time_zone", "dst_rule", "tz_name",
)

def network_sql(route_id: str) -> str:
    """The accepted-network CTEs, with ``route_id`` computed by the given SQL expression."""
    return _NETWORK_TEMPLATE.replace("__ROUTE_ID__", route_id)


# Accepted countries, airlines, airports, routes and legs as CTEs.
_NETWORK_TEMPLATE = f"""
WITH countries AS MATERIALIZED (
  SELECT {_clean('name')} AS name, {_clean('iso_code')} AS iso_code, {_clean('dafif_code')} AS dafif_code
  FROM country_feed),
country_names AS MATERIALIZED (SELECT DISTINCT name FROM countries WHERE name IS NOT NULL),
airline_status AS MATERIALIZED (
  SELECT airline_id, {_clean('name')} AS name, {_clean('alias')} AS alias, {_clean('iata')} AS iata,
         {_clean('icao')} AS icao, {_clean('callsign')} AS callsign,
         nullif({_clean('country')}, '') AS country,
         coalesce(active = 'Y', false) AS active,
         CASE WHEN {_clean('name')} IN ('Unknown', 'Private flight') THEN 'placeholder'
              WHEN {_clean('country')} = '' OR {_clean('country')} IN (SELECT name FROM country_names) THEN 'loaded'
              ELSE 'unknown_country' END AS status
  FROM airline_feed),
airlines AS MATERIALIZED (
  SELECT airline_id, name, alias, iata, icao, callsign, country, active FROM airline_status
  WHERE status = 'loaded'),
airport_status AS MATERIALIZED (
  SELECT airport_id, {_clean('name')} AS name, {_clean('city')} AS city, {_clean('country')} AS country,
         {_clean('iata')} AS iata, {_clean('icao')} AS icao,
         TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
         TRY_CAST(altitude AS INTEGER) AS altitude,
         {_clean('time_zone')} AS time_zone, {_clean('dst_rule')} AS dst_rule, {_clean('tz_name')} AS tz_name,
         CASE WHEN {' OR '.join(f'{c} IS NULL' for c in _AIRPORT_RAW)}
                OR NOT coalesce(regexp_full_match(latitude, {_NUMBER}), false)
                OR NOT coalesce(regexp_full_match(longitude, {_NUMBER}), false)
                OR NOT coalesce(regexp_full_match(altitude, {_WHOLE}) AND TRY_CAST(altitude AS INTEGER) IS NOT NULL, false)
              THEN 'malformed'
              WHEN {_clean('country')} IN (SELECT name FROM country_names) THEN 'loaded'
              ELSE 'unknown_country' END AS status
  FROM airport_feed),
airports AS MATERIALIZED (
  SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude,
         time_zone, dst_rule, tz_name FROM airport_status WHERE status = 'loaded'),
route_status AS MATERIALIZED (
  SELECT __ROUTE_ID__ AS route_id, airline_id, src_airport_id, dst_airport_id, nullif(codeshare, '\\N') AS codeshare, stops,
         nullif(equipment, '\\N') AS equipment, received_at,
         CASE WHEN codeshare IS NULL OR stops IS NULL OR equipment IS NULL THEN 'malformed'
              WHEN (src_airport_id IS NOT NULL AND src_airport_id NOT IN (SELECT airport_id FROM airports))
                OR (dst_airport_id IS NOT NULL AND dst_airport_id NOT IN (SELECT airport_id FROM airports))
                THEN 'unknown_airport'
              WHEN airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airlines)
                THEN 'unknown_airline'
              ELSE 'loaded' END AS status
  FROM route_feed),
routes AS MATERIALIZED (
  SELECT route_id, airline_id, src_airport_id, dst_airport_id, codeshare, stops, equipment, received_at
  FROM route_status WHERE status = 'loaded'),
legs AS MATERIALIZED (
  SELECT r.route_id, r.airline_id, r.src_airport_id, r.dst_airport_id, r.stops, r.codeshare,
         s.name AS src_name, s.icao AS src_code, s.city AS src_city, s.country AS src_country,
         d.name AS dest_name, d.icao AS dest_code, d.city AS dest_city, d.country AS dest_country
  FROM routes r
  JOIN airports s ON r.src_airport_id = s.airport_id
  JOIN airports d ON r.dst_airport_id = d.airport_id),
vertices AS MATERIALIZED (SELECT DISTINCT icao AS id FROM airports WHERE icao <> ''),
edges AS MATERIALIZED (
  SELECT src_code AS src, route_id, dest_code AS dst FROM legs WHERE src_code <> '' AND dest_code <> '')
"""

# Over the raw feeds as plain views; route_id is left NULL.
ACCEPTED_NETWORK_SQL = network_sql("CAST(NULL AS BIGINT)")

# Expects route_feed to expose DuckDB's file_row_number (read_parquet(..., file_row_number = true)):
# for a feed held in one file, a line's route_id is its row number in that file.
NUMBERED_NETWORK_SQL = network_sql("file_row_number")
