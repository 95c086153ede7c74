"""Counts and rankings over airports, cities, countries and airlines.

Every aggregate here is a count or sum, so Spark aggregates partially on
the map side before the shuffle: a hub city or airport that carries a
tenth of all legs costs one partial row per task, not one hot partition.
Where both directions of a leg matter, each leg is unpivoted into its two
ends (``inline``) and aggregated once, instead of two aggregations joined
back together. Rankings end in ``orderBy().limit(k)``, which Spark runs as
a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.operators.network import Network
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL
from flightnet.session import spread


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _leg_ends(legs: DataFrame, src_col: str, dst_col: str, name: str) -> DataFrame:
    """Two rows per leg: (its source value, is_out 1) and (its destination value, is_out 0)."""
    return legs.select(
        F.inline(
            F.array(
                F.struct(F.col(src_col).alias(name), F.lit(1).alias("is_out")),
                F.struct(F.col(dst_col).alias(name), F.lit(0).alias("is_out")),
            )
        )
    )


def _in_out(ends: DataFrame, key: str) -> DataFrame:
    out = F.sum("is_out").cast("long")
    total = _count()
    return ends.groupBy(key).agg(out.alias("out_count"), (total - out).alias("in_count"), total.alias("total"))


# ---------------------------------------------------------------- countries
def airports_per_country(net: Network) -> DataFrame:
    """Accepted airports per country name; names without airports are absent."""
    return net.airports.groupBy("country").agg(_count().alias("airport_count"))


def country_with_most_airports(net: Network) -> DataFrame:
    """The country with most accepted airports; ties go to the smallest name."""
    return airports_per_country(net).orderBy(F.desc("airport_count"), F.asc("country")).limit(1)


def country_profiles(net: Network) -> DataFrame:
    """One row per country name: its airports, active airlines, departing legs and busiest city.

    A leg counts towards a city at each of its ends. Ties go to the smallest city name.
    """
    names = net.countries.where(F.col("name").isNotNull()).select(F.col("name").alias("country")).distinct()
    airports = net.airports.groupBy("country").agg(_count().alias("n_airports"))
    airlines = net.airlines.where("active").groupBy("country").agg(_count().alias("n_active_airlines"))
    departing = F.struct(
        F.col("src_country").alias("country"), F.col("src_city").alias("city"),
        F.lit(1).alias("departs"), F.when(F.col("codeshare") == "Y", 1).otherwise(0).alias("shared"),
    )
    arriving = F.struct(
        F.col("dest_country").alias("country"), F.col("dest_city").alias("city"),
        F.lit(0).alias("departs"), F.lit(0).alias("shared"),
    )
    cities = (
        net.legs().select(F.inline(F.array(departing, arriving)))
        .groupBy("country", "city")
        .agg(_count().alias("ends"), F.sum("departs").alias("departs"), F.sum("shared").alias("shared"))
    )
    busiest = F.min(F.when(F.col("city").isNotNull(), F.struct((-F.col("ends")).alias("rank"), "city")))
    legs = cities.groupBy("country").agg(
        F.sum("departs").alias("n_departing_legs"), F.sum("shared").alias("n_codeshare_legs"),
        busiest["city"].alias("busiest_city"),
    )
    counts = ("n_airports", "n_active_airlines", "n_departing_legs", "n_codeshare_legs")
    joined = names.join(airports, "country", "left").join(airlines, "country", "left").join(legs, "country", "left")
    return joined.select("country", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], "busiest_city")


def active_airlines_per_country(net: Network) -> DataFrame:
    """Accepted airlines per country, split into active and inactive."""
    return (
        net.airlines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(_count_if(F.col("active")).alias("n_active"), _count_if(~F.col("active")).alias("n_inactive"))
    )


def country_pair_traffic(net: Network) -> DataFrame:
    """Legs per ordered (source country, destination country)."""
    return (
        net.legs()
        .groupBy(F.col("src_country").alias("src_country"), F.col("dest_country").alias("dst_country"))
        .agg(_count().alias("n_legs"))
    )


def domestic_international_by_country(net: Network) -> DataFrame:
    """Legs leaving each country, split into domestic and international."""
    domestic = F.col("src_country") == F.col("dest_country")
    return (
        net.legs()
        .groupBy(F.col("src_country").alias("country"))
        .agg(_count_if(domestic).alias("domestic"), _count_if(~domestic).alias("international"),
             _count().alias("total"))
        .select("country", "domestic", "international", "total",
                (F.col("domestic") / F.col("total")).cast("double").alias("domestic_share"))
    )


# ---------------------------------------------------------------- cities
def city_outbound_counts(net: Network) -> DataFrame:
    """Legs leaving each city name."""
    return net.legs().groupBy(F.col("src_city").alias("city")).agg(_count().alias("out_count"))


def city_inbound_counts(net: Network) -> DataFrame:
    """Legs arriving at each city name."""
    return net.legs().groupBy(F.col("dest_city").alias("city")).agg(_count().alias("in_count"))


def city_traffic(net: Network) -> DataFrame:
    """Legs leaving, arriving and in total per city name, in one aggregation."""
    return _in_out(_leg_ends(net.legs(), "src_city", "dest_city", "city"), "city")


def top_cities(net: Network, k: int = 10) -> DataFrame:
    """The k busiest city names by total legs; ties by name, a null city last."""
    return city_traffic(net).orderBy(F.desc("total"), F.col("city").asc_nulls_last()).limit(k)


def busiest_city_pairs(net: Network, k: int = 10) -> DataFrame:
    """The k ordered (source city, destination city) pairs with the most legs."""
    return (
        net.legs()
        .groupBy("src_city", "dest_city")
        .agg(_count().alias("n_legs"))
        .orderBy(F.desc("n_legs"), F.col("src_city").asc_nulls_last(), F.col("dest_city").asc_nulls_last())
        .limit(k)
    )


# ---------------------------------------------------------------- airports
def airport_traffic(net: Network) -> DataFrame:
    """Legs leaving, arriving and in total per accepted airport id."""
    return _in_out(_leg_ends(net.legs(), "src_airport_id", "dst_airport_id", "airport_id"), "airport_id")


def top_airports(net: Network, k: int = 10) -> DataFrame:
    """The k accepted airports with most legs; ties by airport id.

    The ranking runs on ids alone; only the k winners are joined back to
    their names, so the join input is k rows.
    """
    ranked = airport_traffic(net).orderBy(F.desc("total"), F.asc("airport_id")).limit(k)
    named = ranked.join(net.airports.select("airport_id", "icao", "name", "city"), "airport_id")
    return named.select("airport_id", "icao", "name", "city", "out_count", "in_count", "total").orderBy(
        F.desc("total"), F.asc("airport_id")
    )


# ---------------------------------------------------------------- routes and airlines
def stops_profile(net: Network) -> DataFrame:
    """Legs and codeshare legs per stops value."""
    return net.legs().groupBy("stops").agg(
        _count().alias("n_legs"), _count_if(F.col("codeshare") == "Y").alias("n_codeshare")
    )


def equipment_usage(net: Network) -> DataFrame:
    """Accepted routes per equipment string, never split."""
    return net.routes.groupBy("equipment").agg(_count().alias("n_routes"))


def routes_per_airline(net: Network) -> DataFrame:
    """Routes, legs and codeshare legs per accepted airline; airlines without routes get zeros.

    Routes are aggregated by airline id first (a partial aggregation), so
    only one row per airline meets the airline table in the join.
    """
    is_leg = F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull()
    per_airline = (
        net.routes.where(F.col("airline_id").isNotNull())
        .groupBy("airline_id")
        .agg(
            _count().alias("n_routes"),
            _count_if(is_leg).alias("n_legs"),
            _count_if(is_leg & (F.col("codeshare") == "Y")).alias("n_codeshare_legs"),
        )
    )
    zero = F.lit(0).cast("long")
    return net.airlines.select("airline_id", "name").join(per_airline, "airline_id", "left").select(
        "airline_id", "name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_routes", "n_legs", "n_codeshare_legs")],
    )


def airline_airport_reach(net: Network) -> DataFrame:
    """Distinct airports and countries that each airline's legs touch.

    Ends are spread by airline and airport before they are de-duplicated and
    counted, so that neither the busiest carrier nor a hub fills one task.
    """
    ends = (
        net.legs()
        .where(F.col("airline_id").isNotNull())
        .select(
            "airline_id",
            F.inline(
                F.array(
                    F.struct(F.col("src_airport_id").alias("airport_id"), F.col("src_country").alias("country")),
                    F.struct(F.col("dst_airport_id").alias("airport_id"), F.col("dest_country").alias("country")),
                )
            ),
        )
    )
    return spread(ends, "airline_id", "airport_id").distinct().groupBy("airline_id").agg(
        _count().alias("n_airports"), F.countDistinct("country").alias("n_countries")
    )


CITY_TRAFFIC_SQL = ACCEPTED_NETWORK_SQL + """
SELECT city, CAST(sum(o) AS BIGINT) AS out_count, CAST(sum(1 - o) AS BIGINT) AS in_count, count(*) AS total
FROM (SELECT src_city AS city, 1 AS o FROM legs UNION ALL SELECT dest_city, 0 FROM legs) t
GROUP BY city
"""

TOP_CITIES_SQL = CITY_TRAFFIC_SQL + """
ORDER BY total DESC, city ASC NULLS LAST LIMIT 10
"""

CITY_OUTBOUND_COUNTS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT src_city AS city, count(*) AS out_count FROM legs GROUP BY src_city
"""

CITY_INBOUND_COUNTS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT dest_city AS city, count(*) AS in_count FROM legs GROUP BY dest_city
"""

AIRPORTS_PER_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT country, count(*) AS airport_count FROM airports GROUP BY country
"""

COUNTRY_WITH_MOST_AIRPORTS_SQL = AIRPORTS_PER_COUNTRY_SQL + """
ORDER BY airport_count DESC, country LIMIT 1
"""

ACTIVE_AIRLINES_PER_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT country, count(*) FILTER (WHERE active) AS n_active, count(*) FILTER (WHERE NOT active) AS n_inactive
FROM airlines WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_PAIR_TRAFFIC_SQL = ACCEPTED_NETWORK_SQL + """
SELECT src_country, dest_country AS dst_country, count(*) AS n_legs FROM legs GROUP BY 1, 2
"""

DOMESTIC_INTERNATIONAL_BY_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT src_country AS country,
       count(*) FILTER (WHERE src_country = dest_country) AS domestic,
       count(*) FILTER (WHERE src_country <> dest_country) AS international,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE src_country = dest_country) AS DOUBLE) / count(*) AS domestic_share
FROM legs GROUP BY src_country
"""

BUSIEST_CITY_PAIRS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT src_city, dest_city, count(*) AS n_legs FROM legs GROUP BY 1, 2
ORDER BY n_legs DESC, src_city ASC NULLS LAST, dest_city ASC NULLS LAST LIMIT 10
"""

TOP_AIRPORTS_SQL = ACCEPTED_NETWORK_SQL + """
SELECT a.airport_id, a.icao, a.name, a.city, t.out_count, t.in_count, t.total
FROM (SELECT airport_id, CAST(sum(o) AS BIGINT) AS out_count, CAST(sum(1 - o) AS BIGINT) AS in_count,
             count(*) AS total
      FROM (SELECT src_airport_id AS airport_id, 1 AS o FROM legs
            UNION ALL SELECT dst_airport_id, 0 FROM legs) e
      GROUP BY airport_id) t
JOIN airports a USING (airport_id)
ORDER BY total DESC, airport_id LIMIT 10
"""

STOPS_PROFILE_SQL = ACCEPTED_NETWORK_SQL + """
SELECT stops, count(*) AS n_legs, count(*) FILTER (WHERE codeshare = 'Y') AS n_codeshare
FROM legs GROUP BY stops
"""

EQUIPMENT_USAGE_SQL = ACCEPTED_NETWORK_SQL + """
SELECT equipment, count(*) AS n_routes FROM routes GROUP BY equipment
"""

ROUTES_PER_AIRLINE_SQL = ACCEPTED_NETWORK_SQL + """
SELECT a.airline_id, a.name,
       count(r.airline_id) AS n_routes,
       count(*) FILTER (WHERE r.src_airport_id IS NOT NULL AND r.dst_airport_id IS NOT NULL) AS n_legs,
       count(*) FILTER (WHERE r.src_airport_id IS NOT NULL AND r.dst_airport_id IS NOT NULL
                        AND r.codeshare = 'Y') AS n_codeshare_legs
FROM airlines a LEFT JOIN routes r ON r.airline_id = a.airline_id
GROUP BY a.airline_id, a.name
"""

AIRLINE_AIRPORT_REACH_SQL = ACCEPTED_NETWORK_SQL + """
SELECT airline_id, count(DISTINCT airport_id) AS n_airports, count(DISTINCT country) AS n_countries
FROM (SELECT airline_id, src_airport_id AS airport_id, src_country AS country FROM legs
      UNION ALL SELECT airline_id, dst_airport_id, dest_country FROM legs) e
WHERE airline_id IS NOT NULL GROUP BY airline_id
"""

COUNTRY_PROFILES_SQL = ACCEPTED_NETWORK_SQL + """,
ends AS (SELECT src_country AS country, src_city AS city FROM legs
         UNION ALL SELECT dest_country, dest_city FROM legs),
busiest AS (
  SELECT country, city, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city) AS place
  FROM ends WHERE city IS NOT NULL GROUP BY country, city)
SELECT n.name AS country,
       (SELECT count(*) FROM airports a WHERE a.country = n.name) AS n_airports,
       (SELECT count(*) FROM airlines a WHERE a.country = n.name AND a.active) AS n_active_airlines,
       (SELECT count(*) FROM legs l WHERE l.src_country = n.name) AS n_departing_legs,
       (SELECT count(*) FROM legs l WHERE l.src_country = n.name AND l.codeshare = 'Y') AS n_codeshare_legs,
       b.city AS busiest_city
FROM country_names n LEFT JOIN busiest b ON b.country = n.name AND b.place = 1
"""
