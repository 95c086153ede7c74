"""Flying distances over the trip graph, along great circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightnet.operators.graph import codes
from flightnet.operators.network import Network
from flightnet.session import materialize, sent_if_few

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def flight_lengths(net: Network) -> DataFrame:
    """``(src, dst, km)``: the shortest leg between each two codes.

    Legs with an end outside the globe's degrees are left out. Legs are reduced to
    pairs of airports before positions are joined, so a hub costs one row per neighbour.
    """
    on_globe = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    places = net.airports.where(on_globe & (F.col("icao") != "")).select("airport_id", "icao", "latitude", "longitude")
    side = lambda p: places.select(*[F.col(c).alias(f"{p}_{c}") for c in places.columns])
    pairs = net.legs().select(F.col("src_airport_id").alias("s_airport_id"), F.col("dst_airport_id").alias("d_airport_id")).distinct()
    km = great_circle_km(F.col("s_latitude"), F.col("s_longitude"), F.col("d_latitude"), F.col("d_longitude"))
    return (
        pairs.join(side("s"), "s_airport_id").join(side("d"), "d_airport_id")
        .where("s_icao != d_icao")
        .groupBy(F.col("s_icao").alias("src"), F.col("d_icao").alias("dst"))
        .agg(F.min(km).alias("km"))
    )


def distances_from(net: Network, src: str) -> DataFrame:
    """``(id, km, via)``: the least distance from ``src`` to each code it reaches, over any number of legs.

    ``via`` is the code before ``id`` on such a trip. Each round extends only the codes
    that the last one brought nearer, until none is. An unknown ``src`` gives no rows.
    """
    lengths = materialize(flight_lengths(net))
    known = codes(net).where(F.col("id") == src)
    best = materialize(known.select(
        "id", F.lit(0.0).alias("km"), F.lit(True).alias("nearer"), F.lit(None).cast("string").alias("via")
    ))
    while n_nearer := (nearer := best.where("nearer")).count():
        offers = sent_if_few(nearer.select(F.col("id").alias("src"), F.col("km").alias("so_far")), n_nearer).join(lengths, "src").select(
            F.col("dst").alias("id"), (F.col("so_far") + F.col("km")).alias("km"), F.lit(True).alias("nearer"), F.col("src").alias("via")
        )
        # At equal distance the settled row comes first, so only a real gain goes on.
        settled = best.withColumn("nearer", F.lit(False))
        best = materialize(
            settled.unionByName(offers).groupBy("id")
            .agg(F.min(F.struct("km", "nearer", "via")).alias("best")).select("id", "best.*")
        )
    return best.select("id", "km", "via")
