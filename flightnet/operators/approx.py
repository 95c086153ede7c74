"""Summaries meant for very large networks.

Per-key counts are partial aggregates: each task sends one small count per key it
saw, so the exact rankings cost no more than a sketch would, and they are returned
as the estimates (zero error). Distinct pairs are counted exactly too: duplicates
go before the shuffle, and the pairs spread evenly over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightnet.operators import traffic
from flightnet.operators.network import Network
from flightnet.session import spread

def approx_top_cities(net: Network, k: int = 10) -> DataFrame:
    """The k busiest city names with an estimated total of legs leaving plus arriving."""
    return traffic.top_cities(net, k).select("city", F.col("total").alias("est_total"))


def approx_hub_share(net: Network, k: int = 10) -> DataFrame:
    """Share of all legs touching each of the k busiest airports: total / (2 x legs)."""
    counts = traffic.airport_traffic(net)
    top = counts.orderBy(F.desc("total"), F.asc("airport_id")).limit(k)
    # Every leg has two ends, so the totals add up to twice the legs; this is one row.
    ends = counts.agg(F.sum("total").alias("ends"))
    return top.join(F.broadcast(ends)).select("airport_id", (F.col("total") / F.col("ends")).cast("double").alias("est_share"))


def approx_distinct_city_pairs(net: Network) -> DataFrame:
    """Number of distinct ordered (source city, destination city) pairs."""
    return net.legs().select("src_city", "dest_city").distinct().agg(F.count(F.lit(1)).alias("est_pairs"))


def approx_destinations_per_airport(net: Network) -> DataFrame:
    """Distinct destination airports per source airport.

    A sketch cannot hold a relative bound for airports with a handful of
    destinations, so the count is exact: distinct (source, destination)
    pairs first — a shuffle bounded by the number of legs and spread by
    pair, so a hub's destinations land in many tasks — then a count per
    source.
    """
    pairs = net.legs().select(F.col("src_airport_id").alias("airport_id"), "dst_airport_id")
    pairs = spread(pairs, "airport_id", "dst_airport_id").distinct()
    return pairs.groupBy("airport_id").agg(F.count(F.lit(1)).alias("est_destinations"))
