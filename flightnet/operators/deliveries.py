"""Route lines and route listings as they are delivered.

Lines get ids that follow from their own values, so anyone can recompute them;
listings are compared with the one delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightnet import schemas
from flightnet.session import materialize

LINE_ORDER = (
    "received_at", "airline_id", "src_airport_id", "dst_airport_id", "stops",
    "airline", "src_airport", "dst_airport", "codeshare", "equipment",
)
ROUTE = ("airline_id", "src_airport_id", "dst_airport_id")
MICROS_PER_MINUTE = 60_000_000
IDS_PER_MINUTE = 1_000_000_000
# Copies of a line are written out in runs of this many, so no row holds a long array.
COPIES_PER_RUN = 65_536


def numbered_route_lines(lines: DataFrame) -> DataFrame:
    """Every route line with a ``route_id``: minute of arrival * 10^9 + its place in that minute.

    Places follow the order of all columns, nulls first. Copies are counted before
    anything is sorted, and a busy minute is spread over several ranges of lines whose
    sizes are summed up first, so no task sees a whole minute. A line without
    ``received_at`` has no id.
    """
    copies = lines.groupBy(*LINE_ORDER).agg(F.count(F.lit(1)).alias("_copies"))
    minute = F.floor(F.unix_micros("received_at") / MICROS_PER_MINUTE)
    # Written out once, as both readers below must see the same ranges.
    ranges = materialize(
        copies.repartitionByRange(*LINE_ORDER).select("*", minute.alias("_minute"), F.spark_partition_id().alias("_range"))
    )
    to_here = (Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy("_minute").orderBy("_range").rowsBetween(*to_here)
    before = (
        ranges.groupBy("_minute", "_range").agg(F.sum("_copies").alias("_n"))
        .select("_minute", "_range", F.sum("_n").over(earlier_ranges).alias("_before"))
    )
    earlier_lines = Window.partitionBy("_minute", "_range").orderBy(*LINE_ORDER).rowsBetween(*to_here)
    zero, last = F.lit(0).cast("long"), F.col("_copies") - 1
    first = F.coalesce("_before", zero) + F.coalesce(F.sum("_copies").over(earlier_lines), zero) + 1
    run_end = F.least(F.col("_run") + COPIES_PER_RUN - 1, last)
    return (
        ranges.join(before, ["_minute", "_range"], "left")
        .withColumn("_first", first)
        .withColumn("_run", F.explode(F.sequence(zero, last, F.lit(COPIES_PER_RUN).cast("long"))))
        .withColumn("_copy", F.explode(F.sequence("_run", run_end)))
        .select(
            (F.col("_minute") * IDS_PER_MINUTE + F.col("_first") + F.col("_copy")).alias("route_id"),
            *schemas.ROUTE_FEED.fieldNames(),
        )
    )


def route_changes(listing: DataFrame) -> DataFrame:
    """Routes that appear in or disappear from each listing, against the one before it.

    ``listing`` has one row per route in force at ``delivered_at``; repeated rows count
    once and null ids equal each other. Only the list of delivery times, one row per
    delivery, is ordered in a single task.
    """
    in_time = Window.orderBy("delivered_at")
    deliveries = listing.select("delivered_at").distinct().select(
        "delivered_at",
        F.lag("delivered_at").over(in_time).alias("_previous"),
        F.lead("delivered_at").over(in_time).alias("_next"),
    )
    of_route = Window.partitionBy(*ROUTE).orderBy("delivered_at")
    held = listing.select("delivered_at", *ROUTE).distinct().join(deliveries, "delivered_at").select(
        "*",
        F.lag("delivered_at").over(of_route).alias("_seen_before"),
        F.lead("delivered_at").over(of_route).alias("_seen_next"),
    )
    appeared = F.col("_previous").isNotNull() & ~F.col("_seen_before").eqNullSafe(F.col("_previous"))
    disappeared = F.col("_next").isNotNull() & ~F.col("_seen_next").eqNullSafe(F.col("_next"))
    changes = F.array(
        F.when(appeared, F.struct("delivered_at", F.lit("appeared").alias("change"))),
        F.when(disappeared, F.struct(F.col("_next").alias("delivered_at"), F.lit("disappeared").alias("change"))),
    )
    return (
        held.select(*ROUTE, F.explode(F.array_compact(changes)).alias("_change"))
        .select("_change.delivered_at", *ROUTE, "_change.change")
    )


def airport_outages(listing: DataFrame) -> DataFrame:
    """Deliveries in a row that list no route from or to an airport, after one that does.

    Gives ``(airport_id, lost_at, regained_at, n_deliveries)``; ``regained_at`` is null
    where service never came back. Only the list of delivery times is ordered in a single
    task.
    """
    in_time = Window.orderBy("delivered_at")
    deliveries = materialize(
        listing.where("delivered_at IS NOT NULL").select("delivered_at").distinct()
        .select("delivered_at", F.row_number().over(in_time).alias("_n"), F.lead("delivered_at").over(in_time).alias("lost_at"))
    )
    last = deliveries.count()
    served = listing.select("delivered_at", F.explode(F.array("src_airport_id", "dst_airport_id")).alias("airport_id")).where("airport_id IS NOT NULL").distinct()
    of_airport = Window.partitionBy("airport_id").orderBy("_n")
    next_n = F.coalesce(F.lead("_n").over(of_airport), F.lit(last + 1))
    return (
        served.join(deliveries, "delivered_at")
        .select("airport_id", "lost_at", F.lead("delivered_at").over(of_airport).alias("regained_at"), (next_n - F.col("_n") - 1).cast("long").alias("n_deliveries"))
        .where("n_deliveries > 0")
    )


NUMBERED_ROUTE_LINES_SQL = """
SELECT epoch_us(received_at) // 60000000 * 1000000000 + row_number() OVER (
         PARTITION BY epoch_us(received_at) // 60000000
         ORDER BY received_at NULLS FIRST, airline_id NULLS FIRST, src_airport_id NULLS FIRST,
                  dst_airport_id NULLS FIRST, stops NULLS FIRST, airline NULLS FIRST, src_airport NULLS FIRST,
                  dst_airport NULLS FIRST, codeshare NULLS FIRST, equipment NULLS FIRST) AS route_id,
       airline, airline_id, src_airport, src_airport_id, dst_airport, dst_airport_id,
       codeshare, stops, equipment, received_at
FROM route_feed
"""

ROUTE_CHANGES_SQL = """
WITH deliveries AS (
  SELECT delivered_at, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous
  FROM (SELECT DISTINCT delivered_at FROM route_listing)),
now AS (
  SELECT d.delivered_at, airline_id, src_airport_id, dst_airport_id
  FROM route_listing r JOIN deliveries d ON r.delivered_at = d.delivered_at WHERE previous IS NOT NULL),
earlier AS (
  SELECT d.delivered_at, airline_id, src_airport_id, dst_airport_id
  FROM route_listing r JOIN deliveries d ON r.delivered_at = d.previous)
SELECT *, 'appeared' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'disappeared' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM now)
"""

AIRPORT_OUTAGES_SQL = """
WITH deliveries AS (SELECT DISTINCT delivered_at FROM route_listing WHERE delivered_at IS NOT NULL),
served AS (
  SELECT src_airport_id AS airport_id, delivered_at FROM route_listing
  UNION SELECT dst_airport_id, delivered_at FROM route_listing),
missed AS (
  SELECT a.airport_id, d.delivered_at,
         (SELECT min(s.delivered_at) FROM served s WHERE s.airport_id = a.airport_id AND s.delivered_at > d.delivered_at) AS regained_at
  FROM (SELECT airport_id, min(delivered_at) AS first_at FROM served WHERE airport_id IS NOT NULL GROUP BY airport_id) a
  JOIN deliveries d ON d.delivered_at > a.first_at
  ANTI JOIN served s ON s.airport_id = a.airport_id AND s.delivered_at = d.delivered_at)
SELECT airport_id, min(delivered_at) AS lost_at, regained_at, count(*) AS n_deliveries
FROM missed GROUP BY airport_id, regained_at
"""
