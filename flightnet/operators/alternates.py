"""The nearest other airport of each airport, anywhere on the globe.

Positions are points on a sphere in space, so neither the poles nor the 180th meridian
are special. Space is cut into cubes of 32 sizes, each twice as wide as the one before.
Sorted by the cubes they lie in, from the widest to the finest, an airport's neighbours
in the order share its smallest shared cube, so the nearer of them bounds the distance to
the nearest airport. That one then lies in one of the few cubes of about this size that
the airport's surroundings touch. Crowded regions are searched in small cubes, lone
airports in large ones, and airports at the same position count as one point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightnet.operators.numbering import numbered
from flightnet.session import stored

EARTH_KM = 6371.0
# Airports this much farther than the nearest still count as equally near.
EQUAL_KM = 1e-6
# The finest cubes are 12 mm wide; on the widest level one cube holds the whole globe.
LEVELS = 31
AXES = ("x", "y", "z")
# Airports are held against their neighbours in the sorted order by blocks of this many.
BLOCK = 1 << 16


def _cell(axis: str, beside: Column | float = 0.0) -> Column:
    """The finest cube along ``axis`` at ``at``, or ``beside`` it."""
    return F.floor((F.col(f"at.{axis}") + beside + 1) * (1 << LEVELS - 2)).cast("long")


def _apart(a: str, b: str) -> Column:
    """The straight distance of two points, in radii of the earth."""
    return F.sqrt(sum(((F.col(f"{a}.{x}") - F.col(f"{b}.{x}")) ** 2 for x in AXES), F.lit(0.0)))


def _km(a: str, b: str) -> Column:
    """Along the great circle, exact for near and for opposite points."""
    apart = [F.col(f"{a}.{x}") - F.col(f"{b}.{x}") for x in AXES]
    summed = [F.col(f"{a}.{x}") + F.col(f"{b}.{x}") for x in AXES]
    length = lambda v: F.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])
    return 2 * EARTH_KM * F.atan2(length(apart), length(summed))


def alternate_airports(airports: DataFrame) -> DataFrame:
    """``(airport_id, alternate_id, km)`` for every airport that has another one.

    Of equally near ones the lowest id counts. Airports without a valid position are left out.
    """
    placed = airports.where("latitude between -90 and 90 and longitude between -180 and 180")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # Adding zero turns -0.0 into 0.0, so that equal points are equal in all bits.
    placed = placed.select("airport_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude")).select("airport_id", "latitude", "longitude", point.alias("at"))
    lowest = F.min("airport_id").alias("first_id")
    spots = placed.groupBy("latitude", "longitude").agg(lowest, F.count(F.lit(1)).alias("n"), F.first("at").alias("at"))
    # One digit from 0 to 7 for each size of cubes: which eighth of the wider cube a point lies in.
    eighths = sum((F.bin(_cell(a)).cast("decimal(31,0)") * k for a, k in zip(AXES, (4, 2, 1), strict=True)), F.lit(0))
    spots = numbered(spots.select("first_id", "n", "at", eighths.alias("eighths")), "eighths").drop("eighths")

    # The first and the last of a block are in the next ones too, so that no neighbours are missed.
    block = lambda place: F.floor(place / BLOCK)
    blocks = spots.withColumn("block", F.explode(F.array_distinct(F.array(*[block(F.col("number") + k) for k in (-1, 0, 1)]))))
    order = Window.partitionBy("block").orderBy("number")
    beside = blocks.withColumns({"before": F.lag("at").over(order), "after": F.lead("at").over(order)}).where(F.col("block") == block(F.col("number")))
    nearer = F.when(F.col("n") > 1, 0.0).otherwise(F.least(_apart("at", "before"), _apart("at", "after")))
    reached = beside.select("first_id", "n", "at", (nearer * (1 + 1e-9) + 2 * EQUAL_KM / EARTH_KM).alias("reach")).where("reach IS NOT NULL")
    # Cubes at least as wide as the surroundings: these touch no more than two along each axis.
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.ceil(F.log2(F.col("reach") * (1 << LEVELS - 1))).cast("int")))
    reached = stored(reached.withColumn("level", level))
    shifted = lambda cell: F.call_function("shiftright", cell, F.col("level"))
    around = reached
    for a in AXES:
        around = around.withColumn(f"cube_{a}", F.explode(F.sequence(shifted(_cell(a, -F.col("reach"))), shifted(_cell(a, F.col("reach"))))))
    cube = ["level", *[f"cube_{a}" for a in AXES]]
    around = around.select(*cube, "first_id", F.col("n").alias("own_n"), F.col("at").alias("own_at"), "reach")
    levels = sorted(row.level for row in reached.select("level").distinct().collect())
    others = spots.select("first_id", "at", F.explode(F.lit(levels).cast("array<int>")).alias("level"))
    others = others.select(F.col("first_id").alias("other_id"), "at", "level", *[shifted(_cell(a)).alias(f"cube_{a}") for a in AXES])
    near = around.join(others, cube).where((F.col("other_id") != F.col("first_id")) & (_apart("own_at", "at") <= F.col("reach")))
    near = near.select("first_id", "own_n", "other_id", _km("own_at", "at").alias("km"))
    near = stored(near)
    # Airports that share a position are 0 km apart.
    nearest = near.groupBy("first_id").agg(F.when(F.first("own_n") > 1, 0.0).otherwise(F.min("km")).alias("least"))
    beside = near.join(nearest, "first_id").where(F.col("km") <= F.col("least") + EQUAL_KM).groupBy("first_id").agg(F.min(F.struct("other_id", "km")).alias("beside"))
    here = placed.groupBy("latitude", "longitude").agg(lowest)
    rest = placed.join(here, ["latitude", "longitude"]).where("airport_id != first_id").select("airport_id", "first_id")
    second = rest.groupBy("first_id").agg(F.min("airport_id").alias("second_id"))
    everyone = rest.unionByName(spots.select(F.col("first_id").alias("airport_id"), "first_id"))
    same = F.when(F.col("airport_id") != F.col("first_id"), F.col("first_id")).otherwise(F.col("second_id"))
    same_spot = F.when(same.isNotNull(), F.struct(same.alias("other_id"), F.lit(0.0).alias("km")))
    chosen = everyone.join(second, "first_id", "left").join(beside, "first_id", "left").select("airport_id", F.least("beside", same_spot).alias("to"))
    return chosen.where("to is not null").select("airport_id", F.col("to.other_id").alias("alternate_id"), F.col("to.km").alias("km"))
