"""Consecutive numbers for the rows of a sorted table, without bringing them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightnet.session import materialize, stored


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """``rows`` with their place (from 0) in the given order; rows equal in it are numbered in any order.

    The sorted partitions are numbered each for itself; only their sizes, one row per
    partition, are added up in one place.
    """
    placed = materialize(rows.orderBy(*order)).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("size"), F.min("_row").alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", (before - F.col("first")).alias("shift"))
    return stored(placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_row") + F.col("shift")).drop("_part", "_row", "shift"))
