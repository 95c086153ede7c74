"""Reading the raw feeds.

Each feed is a Parquet table named ``<feed>.parquet`` inside one folder
(a file or a folder of part files). Feeds are read with explicit schemas,
so a drifting file never changes the types downstream.

Route lines have no key of their own, yet every copy of a repeated line
is a separate route. Each line therefore gets a ``line_id`` from its
physical position: the ordinal of its file among the feed's files, and
its row index inside that file. The id is stable across runs over the
same files, unique by construction, and costs no shuffle — unlike a
hash plus a row number over identical lines, which would pull a heavily
repeated line into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightnet import schemas

# Bits of a line id that hold the row index inside one file.
ROW_INDEX_BITS = 40


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed with its explicit schema."""
    schema = schemas.FEED_SCHEMAS.get(name) or {"trip_request": schemas.TRIP_REQUEST, "route_listing": schemas.ROUTE_LISTING}[name]
    return spark.read.schema(schema).parquet(feed_path(folder, name))


def with_line_ids(scan: DataFrame) -> DataFrame:
    """Add ``line_id`` to a file scan: file ordinal << 40 | row index in file.

    File ordinals come from the sorted distinct file paths, one row per file.
    They are unique per path and joined from the left, so queries that don't use
    ``line_id`` read the feed once and skip the join. More files than ordinals fit
    a line id raise an error.
    """
    located = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    files = located.select("_file").distinct()
    ordinal = F.row_number().over(Window.orderBy("_file")) - 1
    fits = F.when(ordinal < 1 << (63 - ROW_INDEX_BITS), ordinal).otherwise(F.raise_error(F.lit("too many files to number their lines")))
    ordinals = files.select("_file", fits.alias("_file_ordinal")).groupBy("_file").agg(F.max("_file_ordinal").alias("_file_ordinal"))
    return (
        located.join(ordinals, "_file", "left")
        .withColumn(
            "line_id",
            F.shiftleft(F.col("_file_ordinal").cast("long"), ROW_INDEX_BITS) + F.col("_row"),
        )
        .drop("_file", "_row", "_file_ordinal")
    )


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds as delivered.

    ``routes`` carries the ten feed columns plus ``line_id``.
    """

    countries: DataFrame
    airlines: DataFrame
    airports: DataFrame
    routes: DataFrame

    @property
    def route_lines(self) -> DataFrame:
        """Route lines with exactly the ten feed columns."""
        return self.routes.select(*schemas.ROUTE_FEED.fieldNames())

    def table(self, name: str) -> DataFrame:
        return {
            "country_feed": self.countries,
            "airline_feed": self.airlines,
            "airport_feed": self.airports,
            "route_feed": self.route_lines,
        }[name]


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the country, airline, airport and route feeds from ``folder``."""
    return Feeds(
        countries=read_feed(spark, folder, "country_feed"),
        airlines=read_feed(spark, folder, "airline_feed"),
        airports=read_feed(spark, folder, "airport_feed"),
        routes=with_line_ids(read_feed(spark, folder, "route_feed")),
    )


def read_trip_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trip requests: request_id, src_code, dst_code, max_hops, requested_at."""
    return read_feed(spark, folder, "trip_request")
