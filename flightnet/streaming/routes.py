"""Route lines validated and counted as they arrive, with Structured Streaming.

The route feed is read as a file stream with an explicit schema; the
accepted airports and airlines are fixed lookups, written once when a
stream starts and joined to every micro-batch (stream-static joins). Each
line gets its status by exactly the rules of the batch load, whatever its
``received_at``: nothing is dropped by a watermark, so late lines count.

Restart safety:

* :func:`start_route_ingest` writes each micro-batch into its own
  ``batch_id=N`` folder with overwrite, so a batch replayed after a crash
  replaces its own output instead of appending it twice (exactly once on
  top of Spark's at-least-once ``foreachBatch``). Route ids come from the
  line's file and row, with file ordinals kept in a small registry that
  is itself written per batch, so a replay assigns the same ids.
* The running counts keep one small table of counts per micro-batch, in the
  same kind of folder; their sum is the complete result. Each batch joins and
  aggregates as a batch query, so adaptive execution splits a hub's lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightnet import schemas
from flightnet.operators.ingest import LOADED, Load, accepted, check_routes, rejects_of
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL
from flightnet.sources.feeds import ROW_INDEX_BITS


# Files in one micro-batch, so that a long backlog is saved step by step.
FILES_PER_TRIGGER = 1000


def route_feed_source(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    """Where the route feed of ``folder`` streams from: its own folder, or one file picked by name."""
    path = f"{folder.rstrip('/')}/route_feed.parquet"
    files = spark.read.schema(schemas.ROUTE_FEED).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/route_feed.parquet"):
        return folder, "route_feed.parquet"
    return path, None


def route_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                 max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Route lines arriving as Parquet files under ``source``, with their file and row."""
    reader = spark.readStream.schema(schemas.ROUTE_FEED).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def fixed_lookups(load: Load, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted airports and airlines once; return them read back."""
    spark = load.countries.sparkSession
    paths = (f"{folder}/airports", f"{folder}/airlines")
    load.airports.write.mode("overwrite").parquet(paths[0])
    load.airlines.write.mode("overwrite").parquet(paths[1])
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


# ---------------------------------------------------------------- exactly-once ingest
def _file_ordinals(batch: DataFrame, registry: str, batch_id: int) -> DataFrame:
    """``(_file, _file_ordinal)`` for this batch's files, registering new files under ``batch_id``.

    Only registry entries of earlier batches count as known, so replaying a
    batch reproduces the same ordinals. The registry holds one row per
    file, never per line.
    """
    spark = batch.sparkSession
    files = batch.select("_file").distinct()
    known = spark.read.parquet(registry).where(F.col("batch_id") < batch_id).select("_file", "_file_ordinal")
    base = known.agg(F.max("_file_ordinal")).first()[0]
    start = -1 if base is None else int(base)
    new = files.join(known, "_file", "left_anti").select(
        "_file", (F.lit(start) + F.row_number().over(Window.orderBy("_file"))).cast("long").alias("_file_ordinal")
    )
    new.write.mode("overwrite").parquet(f"{registry}/batch_id={batch_id}")
    fresh = spark.read.parquet(f"{registry}/batch_id={batch_id}")
    return known.join(files, "_file", "left_semi").unionByName(fresh)


def start_route_ingest(
    lines: DataFrame, airports: DataFrame, airlines: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Validate streamed route lines; append accepted routes to ``out/routes`` and rejects to ``out/rejects``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ordinals = _file_ordinals(batch, f"{out}/_files", batch_id)
        with_ids = batch.join(F.broadcast(ordinals), "_file").withColumn(
            "line_id", F.shiftleft("_file_ordinal", ROW_INDEX_BITS) + F.col("_row")
        )
        # Only rejects keep the text of their line. The lines are written once and read for both tables, so that a batch of any size needs no room in memory.
        raw = F.when(F.col("status") != LOADED, F.col("raw")).alias("raw")
        checked, path = check_routes(with_ids, airports, airlines).select(*schemas.ROUTES.fieldNames(), "status", raw), f"{out}/_checked/batch_id={batch_id}"
        checked.write.mode("overwrite").parquet(path)
        status = batch.sparkSession.read.schema(checked.schema).parquet(path)
        accepted(status, schemas.ROUTES).write.mode("overwrite").parquet(f"{out}/routes/batch_id={batch_id}")
        rejects_of("route", status).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")

    spark = lines.sparkSession
    empty = spark.createDataFrame([], "_file string, _file_ordinal long")
    empty.write.mode("overwrite").parquet(f"{out}/_files/batch_id=-1")
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """A table appended batch by batch, without its batch folder column."""
    return spark.read.parquet(path).drop("batch_id")


# ---------------------------------------------------------------- running counts
def status_counts(lines: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Lines per load status."""
    return check_routes(lines, airports, airlines).groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def city_counts(lines: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Legs leaving, arriving and in total per city name."""
    legs = check_routes(lines, airports, airlines).where(
        (F.col("status") == LOADED) & F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull()
    )
    ends = legs.select(
        F.inline(F.array(
            F.struct(F.col("src_city").alias("city"), F.lit(1).alias("is_out")),
            F.struct(F.col("dst_city").alias("city"), F.lit(0).alias("is_out")),
        ))
    )
    out = F.sum("is_out").cast("long")
    total = F.count(F.lit(1))
    return ends.groupBy("city").agg(out.alias("out_count"), (total - out).alias("in_count"), total.alias("total"))


def hourly_counts(lines: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Lines and loaded lines per whole UTC hour of ``received_at``; late lines count."""
    return (
        check_routes(lines, airports, airlines)
        .groupBy(F.window("received_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("status") == LOADED).alias("n_loaded"))
        .select(F.col("w.start").alias("window_start"), "n_lines", "n_loaded")
    )


def start_counts(
    lines: DataFrame, count: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add the counts of each micro-batch, as ``count`` gives them, to ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def running_counts(spark: SparkSession, table: str) -> DataFrame:
    """What :func:`start_counts` counted so far: the first column is the key, the others are summed."""
    key, *counts = read_appended(spark, table).columns
    return read_appended(spark, table).groupBy(key).agg(*[F.sum(c).alias(c) for c in counts])


STREAM_LOAD_REPORT_SQL = ACCEPTED_NETWORK_SQL + """
SELECT status, count(*) AS n_rows FROM route_status GROUP BY status
"""

STREAM_ARRIVALS_PER_HOUR_SQL = ACCEPTED_NETWORK_SQL + """
SELECT CAST(date_trunc('hour', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(*) AS n_lines, count(*) FILTER (WHERE status = 'loaded') AS n_loaded
FROM route_status GROUP BY 1
"""
