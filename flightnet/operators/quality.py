"""Data-quality views over the raw feeds.

These read the feeds as delivered, before any cleaning, to show what the
loader has to cope with: missing-value markers, escaped apostrophes,
repeated lines and lines that arrive out of order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightnet import schemas
from flightnet.functions.cleaning import MARKER, unescape_apostrophes
from flightnet.sources.feeds import ROW_INDEX_BITS, Feeds


def feed_null_profile(feeds: Feeds) -> DataFrame:
    """Per (feed, column): rows, nulls, marker values and empty strings.

    Each feed is profiled in one aggregation pass; the per-column sums are
    then unpivoted into rows.
    """
    frames = []
    for feed, schema in schemas.FEED_SCHEMAS.items():
        df = feeds.table(feed)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        parts = []
        for i, f in enumerate(schema.fields):
            c = F.col(f.name)
            is_text = isinstance(f.dataType, StringType)
            aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
            aggs.append((F.count_if(c == MARKER) if is_text else F.lit(0).cast("long")).alias(f"marker_{i}"))
            aggs.append((F.count_if(c == "") if is_text else F.lit(0).cast("long")).alias(f"empty_{i}"))
            parts.append(
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.col(f"null_{i}").alias("n_null"),
                    F.col(f"marker_{i}").alias("n_marker"),
                    F.col(f"empty_{i}").alias("n_empty"),
                )
            )
        frames.append(
            df.agg(*aggs).select(F.lit(feed).alias("feed"), "n_rows", F.inline(F.array(*parts)))
        )
    out = reduce(DataFrame.unionByName, frames)
    return out.select("feed", "column", "n_rows", "n_null", "n_marker", "n_empty")


QUOTED_FEEDS = ("country_feed", "airline_feed", "airport_feed")


def normalize_quotes(feeds: Feeds) -> DataFrame:
    """Each distinct raw text value holding an apostrophe, per feed and column, with its cleaned form."""
    frames = []
    for feed in QUOTED_FEEDS:
        schema = schemas.FEED_SCHEMAS[feed]
        text_cols = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
        cells = feeds.table(feed).select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in text_cols]))
        )
        frames.append(cells.where(F.col("raw_value").contains("'")).select(F.lit(feed).alias("feed"), "*"))
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("feed", "column", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("feed", "column", "raw_value",
                unescape_apostrophes(F.col("raw_value")).alias("clean_value"), "n_rows")
    )


def duplicate_route_lines(feeds: Feeds) -> DataFrame:
    """Raw route lines occurring more than once (all ten columns equal, nulls equal), with counts.

    A partial aggregation counts copies per task before the shuffle, so
    even a line copied millions of times costs one row per task.
    """
    cols = schemas.ROUTE_FEED.fieldNames()
    return (
        feeds.route_lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


# Lines per block when computing running maxima over the arrival order.
LATE_BLOCK_BITS = 16


def late_route_lines(feeds: Feeds, delivery_hours: int = 6) -> DataFrame:
    """Route lines that belong to an earlier delivery than a line delivered before them.

    Arrival order is the line order within each feed file, and the order of the
    files' paths. Lines arrive in deliveries of ``delivery_hours``-long windows of ``received_at``; small
    jitter inside one delivery is normal. A line is late when its stamp
    falls in an earlier delivery window than the latest stamp seen before
    it, in whichever file. ``latest_before`` is that stamp and
    ``late_by_seconds`` the gap.

    The running maximum is computed without sorting a whole file in one
    task: lines are cut into fixed blocks of 65,536 consecutive lines, the
    maximum of each block is aggregated, a prefix maximum runs over the
    (few) block maxima of each file and another over the files' maxima, and a
    running maximum runs inside each block.
    """
    window_micros = delivery_hours * 3_600_000_000
    routes = feeds.routes.select(
        "line_id", "airline_id", "src_airport_id", "dst_airport_id", "received_at",
        F.shiftright("line_id", ROW_INDEX_BITS).alias("file_ordinal"),
        F.shiftright("line_id", LATE_BLOCK_BITS).alias("block"),
    )
    block_max = routes.groupBy("file_ordinal", "block").agg(F.max("received_at").alias("block_max"))
    before_block = block_max.select(
        "file_ordinal", "block",
        F.max("block_max").over(
            Window.partitionBy("file_ordinal").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("prior_blocks_max"),
    )
    # One row per file.
    before_file = block_max.groupBy("file_ordinal").agg(F.max("block_max").alias("file_max")).select(
        "file_ordinal",
        F.max("file_max").over(Window.orderBy("file_ordinal").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_files_max"),
    )
    within = Window.partitionBy("block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    lines = routes.withColumn("prior_in_block", F.max("received_at").over(within))

    def delivery(c):
        return F.floor(F.unix_micros(c) / window_micros)

    return (
        lines.join(before_block.join(before_file, "file_ordinal"), ["file_ordinal", "block"])
        .withColumn("latest_before", F.greatest("prior_in_block", "prior_blocks_max", "prior_files_max"))
        .where(delivery(F.col("received_at")) < delivery(F.col("latest_before")))
        .select(
            "line_id", "airline_id", "src_airport_id", "dst_airport_id", "received_at", "latest_before",
            ((F.unix_micros("latest_before") - F.unix_micros("received_at")) / 1e6).alias("late_by_seconds"),
        )
    )


def _profile_sql() -> str:
    parts = []
    for feed, schema in schemas.FEED_SCHEMAS.items():
        for f in schema.fields:
            text = isinstance(f.dataType, StringType)
            marker = f"count(*) FILTER (WHERE {f.name} = '\\N')" if text else "0"
            empty = f"count(*) FILTER (WHERE {f.name} = '')" if text else "0"
            parts.append(
                f"SELECT '{feed}' AS feed, '{f.name}' AS \"column\", count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, "
                f"CAST({marker} AS BIGINT) AS n_marker, CAST({empty} AS BIGINT) AS n_empty FROM {feed}"
            )
    return "\nUNION ALL ".join(parts)


FEED_NULL_PROFILE_SQL = _profile_sql()


def _quotes_sql() -> str:
    parts = []
    for feed in QUOTED_FEEDS:
        for f in schemas.FEED_SCHEMAS[feed].fields:
            if isinstance(f.dataType, StringType):
                parts.append(f"SELECT '{feed}' AS feed, '{f.name}' AS \"column\", {f.name} AS raw_value FROM {feed}")
    cells = "\nUNION ALL ".join(parts)
    return f"""
SELECT feed, "column", raw_value, regexp_replace(raw_value, '\\\\+''', '''', 'g') AS clean_value, count(*) AS n_rows
FROM ({cells}) t WHERE contains(raw_value, '''') GROUP BY 1, 2, 3
"""


NORMALIZE_QUOTES_SQL = _quotes_sql()

DUPLICATE_ROUTE_LINES_SQL = """
SELECT airline, airline_id, src_airport, src_airport_id, dst_airport, dst_airport_id, codeshare, stops,
       equipment, received_at, count(*) AS n_copies
FROM route_feed GROUP BY ALL HAVING count(*) > 1
"""
