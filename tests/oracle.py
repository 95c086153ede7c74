"""Helpers that run reference SQL in DuckDB and compare results with Spark."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

FEEDS = ("country_feed", "airline_feed", "airport_feed", "route_feed", "trip_request", "route_listing")


def duckdb_rows(folder: str, sql: str, params: dict | None = None, numbered: bool = False) -> list[tuple]:
    """Rows of ``sql`` over the feeds; ``numbered`` exposes route_feed's file row numbers."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        if not os.path.exists(f"{folder}/{name}.parquet"):
            continue
        extra = ", file_row_number = true" if numbered and name == "route_feed" else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet'{extra})")
    return [tuple(r) for r in con.execute(sql, params or {}).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
