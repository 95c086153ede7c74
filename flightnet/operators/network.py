"""The accepted network as node and relationship DataFrames.

A :class:`Network` holds the four accepted tables. Nodes are the tables
themselves; each relationship is a join view whose columns are the
properties of both ends, prefixed ``source_`` and ``target_``:

=================  ================================  ========================
relationship       source -> target                  join
=================  ================================  ========================
``outbound``       airport -> route                  airport_id = src_airport_id
``inbound``        route -> airport                  dst_airport_id = airport_id
``airport_country``airport -> country                country = name
``airline_country``airline -> country                country = name
``route_airline``  route -> airline                  airline_id
=================  ================================  ========================

Legs are routes with both airports resolved. When the network comes
straight from validation, legs and the two airport-route relationships reuse
the airport ends resolved while validating, so no extra join runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightnet import schemas
from flightnet.operators.ingest import LEG_COLUMNS, LOADED, Load
from flightnet.operators.reference_sql import ACCEPTED_NETWORK_SQL
from flightnet.session import materialize, stored

LABELS = ("country", "airline", "airport", "route")


def _prefixed(df: DataFrame, prefix: str, cols: list[str] | None = None) -> list:
    return [F.col(c).alias(f"{prefix}_{c}") for c in (cols or df.columns)]


@dataclass(frozen=True)
class Network:
    countries: DataFrame
    airlines: DataFrame
    airports: DataFrame
    routes: DataFrame
    _legs: DataFrame | None = field(default=None, repr=False)
    _resolved: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_load(cls, load: Load) -> "Network":
        return cls(load.countries, load.airlines, load.airports, load.routes, load.legs, load.route_status.where(F.col("status") == LOADED))

    def materialized(self) -> "Network":
        """The same four tables, validated once and checkpointed."""
        return Network(*[materialize(self.nodes(label)) for label in LABELS])

    def with_stored_legs(self) -> "Network":
        """The same network with its airports and the ends of its legs written out, for jobs that use nothing else of its routes."""
        legs = self.legs().select("src_code", "dest_code", "src_airport_id", "dst_airport_id")
        return Network(self.countries, self.airlines, stored(self.airports), self.routes, stored(legs))

    @property
    def spark(self) -> SparkSession:
        return self.routes.sparkSession

    # ------------------------------------------------------------------ nodes
    def nodes(self, label: str) -> DataFrame:
        """All nodes of a label: ``country``, ``airline``, ``airport`` or ``route``."""
        return {
            "country": self.countries,
            "airline": self.airlines,
            "airport": self.airports,
            "route": self.routes,
        }[label]

    # ------------------------------------------------------------------ legs
    def legs(self) -> DataFrame:
        """Routes with both ends resolved, with both airports' name, code, city and country."""
        if self._legs is not None:
            return self._legs
        ends = self.airports.select("airport_id", "name", "icao", "city", "country")
        s = ends.select(*_prefixed(ends, "s"))
        d = ends.select(*_prefixed(ends, "d"))
        legs = (
            self.routes.where(F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull())
            .join(s, F.col("src_airport_id") == F.col("s_airport_id"))
            .join(d, F.col("dst_airport_id") == F.col("d_airport_id"))
        )
        return legs.select(
            "route_id", "stops", "codeshare",
            F.col("s_name").alias("src_name"), F.col("s_icao").alias("src_code"),
            F.col("s_city").alias("src_city"),
            F.col("d_name").alias("dest_name"), F.col("d_icao").alias("dest_code"),
            F.col("d_city").alias("dest_city"),
            "airline_id", "src_airport_id", "dst_airport_id",
            F.col("s_country").alias("src_country"), F.col("d_country").alias("dest_country"),
        ).select(*LEG_COLUMNS)

    # ------------------------------------------------------------------ relationships
    def _beside_end(self, end: str, airport_side: str, route_side: str) -> DataFrame:
        """Routes beside the airport that validation found for one end of them."""
        airport = [F.col(f"{end}_{c}").alias(f"{airport_side}_{c}") for c in schemas.AIRPORTS.fieldNames()]
        route = _prefixed(self.routes, route_side)
        both = [*airport, *route] if airport_side == "source" else [*route, *airport]
        return self._resolved.where(F.col(f"{end}_airport_id").isNotNull()).select(*both)

    def outbound(self) -> DataFrame:
        """Airport OUTBOUND route: every route with a source, beside its source airport."""
        if self._resolved is not None:
            return self._beside_end("src", "source", "target")
        a, r = self.airports, self.routes.where(F.col("src_airport_id").isNotNull())
        j = a.alias("a").join(r.alias("r"), F.col("a.airport_id") == F.col("r.src_airport_id"))
        return j.select(
            *[F.col(f"a.{c}").alias(f"source_{c}") for c in a.columns],
            *[F.col(f"r.{c}").alias(f"target_{c}") for c in r.columns],
        )

    def inbound(self) -> DataFrame:
        """Route INBOUND airport: every route with a destination, beside its destination airport."""
        if self._resolved is not None:
            return self._beside_end("dst", "target", "source")
        a, r = self.airports, self.routes.where(F.col("dst_airport_id").isNotNull())
        j = r.alias("r").join(a.alias("a"), F.col("r.dst_airport_id") == F.col("a.airport_id"))
        return j.select(
            *[F.col(f"r.{c}").alias(f"source_{c}") for c in r.columns],
            *[F.col(f"a.{c}").alias(f"target_{c}") for c in a.columns],
        )

    def airport_country(self) -> DataFrame:
        """Airport LOCATED_IN country: one row per airport and country row of that name."""
        a = self.airports.select("airport_id", "name", "city", "icao", "country")
        c = self.countries
        j = a.alias("a").join(F.broadcast(c).alias("c"), F.col("a.country") == F.col("c.name"))
        return j.select(
            *[F.col(f"a.{x}").alias(f"source_{x}") for x in ("airport_id", "name", "city", "icao")],
            *[F.col(f"c.{x}").alias(f"target_{x}") for x in ("name", "iso_code", "dafif_code")],
        )

    def airline_country(self) -> DataFrame:
        """Airline LOCATED_IN country: airlines with a country, per country row of that name."""
        a = self.airlines.where(F.col("country").isNotNull())
        c = self.countries
        j = a.alias("a").join(F.broadcast(c).alias("c"), F.col("a.country") == F.col("c.name"))
        return j.select(
            *[F.col(f"a.{x}").alias(f"source_{x}") for x in ("airline_id", "name", "iata", "icao", "active")],
            *[F.col(f"c.{x}").alias(f"target_{x}") for x in ("name", "iso_code", "dafif_code")],
        )

    def route_airline(self) -> DataFrame:
        """Route USES airline: every route naming an airline, beside that airline."""
        r = self.routes.where(F.col("airline_id").isNotNull())
        j = r.alias("r").join(self.airlines.alias("l"), F.col("r.airline_id") == F.col("l.airline_id"))
        route_cols = ("route_id", "src_airport_id", "dst_airport_id", "codeshare", "stops", "equipment")
        airline_cols = ("airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active")
        return j.select(
            *[F.col(f"r.{x}").alias(f"source_{x}") for x in route_cols],
            *[F.col(f"l.{x}").alias(f"target_{x}") for x in airline_cols],
        )

    def edges(self, relationship: str) -> DataFrame:
        return {
            "outbound": self.outbound,
            "inbound": self.inbound,
            "airport_country": self.airport_country,
            "airline_country": self.airline_country,
            "route_airline": self.route_airline,
        }[relationship]()

    # ------------------------------------------------------------------ SQL access
    def views(self) -> dict[str, DataFrame]:
        """Nodes, relationships and legs by the names that SQL statements use."""
        return {
            "countries": self.countries,
            "airlines": self.airlines,
            "airports": self.airports,
            "routes": self.routes,
            "legs": self.legs(),
            "outbound": self.outbound(),
            "inbound": self.inbound(),
            "airport_country": self.airport_country(),
            "airline_country": self.airline_country(),
            "route_airline": self.route_airline(),
        }

    def sql(self, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
        """Run a read-only SQL statement over the views, with bound named parameters.

        Parameters are bound by Spark (``:name`` markers), never spliced into the
        text. A statement that holds a command or a write anywhere is refused before
        anything runs. Temporary views of the caller keep their names and contents.
        """
        if not reads_only(self.spark, statement):
            raise ValueError("only statements that read are allowed")
        views = self.views()
        taken = {t.name for t in self.spark.catalog.listTables() if t.isTemporary} & set(views)
        before = {name: self.spark.table(name) for name in taken}
        try:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            return self.spark.sql(statement, args=args or None)
        finally:
            for name in views:
                self.spark.catalog.dropTempView(name)
            for name, df in before.items():
                df.createOrReplaceTempView(name)


def reads_only(spark: SparkSession, statement: str) -> bool:
    """Whether no part of the parsed statement is a command or a write."""
    jvm = spark._jvm
    loader = jvm.Thread.currentThread().getContextClassLoader()
    logical = "org.apache.spark.sql.catalyst.plans.logical."
    changing = [jvm.java.lang.Class.forName(logical + name, True, loader) for name in ("Command", "ParsedStatement")]
    waiting = [spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)]
    while waiting:
        plan = waiting.pop()
        if any(kind.isInstance(plan) for kind in changing):
            return False
        children = plan.children()
        waiting += [children.apply(i) for i in range(children.size())]
    return True


EDGES_AIRPORT_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT a.airport_id AS source_airport_id, a.name AS source_name, a.city AS source_city, a.icao AS source_icao,
       c.name AS target_name, c.iso_code AS target_iso_code, c.dafif_code AS target_dafif_code
FROM airports a JOIN countries c ON a.country = c.name
"""

EDGES_AIRLINE_COUNTRY_SQL = ACCEPTED_NETWORK_SQL + """
SELECT a.airline_id AS source_airline_id, a.name AS source_name, a.iata AS source_iata, a.icao AS source_icao,
       a.active AS source_active, c.name AS target_name, c.iso_code AS target_iso_code,
       c.dafif_code AS target_dafif_code
FROM airlines a JOIN countries c ON a.country = c.name
"""
