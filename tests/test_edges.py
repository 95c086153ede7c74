"""Edge cases of the search, SQL access, components and line ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightnet.operators import traffic
from flightnet.operators.components import component_labels
from flightnet.operators.graph import TripGraph
from flightnet.operators.network import Network
from flightnet.plans import jobs


def chain(spark, legs: int, parallel: int) -> TripGraph:
    """A line of airports with many parallel legs, and one direct leg from the start to X."""
    edges = [(f"V{i:02}", i * parallel + k, f"V{i + 1:02}") for i in range(legs) for k in range(parallel)]
    edges.append(("V00", 10**6, "X"))
    vertices = [(f"V{i:02}",) for i in range(legs + 1)] + [("X",)]
    return TripGraph(spark.createDataFrame(vertices, "id string"), spark.createDataFrame(edges, "src string, route_id long, dst string"))


def test_sql_reads_only(spark, sf001):
    net = jobs.network(spark, sf001)
    spark.range(3).createOrReplaceTempView("routes")
    for read in ("(SELECT 1 AS n)", "-- note\nSELECT 1 AS n", "FROM airports SELECT count(*) AS n", "WITH q AS (SELECT 1 AS n) SELECT * FROM q"):
        assert net.sql(read).count() == 1
    for write in ("DROP VIEW routes", "WITH q AS (SELECT 1 AS n) INSERT INTO w SELECT * FROM q", "CREATE TABLE w AS SELECT 1 AS n", "SET a=b", "FROM airports INSERT INTO w SELECT 1"):
        with pytest.raises(ValueError):
            net.sql(write)
    assert spark.table("routes").count() == 3
    spark.catalog.dropTempView("routes")


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (None, 1)]
    got = {r.id: r.component for r in component_labels(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(300)}


def test_one_scan_without_line_ids(spark, sf001):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    net: Network = jobs.network(spark, sf001)
    assert plan(traffic.top_cities(net, 5)).count("received_at") <= 1
    assert "file_path" not in plan(traffic.top_cities(net, 5))


def test_one_end_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        jobs.shortest_trips(spark, sf001, src="ZQAA")


def test_trailing_line_end_is_no_number(spark):
    from flightnet.functions import cleaning

    df = spark.createDataFrame([("12",), ("12\n",)], "x string")
    assert [r[0] for r in df.select(F.col("x").rlike(cleaning.WHOLE_PATTERN)).collect()] == [True, False]
