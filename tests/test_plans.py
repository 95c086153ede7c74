"""Plan shape: pushed-down filters, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from flightnet.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stops_filter_reaches_route_scan(spark, sf001):
    text = plan_text(jobs.routes_with_stops(spark, sf001, stops=2))
    route_scan = [line for line in text.splitlines() if "route_feed.parquet" in line and "FileScan" in line]
    assert any("EqualTo(stops,2)" in line for line in route_scan)


def test_route_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.equipment_usage(spark, sf001))
    route_scan = [line for line in text.splitlines() if "route_feed.parquet" in line and "FileScan" in line][0]
    assert "src_airport:" not in route_scan and "dst_airport:" not in route_scan


@pytest.mark.parametrize("name", ["top_cities", "routes_per_airline", "country_pair_traffic", "ingest_routes",
                                  "trip_graph_stats", "airport_degree", "late_route_lines", "load_report"])
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_relationships_reuse_the_validation_joins(spark, sf001):
    joins = lambda df: plan_text(df).count("Join ")
    routes = joins(jobs.ingest_routes(spark, sf001))
    for job in (jobs.edges_outbound, jobs.edges_inbound):
        assert joins(job(spark, sf001)) == routes


@pytest.mark.parametrize("name", ["city_outbound_counts", "top_airports", "approx_hub_share", "edges_outbound"])
def test_tasks_hold_a_share_of_the_airports(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert re.search(r"ShuffledHashJoin \[src_airport_id#", text)
    assert not re.search(r"(Broadcast\w+|SortMerge)Join \[(src|dst)_airport_id#", text)


@pytest.mark.parametrize("name", ["approx_destinations_per_airport", "airline_airport_reach", "trip_graph_stats"])
def test_a_hub_is_spread_before_distinct_values_are_held(spark, sf001, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001))
