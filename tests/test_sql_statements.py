"""Jobs whose result plain SQL can state, compared with that SQL in DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, rows_of, sql_rows
from kvadrat.plans import listing_jobs, road_jobs
from kvadrat.plans.oracles import oracle_queries

JOBS = {
    "latest_snapshot_per_url": listing_jobs.latest_snapshot_per_url,
    "snapshot_ingest_validation": listing_jobs.snapshot_ingest_validation,
    "location_parsing": road_jobs.location_parsing,
    "geocode_addresses": road_jobs.geocode_addresses,
    "geocode_with_comma_addresses": road_jobs.geocode_with_comma_addresses,
    "location_points": road_jobs.location_points,
    "gazetteer_ambiguous_addresses": road_jobs.gazetteer_ambiguous_addresses,
    "drivable_ways": road_jobs.drivable_ways,
    "directed_road_edges": road_jobs.directed_road_edges,
    "road_junctions": road_jobs.road_junctions,
    "highway_length_by_class": road_jobs.highway_length_by_class,
    "road_network_load": road_jobs.road_network_load,
    "nodes_near_points": road_jobs.nodes_near_points,
    "road_network_components": road_jobs.road_network_components,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, name, scale):
    from helpers import data_dir

    tables = data_dir(scale)
    df = JOBS[name](spark, tables)
    expected = sql_rows(duck(tables), oracle_queries()[name], df.columns)
    assert_same_rows(rows_of(df), expected)


def test_every_sql_statement_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)
