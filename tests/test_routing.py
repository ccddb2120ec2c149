"""Traffic estimates and driving distances against plain searches."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from kvadrat.operators import routing
from kvadrat.plans import road_jobs


def all_routes(edges, start):
    """Every route from ``start`` that passes no node twice: goal -> [(length, edges)]."""
    found, open_routes = defaultdict(list), [(start, 0.0, (), {start})]
    while open_routes:
        node, length, used, seen = open_routes.pop()
        for i, (u, v, more) in enumerate(edges):
            if u == node and v not in seen:
                found[v].append((length + more, (*used, i)))
                open_routes.append((v, length + more, (*used, i), seen | {v}))
    return found


def test_trips_against_all_routes(spark):
    # Made-up networks with equal lengths, parallel streets, loops and one-way streets, at three points.
    rng = random.Random(5)
    rows, expected = [], {}
    for point in range(3):
        edges = [(rng.randrange(6), rng.randrange(6), float(rng.choice([1, 1, 2, 3]))) for _ in range(14)]
        trips, driven = [0.0] * len(edges), 0
        for start in {n for u, v, _ in edges for n in (u, v)}:
            for routes in all_routes(edges, start).values():
                least = min(length for length, _ in routes)
                short = [used for length, used in routes if length == least]
                driven += 1
                for used in short:
                    for i in used:
                        trips[i] += 1 / len(short)
        for i, (u, v, length) in enumerate(edges):
            rows.append((float(point), 1.0, u, v, i, length))
            expected[point, i] = (trips[i], trips[i] / driven)
    report = spark.createDataFrame(rows, "lat double, lon double, u long, v long, edge_key int, length double")
    for streets_per_task in (4, 400):
        got = {(r["lat"], r["edge_key"]): (r["trips"], r["trip_share"])
               for r in routing.traffic_estimate(report, streets_per_task).collect()}
        assert got.keys() == expected.keys()
        for key, row in expected.items():
            assert got[key] == pytest.approx(row)


def test_traffic_covers_the_street_report(spark, mid_dir):
    key = lambda r: (r["query_id"], r["u"], r["v"], r["edge_key"], r["name"], r["highway"])
    report = road_jobs.road_report(spark, mid_dir).collect()
    busy = road_jobs.street_traffic_estimate(spark, mid_dir).collect()
    assert sorted(map(repr, map(key, report))) == sorted(map(repr, map(key, busy)))
    assert any(r["trips"] > 1 for r in busy) and all(0 <= r["trip_share"] <= 1 for r in busy)


def plain_distances(edges):
    """Shortest lengths between all nodes, by relaxing every street until nothing changes."""
    best = {(n, n): 0.0 for u, v, _ in edges for n in (u, v)}
    leaving = defaultdict(list)
    for u, v, length in edges:
        leaving[u].append((v, length))
    for start in [a for a, _ in best]:
        waiting = [start]
        while waiting:
            u = waiting.pop(0)
            for v, length in leaving[u]:
                if best[start, u] + length < best.get((start, v), float("inf")):
                    best[start, v] = best[start, u] + length
                    waiting.append(v)
    return best


def test_distances_grow_their_surroundings(spark):
    # Made-up town: 2 is next to 1 but reached only over far nodes; 9 can be left and not entered; 20 and 21 lie apart.
    places = [(1, 50.0, 10.0), (2, 50.0, 10.001), (3, 50.2, 10.0), (4, 50.2, 10.3), (9, 50.001, 10.0), (20, 50.0, 10.002), (21, 50.0, 10.003)]
    edges = [(1, 3, 30000.0), (3, 4, 20000.0), (4, 2, 40000.0), (2, 4, 40000.0), (4, 3, 20000.0), (9, 1, 100.0), (20, 21, 70.0), (21, 20, 70.0)]
    best = plain_distances(edges)
    pairs = [(a, b) for a, *_ in places for b, *_ in places]
    got = routing.drive_distances(
        spark.createDataFrame(pairs + pairs[:3], "from_node long, to_node long"), spark.createDataFrame(edges, "u long, v long, length double"),
        spark.createDataFrame(places, "node_id long, lat double, lon double")).collect()
    assert len(got) == len(pairs)
    assert {(r[0], r[1]): r[2] for r in got} == {pair: best.get(pair) for pair in pairs}


def test_route_searches_are_dealt_over_tasks(spark):
    # Made-up street of 60 places.
    places = [(i, 50.0, 10.0 + i / 10000) for i in range(60)]
    got = routing.drive_distances(
        spark.createDataFrame([(i, 59) for i in range(60)], "from_node long, to_node long"),
        spark.createDataFrame([(i, i + 1, 7.0) for i in range(59)], "u long, v long, length double"),
        spark.createDataFrame(places, "node_id long, lat double, lon double"))
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert {r["from_node"]: r["drive_distance"] for r in got.collect()} == {i: 7.0 * (59 - i) for i in range(60)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drive_distances_of_the_crawl(spark, scale):
    tables = data_dir(scale)
    best = plain_distances([(r["u"], r["v"], r["length"]) for r in road_jobs.directed_road_edges(spark, tables).collect()])
    near = {(r["query_id"], r["item_url"]) for r in road_jobs.listings_near_location(spark, tables).collect()}
    got = road_jobs.listing_drive_distances(spark, tables).collect()
    assert len(got) == len(near) and {(r["query_id"], r["item_url"]) for r in got} == near
    assert any(r["drive_distance"] for r in got)
    for r in got:
        expected = best.get((r["from_node"], r["to_node"]))
        assert r["drive_distance"] == (expected if expected is None else pytest.approx(expected))
