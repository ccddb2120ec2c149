"""Street-network rules on small hand-made networks (invented ids and tags)."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kvadrat.operators import graph, roads, spatial
from kvadrat.plans import road_jobs


def network(spark, nodes, ways):
    n = spark.createDataFrame(nodes, "node_id bigint, lat double, lon double")
    w = spark.createDataFrame(
        [(wid, ids, [{"key": k, "value": v} for k, v in tags.items()]) for wid, ids, tags in ways],
        "way_id bigint, node_ids array<bigint>, tags array<struct<key:string,value:string>>",
    )
    return n, w


def edges_of(spark, nodes, ways):
    n, w = network(spark, nodes, ways)
    return roads.directed_road_edges(n, roads.drivable_ways(w))


def test_two_way_edge_lengths(spark):
    e = edges_of(spark, [(1, 55.0, 49.0), (2, 55.001, 49.0)], [(10, [1, 2], {"highway": "residential"})])
    rows = sorted((r["u"], r["v"], round(r["length"], 3)) for r in e.collect())
    assert rows == [(1, 2, 111.195), (2, 1, 111.195)]


def test_drivable_filter_and_direction(spark):
    ways = [
        (1, [1, 2], {"highway": "primary", "oneway": "yes"}),
        (2, [1, 2], {"highway": "secondary", "oneway": "-1"}),
        (3, [1, 2], {"highway": "footway"}),
        (4, [1, 2], {"highway": "service", "service": "driveway"}),
        (5, [1, 2], {"highway": "residential", "access": "private"}),
        (6, [1, 2], {"highway": "Residential", "junction": "roundabout"}),
        (7, [1, 2], {"name": "no class"}),
        (8, [1, 2], {"highway": "tertiary", "service": "alley"}),
    ]
    _, w = network(spark, [], ways)
    got = {r["way_id"]: r["direction"] for r in roads.drivable_ways(w).collect()}
    assert got == {1: "forward", 2: "backward", 6: "forward"}


def test_missing_and_repeated_nodes_are_skipped(spark):
    e = edges_of(spark, [(1, 0.0, 0.0), (2, 0.0, 0.001), (4, 0.0, 0.003)],
                 [(1, [1, 1, 2, 3, 4], {"highway": "primary", "oneway": "yes"})])
    assert [(r["pos"], r["u"], r["v"]) for r in e.collect()] == [(1, 1, 2)]


def _simplify(spark, nodes, ways):
    e = edges_of(spark, nodes, ways)
    return graph.simplify_edges(e, roads.road_junctions(e))


def test_chain_of_two_named_ways_merges(spark):
    nodes = [(i, 0.0, 0.001 * i) for i in range(1, 6)]
    ways = [(1, [1, 2, 3], {"highway": "residential", "name": "A"}),
            (2, [3, 4, 5], {"highway": "primary", "name": "B"})]
    rows = _simplify(spark, nodes, ways).collect()
    assert sorted((r["u"], r["v"]) for r in rows) == [(1, 5), (5, 1)]
    for r in rows:
        assert r["name"] == ["A", "B"] and r["highway"] == ["primary", "residential"]
        assert r["way_ids"] == [1, 2] and r["edge_key"] == 0
    total = edges_of(spark, nodes, ways).agg(F.sum("length")).first()[0]
    assert abs(sum(r["length"] for r in rows) - total) < 1e-6


def test_ring_of_interior_nodes_is_dropped_and_junction_kept(spark):
    nodes = [(i, 0.0, 0.001 * i) for i in range(1, 8)]
    ways = [(1, [1, 2, 3, 1], {"highway": "residential"}),      # ring of interior nodes
            (2, [4, 5, 6], {"highway": "residential"}),
            (3, [5, 7], {"highway": "residential"})]            # 5 is a junction
    rows = _simplify(spark, nodes, ways).collect()
    assert sorted({(r["u"], r["v"]) for r in rows}) == [(4, 5), (5, 4), (5, 6), (5, 7), (6, 5), (7, 5)]


def test_parallel_ways_get_edge_keys(spark):
    nodes = [(1, 0.0, 0.0), (2, 0.0, 0.001), (3, 0.0005, 0.0005)]
    ways = [(1, [1, 2], {"highway": "primary", "oneway": "yes"}),
            (2, [1, 3, 2], {"highway": "primary", "oneway": "yes"}),
            (3, [2, 1], {"highway": "primary", "oneway": "yes"})]
    rows = sorted((r["u"], r["v"], r["edge_key"], r["way_ids"]) for r in _simplify(spark, nodes, ways).collect())
    assert rows == [(1, 2, 0, [1]), (1, 2, 1, [2]), (2, 1, 0, [3])]


def _union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_components_per_group(spark):
    rng = random.Random(7)
    edges = [(g, rng.randrange(30), rng.randrange(30)) for g in range(3) for _ in range(25)]
    df = spark.createDataFrame(edges, "g int, src bigint, dst bigint")
    got = {(r["g"], r["node"]): r["component"] for r in graph.connected_components(df, ["g"]).collect()}
    for g in range(3):
        expected = _union_find([(a, b) for gg, a, b in edges if gg == g])
        assert {n: c for (gg, n), c in got.items() if gg == g} == expected


def test_box_join_equals_plain_range_join(spark, mid_dir):
    from kvadrat.plans.network import Network
    from kvadrat.operators import locations
    from kvadrat.functions.geo import box_dlat, box_dlon

    net = Network(spark, mid_dir)
    points = locations.located_points(net.points())
    grid = spatial.nodes_in_boxes(points, net.nodes, ["query_id"])
    n = net.nodes.select("node_id", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"))
    plain = points.join(n, (F.abs(F.col("n_lat") - F.col("lat")) <= F.lit(box_dlat()))
                        & (F.abs(F.col("n_lon") - F.col("lon")) <= box_dlon(F.col("lat")))).select("query_id", "node_id")
    assert grid.exceptAll(plain).count() == 0 and plain.exceptAll(grid).count() == 0
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_largest_piece_and_point_entry(spark, small_dir):
    nodes = [(1, 0.0, 0.0), (2, 0.0, 0.001), (3, 0.0, 0.002), (4, 0.001, 0.0), (5, 0.001, 0.001)]
    ways = [(1, [1, 2, 3], {"highway": "primary"}), (2, [4, 5], {"highway": "primary"})]
    n, w = network(spark, nodes, ways)
    e = roads.directed_road_edges(n, roads.drivable_ways(w))
    simplified = graph.simplify_edges(e, roads.road_junctions(e))
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 50.0, 50.0)], "k int, lat double, lon double")
    rows = spatial.box_report(points, spatial.edge_endpoints(simplified, n), "k").collect()
    assert {(r["k"], r["u"], r["v"]) for r in rows} == {(1, 1, 3), (1, 3, 1)}
    assert road_jobs.roads_for_point(spark, small_dir, float("nan"), 0.0).count() == 0
    assert road_jobs.roads_for_point(spark, small_dir, 95.0, 0.0).count() == 0
    assert road_jobs.roads_for_address(spark, small_dir, "a, b").count() == 0


def test_largest_pieces_do_not_depend_on_the_edges_solved_at_once(spark):
    rng = random.Random(5)
    edges = [(float(b % 7), float(b // 7), rng.randrange(40), rng.randrange(40), i, ["x"])
             for b in range(40) for i in range(rng.randrange(1, 60))]
    df = spark.createDataFrame(edges, "lat double, lon double, u long, v long, edge_key int, name array<string>").repartition(3)
    whole = {tuple(r) for r in spatial.largest_component_edges(df, ["lat", "lon"]).collect()}
    parts = spatial.largest_component_edges(df, ["lat", "lon"], edges_at_once=1)
    assert {tuple(r) for r in parts.collect()} == whole and "name" not in parts.columns
    for box in {e[:2] for e in edges}:
        inside = [e for e in edges if e[:2] == box]
        piece = _union_find([(e[2], e[3]) for e in inside])
        sizes = {c: sum(x == c for x in piece.values()) for c in piece.values()}
        best = min(sizes, key=lambda c: (-sizes[c], c))
        assert {t for t in whole if t[:2] == box} == {(*e[:5], best, sizes[best]) for e in inside if piece[e[2]] == best}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_rows_are_largest_piece_of_box_edges(spark, scale):
    from helpers import data_dir

    tables = data_dir(scale)
    report = road_jobs.road_report(spark, tables)
    near = road_jobs.edges_near_points(spark, tables)
    summary = road_jobs.largest_component_per_query(spark, tables)
    assert report.join(near, ["query_id", "u", "v", "edge_key"], "left_anti").count() == 0
    per_query = report.groupBy("query_id").count()
    joined = per_query.join(summary, "query_id", "full")
    assert joined.where(F.col("count").isNull() | (F.col("count") != F.col("n_edges"))).count() == 0


def test_a_path_goes_on_along_the_parallel_street_of_its_own_number(spark):
    nodes = [(i, 0.0, 0.001 * i) for i in range(1, 4)]
    ways = [(1, [1, 2], {"highway": "residential"}),
            (2, [2, 3], {"highway": "residential", "oneway": "yes"}),
            (3, [2, 3], {"highway": "residential", "oneway": "yes"})]
    rows = _simplify(spark, nodes, ways).collect()
    assert sorted((r["u"], r["v"], r["edge_key"], r["way_ids"]) for r in rows) == [(1, 3, 0, [1, 2])]


def test_street_drawn_twice_gives_two_paths(spark):
    nodes = [(i, 0.0, 0.001 * i) for i in range(1, 8)]
    ways = [(w, list(range(1, 8)), {"highway": "primary", "oneway": "yes"}) for w in (1, 2)]
    rows = _simplify(spark, nodes, ways).collect()
    assert sorted((r["u"], r["v"], r["way_ids"]) for r in rows) == [(1, 7, [1]), (1, 7, [2])]


def _walk_simplify(edges):
    """Plain-Python chain merge: follow each edge out of a kept node through
    interior nodes (in from one neighbour, out to the other) to a kept node."""
    from collections import defaultdict

    ins, outs, nbrs, loops = defaultdict(list), defaultdict(list), defaultdict(set), set()
    for e in edges:
        outs[e["u"]].append(e)
        ins[e["v"]].append(e)
        if e["u"] == e["v"]:
            loops.add(e["u"])
        else:
            nbrs[e["u"]].add(e["v"])
            nbrs[e["v"]].add(e["u"])
    nodes = set(ins) | set(outs)

    def interior(n):
        d = len(ins[n]) + len(outs[n])
        return n not in loops and ins[n] and outs[n] and len(nbrs[n]) == 2 and d in (2, 4)

    number, parallel = {}, defaultdict(int)
    for e in sorted(edges, key=lambda e: (e["way_id"], e["pos"])):
        number[id(e)] = parallel[e["u"], e["v"]]
        parallel[e["u"], e["v"]] += 1

    merged = []
    for e in edges:
        if interior(e["u"]):
            continue
        path = [e]
        while interior(path[-1]["v"]):
            n, came = path[-1]["v"], path[-1]["u"]
            nxt = [o for o in outs[n] if o["v"] != came and number[id(o)] == number[id(e)]]
            if not nxt:
                break
            path.append(nxt[0])
        if interior(path[-1]["v"]):
            continue
        merged.append((e["u"], path[-1]["v"], round(sum(p["length"] for p in path), 6),
                       tuple(sorted({p["name"] for p in path if p["name"] is not None})),
                       tuple(sorted({p["way_id"] for p in path}))))
    assert nodes
    return sorted(merged)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_simplified_edges_match_plain_walk(spark, scale):
    from helpers import data_dir

    tables = data_dir(scale)
    directed = [r.asDict() for r in road_jobs.directed_road_edges(spark, tables).collect()]
    got = sorted((r["u"], r["v"], round(r["length"], 6), tuple(r["name"]), tuple(r["way_ids"]))
                 for r in road_jobs.simplified_road_edges(spark, tables).collect())
    assert got == _walk_simplify(directed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_road_report_matches_plain_box_and_union_find(spark, scale):
    import math
    from helpers import data_dir

    tables = data_dir(scale)
    simplified = road_jobs.simplified_road_edges(spark, tables).collect()
    nodes = {r["node_id"]: (r["lat"], r["lon"]) for r in spark.read.parquet(f"{tables}/osm_nodes.parquet").collect()}
    points = [r for r in road_jobs.location_points(spark, tables).collect() if r["status"] in ("coordinates", "geocoded")]
    dlat = math.degrees(1000 / 6371009)
    expected = set()
    for p in points:
        dlon = dlat / math.cos(math.radians(p["lat"]))

        def inside(n):
            la, lo = nodes[n]
            return abs(la - p["lat"]) <= dlat and abs(lo - p["lon"]) <= dlon
        box = [e for e in simplified if inside(e["u"]) and inside(e["v"])]
        if not box:
            continue
        comp = _union_find([(e["u"], e["v"]) for e in box])
        size = {}
        for n, c in comp.items():
            size[c] = size.get(c, 0) + 1
        best = min(size, key=lambda c: (-size[c], c))
        for e in box:
            if comp[e["u"]] == best:
                expected.add((p["query_id"], e["u"], e["v"], e["edge_key"]))
    got = {(r["query_id"], r["u"], r["v"], r["edge_key"]) for r in road_jobs.road_report(spark, tables).collect()}
    assert got == expected
