"""Shortest routes over the street network: traffic inside a street report and driving distances.

Searches run inside tasks on the streets around one point.  A driving
distance may need streets further away; such searches are repeated with
twice the surroundings until each is proven.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import BOX_DIST_M
from ..session import cut_lineage, ship_package
from ..storage import written
from .spatial import dedupe_points, places_in_boxes

#: Routes whose lengths differ by less (in metres) are equally short.
SAME_LENGTH_M = 1e-6
#: A task follows the routes from about one start per so many streets of a report's whole set.
STREETS_PER_TASK = 400


def _search(start: int, leaving: dict[int, list[tuple[int, float]]]) -> dict[int, float]:
    """Distance of every node that can be reached, nearest first."""
    best, done, queue = {start: 0.0}, {}, [(0.0, start)]
    while queue:
        distance, node = heappop(queue)
        if node in done:
            continue
        done[node] = distance
        for other, length in leaving.get(node, ()):
            if distance + length < best.get(other, float("inf")):
                best[other] = distance + length
                heappush(queue, (distance + length, other))
    return done


def street_trips(streets: pd.DataFrame, starts: list[int]) -> tuple[list[float], int]:
    """Trips over each street (u, v, length) when one is driven from every start to every node it reaches.

    Equally short routes share a trip.  Also returns the number of trips.
    Nodes at the same place are passed in the order in which the search meets them.
    """
    leaving, entering = defaultdict(list), defaultdict(list)
    for i, (u, v, length) in enumerate(zip(streets["u"].tolist(), streets["v"].tolist(), streets["length"].tolist())):
        leaving[u].append((v, length))
        entering[v].append((u, length, i))
    trips, driven = [0.0] * len(streets), 0
    for start in starts:
        distance = _search(start, leaving)
        order = list(distance)
        routes, last = {start: 1.0}, {}
        for node in order[1:]:
            # Only nodes met before this one have routes so far.
            last[node] = [(u, i) for u, length, i in entering[node]
                          if u in routes and distance[u] + length - distance[node] <= SAME_LENGTH_M]
            routes[node] = sum(routes[u] for u, _ in last[node])
        beyond = dict.fromkeys(order, 0.0)
        for node in reversed(order[1:]):
            for u, i in last[node]:
                share = routes[u] / routes[node] * (1.0 + beyond[node])
                trips[i] += share
                beyond[u] += share
        driven += len(order) - 1
    return trips, driven


def traffic_estimate(report: DataFrame, streets_per_task: int = STREETS_PER_TASK) -> DataFrame:
    """Add trips and trip_share to a street report with one network per (lat, lon).

    A network is bounded by its box.  Its starts are dealt out over several
    tasks, which all read its streets; their trips are summed.
    """
    report = written(report, "traffic-streets")
    parts = report.groupBy("lat", "lon").agg(F.ceil(F.count("*") / streets_per_task).cast("int").alias("parts"))
    dealt = report.select("lat", "lon", "u", "v", "edge_key", "length").join(parts, ["lat", "lon"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def drive(streets: pd.DataFrame) -> pd.DataFrame:
        nodes = sorted({*streets["u"].tolist(), *streets["v"].tolist()})
        trips, driven = street_trips(streets, nodes[streets["part"].iloc[0]::streets["parts"].iloc[0]])
        return streets[["lat", "lon", "u", "v", "edge_key"]].assign(trips=trips, driven=driven)

    ship_package(report.sparkSession)
    keys = ["lat", "lon", "u", "v", "edge_key"]
    counted = dealt.groupBy("lat", "lon", "part").applyInPandas(
        drive, "lat double, lon double, u long, v long, edge_key int, trips double, driven long").groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.sum("driven").alias("driven"))
    return report.join(counted, keys).withColumn(
        "trip_share", F.when(F.col("driven") > 0, F.col("trips") / F.col("driven")).otherwise(0.0)).drop("driven")


def nearest_nodes(points: DataFrame, key: str, nodes: DataFrame) -> DataFrame:
    """The network node (key, node_id) at which a route from or to each point starts or ends.

    Of the nodes in the point's box, those of the largest component count, and
    the closest of them is taken.  ``nodes`` has node_id, component, size, lat
    and lon.  Points without a node are left out.
    """
    distinct, mapping = dedupe_points(points, key)
    point = F.struct("lat", "lon")
    order = F.struct((-F.col("size")).alias("size"), "component", "distance", "node_id")
    best = places_in_boxes(distinct.withColumn("point", point), nodes, "point").groupBy("point").agg(F.min(order).alias("best"))
    return mapping.withColumn("point", point).join(written(best, "nearest-nodes"), "point").select(key, "best.node_id")


def _settle(streets: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
    """Distances from one node to its targets, as far as the streets around it prove them.

    ``streets`` holds every street that leaves (``out``) or enters the nodes of
    the box.  A search is exact until it first comes to a node outside.
    """
    leaving, entering = defaultdict(list), defaultdict(list)
    for u, v, length, out in zip(*(streets[c].tolist() for c in ("u", "v", "length", "out"))):
        (leaving[u] if out else entering[v]).append((v if out else u, length))
    start = int(targets["from_node"].iloc[0])

    def known(origin: int, streets_on: dict, inside: set[int]) -> tuple[dict[int, float], bool]:
        """Proven distances, and whether the search ended without leaving the box."""
        found, proven = _search(origin, streets_on), {}
        for node, distance in found.items():
            proven[node] = distance
            if node not in inside:
                return proven, False
        return proven, True

    inside = {*leaving, *entering}
    distances, complete = known(start, leaving, inside)
    rows = []
    for target in targets["to_node"].tolist():
        if target in distances:
            rows.append((start, target, distances[target], True))
        else:
            # No route exists if all that leads to the target lies in the box.
            rows.append((start, target, None, complete or known(target, entering, inside)[1]))
    return pd.DataFrame(rows, columns=["from_node", "to_node", "drive_distance", "proven"])


def drive_distances(pairs: DataFrame, edges: DataFrame, nodes: DataFrame, dist_m: float = 2 * BOX_DIST_M) -> DataFrame:
    """Shortest directed route in metres for each distinct (from_node, to_node); null where none exists.

    The first search reads the streets within ``dist_m`` of from_node.  What
    it cannot prove is searched again in a box twice as large, so nearly all
    searches stay small and no task ever needs the whole network for them.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    # A search takes far longer than its streets take room, so Spark, which goes by size, would put all into few tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = nodes.select("node_id", "lat", "lon")
    at = lambda end, out: edges.select("u", "v", "length", F.lit(out).alias("out")).join(
        place.withColumnRenamed("node_id", end), end).select("u", "v", "length", "out", "lat", "lon")
    ends = written(at("u", True).unionByName(at("v", False)), "street-ends")
    open_pairs, done = written(pairs.select("from_node", "to_node").distinct(), "route-pairs"), None
    while True:
        starts = open_pairs.select(F.col("from_node").alias("node_id")).distinct().join(place, "node_id").select(
            F.col("node_id").alias("start"), "lat", "lon")
        around = places_in_boxes(starts, ends, "start", dist_m).drop("distance").repartition(parts, "start")
        asked = open_pairs.repartition(parts, "from_node")
        found = cut_lineage(around.groupBy("start").cogroup(asked.groupBy("from_node")).applyInPandas(
            _settle, "from_node long, to_node long, drive_distance double, proven boolean"))
        proven = found.where("proven").drop("proven")
        done = proven if done is None else done.unionByName(proven)
        open_pairs = found.where("not proven").select("from_node", "to_node")
        if open_pairs.isEmpty():
            return done
        dist_m *= 2
