"""Street-network operators: loading checks, the drivable filter, directed
edges with great-circle lengths, and node degree classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_m

# Road classes that are not public roads for cars.
EXCLUDED_HIGHWAY = [
    "abandoned", "bridleway", "bus_guideway", "construction", "corridor", "cycleway",
    "elevator", "escalator", "footway", "no", "path", "pedestrian", "planned", "platform",
    "proposed", "raceway", "razed", "service", "steps", "track",
]
# Service road kinds that are not public roads for cars.
EXCLUDED_SERVICE = ["alley", "driveway", "emergency_access", "parking", "parking_aisle", "private"]
# oneway values meaning "in drawing order" and "against drawing order".
ONEWAY_FORWARD = ["yes", "true", "1"]
ONEWAY_BACKWARD = ["-1", "reverse"]


def tag_map(ways: DataFrame) -> DataFrame:
    """Replace the tag list by a map from key to value (null keys dropped)."""
    entries = F.filter("tags", lambda t: t["key"].isNotNull())
    return ways.withColumn("tags", F.map_from_entries(entries))


def road_network_load(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Per way: reference count, references to missing nodes, usability reason."""
    tagged = tag_map(ways)
    refs = tagged.select("way_id", F.posexplode("node_ids").alias("pos", "node_id"))
    missing = (
        refs.join(nodes.select("node_id"), "node_id", "left_anti")
        .groupBy("way_id").agg(F.count(F.lit(1)).alias("missing_refs"))
    )
    out = tagged.join(missing, "way_id", "left").select(
        "way_id",
        F.size("node_ids").cast("int").alias("n_refs"),
        F.coalesce("missing_refs", F.lit(0)).cast("int").alias("missing_refs"),
        F.size(F.array_distinct("node_ids")).alias("_distinct"),
        F.col("tags")["highway"].alias("highway"),
    )
    reason = F.when(F.col("_distinct") < 2, "too_short").when(F.col("missing_refs") > 0, "missing_nodes")
    return out.select("way_id", "n_refs", "missing_refs", reason.alias("reason"), "highway")


def _not_in(value: F.Column, excluded: list[str]) -> F.Column:
    # An absent tag passes its exclusion.
    return value.isNull() | ~value.isin(excluded)


def drivable_ways(ways: DataFrame) -> DataFrame:
    """Public roads open to cars, with travel direction, name and class."""
    t = F.col("tags")
    tagged = tag_map(ways)
    keep = (
        t["highway"].isNotNull()
        & _not_in(t["area"], ["yes"])
        & _not_in(t["access"], ["private"])
        & _not_in(t["motor_vehicle"], ["no"])
        & _not_in(t["motorcar"], ["no"])
        & ~t["highway"].isin(EXCLUDED_HIGHWAY)
        & _not_in(t["service"], EXCLUDED_SERVICE)
    )
    direction = (
        F.when(t["oneway"].isin(ONEWAY_FORWARD) | (t["junction"] == "roundabout"), "forward")
        .when(t["oneway"].isin(ONEWAY_BACKWARD), "backward")
        .otherwise("both")
    )
    return tagged.where(keep).select(
        "way_id", t["highway"].alias("highway"), t["name"].alias("name"), direction.alias("direction"), "node_ids"
    )


def directed_road_edges(nodes: DataFrame, drivable: DataFrame) -> DataFrame:
    """Directed edges between consecutive way nodes, with haversine length.

    Node references are exploded and joined with the nodes once; consecutive
    pairs come from a window per way (a way has a bounded number of nodes).
    Pairs with a missing node or a repeated node are skipped.
    """
    refs = drivable.select("way_id", "name", "highway", "direction", F.posexplode("node_ids").alias("pos", "node_id"))
    located = refs.join(
        nodes.select("node_id", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon")), "node_id", "left"
    )
    nxt = Window.partitionBy("way_id").orderBy("pos")
    pairs = located.select(
        "way_id", "name", "highway", "direction", F.col("pos").cast("int").alias("pos"),
        F.col("node_id").alias("a"), F.col("n_lat").alias("a_lat"), F.col("n_lon").alias("a_lon"),
        F.lead("node_id").over(nxt).alias("b"),
        F.lead("n_lat").over(nxt).alias("b_lat"),
        F.lead("n_lon").over(nxt).alias("b_lon"),
    ).where(
        F.col("b").isNotNull() & (F.col("a") != F.col("b"))
        & F.col("a_lat").isNotNull() & F.col("b_lat").isNotNull()
    )
    length = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    pairs = pairs.withColumn("length", length)
    forward = pairs.where(F.col("direction").isin("forward", "both")).select(
        "way_id", "pos", F.col("a").alias("u"), F.col("b").alias("v"), "length", "name", "highway"
    )
    backward = pairs.where(F.col("direction").isin("backward", "both")).select(
        "way_id", "pos", F.col("b").alias("u"), F.col("a").alias("v"), "length", "name", "highway"
    )
    return forward.unionByName(backward)


def road_junctions(edges: DataFrame) -> DataFrame:
    """Per node: in/out edge counts, distinct neighbours and whether
    simplification keeps it (endpoint) or merges it away (interior)."""
    ends = edges.select(
        F.col("u").alias("node_id"), F.lit(0).alias("i"), F.lit(1).alias("o"), F.col("v").alias("nb"),
        (F.col("u") == F.col("v")).alias("loop"),
    ).unionByName(edges.select(
        F.col("v").alias("node_id"), F.lit(1).alias("i"), F.lit(0).alias("o"), F.col("u").alias("nb"),
        (F.col("u") == F.col("v")).alias("loop"),
    ))
    per = ends.groupBy("node_id").agg(
        F.sum("i").cast("int").alias("in_edges"),
        F.sum("o").cast("int").alias("out_edges"),
        F.countDistinct(F.when(F.col("nb") != F.col("node_id"), F.col("nb"))).cast("int").alias("neighbours"),
        F.max("loop").alias("self_loop"),
    )
    interior = (
        ~F.col("self_loop") & (F.col("in_edges") >= 1) & (F.col("out_edges") >= 1)
        & (F.col("neighbours") == 2) & (F.col("in_edges") + F.col("out_edges")).isin(2, 4)
    )
    return per.select("node_id", "in_edges", "out_edges", "neighbours", (~interior).alias("endpoint"))


def highway_length_by_class(edges: DataFrame) -> DataFrame:
    return edges.groupBy("highway").agg(
        F.count(F.lit(1)).alias("n_edges"), F.sum("length").alias("total_length")
    )
