"""Street jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``osm_nodes``, ``osm_ways``, ``gazetteer`` and
``location_queries`` as Parquet.  The report answers every location query
with the drivable street segments of the largest connected piece of the
simplified network inside its 1000 m box.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, locations, market, roads, routing, spatial, suggestions
from ..session import new_run_path
from ..sources.csv_sinks import read_roads_csv, write_roads_csv
from ..storage import exists as storage_exists, written
from ..functions.text import PLAIN_DECIMAL, amount
from .crawl import Crawl
from .listing_jobs import listing_points
from .network import Network


def road_network_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-way load report; also stores the deduplicated node and way tables."""
    net = Network(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "road_network_load")
    net.nodes.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    net.ways.write.mode("overwrite").parquet(f"{out_dir}/ways")
    nodes = spark.read.parquet(f"{out_dir}/nodes")
    ways = spark.read.parquet(f"{out_dir}/ways")
    report = roads.road_network_load(nodes, ways)
    report.write.mode("overwrite").parquet(f"{out_dir}/way_report")
    stored = spark.read.parquet(f"{out_dir}/way_report")
    stored.where(F.col("missing_refs") > 0).write.mode("overwrite").parquet(f"{out_dir}/ways_missing_nodes")
    return stored


def drivable_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).drivable.drop("node_ids")


def directed_road_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).directed


def road_junctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).junctions


def highway_length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roads.highway_length_by_class(Network(spark, tables_dir).directed)


def simplified_road_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).simplified


def road_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    simplified = Network(spark, tables_dir).simplified
    return spatial.report_rows(simplified.select("u", "v", "edge_key", "name", "length", "highway"))


def road_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected component (smallest node id) and its size per node."""
    directed = Network(spark, tables_dir).directed
    labels = graph.connected_components(directed.select(F.col("u").alias("src"), F.col("v").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("node_id"), "component", "size")


def location_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).parsed_queries.drop("query", "all_numeric")


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    return locations.geocode_addresses(net.parsed_queries, net.gazetteer)


def geocode_with_comma_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    return locations.geocode_with_comma_addresses(net.parsed_queries, net.gazetteer)


def location_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Network(spark, tables_dir).points()


def gazetteer_ambiguous_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.gazetteer_ambiguous_addresses(Network(spark, tables_dir).gazetteer)


def address_suggestions(spark: SparkSession, tables_dir: str, max_distance: int = 2, k: int = 5) -> DataFrame:
    """The closest gazetteer addresses for every address query that is not found, to correct misspelt requests."""
    net = Network(spark, tables_dir)
    asked = locations.geocode(locations.comma_address_queries(net.parsed_queries), net.gazetteer)
    return suggestions.address_suggestions(asked.where("not found"), net.gazetteer, max_distance, k)


def nodes_near_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    points = locations.located_points(net.points())
    # Repeated points (the same text under many ids) are paired once.
    distinct, mapping = spatial.dedupe_points(points, "query_id")
    pairs = spatial.nodes_in_boxes(distinct, net.nodes, ["lat", "lon"])
    return mapping.join(pairs, ["lat", "lon"]).select("query_id", "node_id")


def edges_near_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    points = locations.located_points(net.points())
    distinct, mapping = spatial.dedupe_points(points, "query_id")
    box_edges = spatial.edges_in_boxes(
        distinct, net.located_edges.select("u", "v", "edge_key", "length", "u_lat", "u_lon", "v_lat", "v_lon"),
        ["lat", "lon"])
    return mapping.join(box_edges, ["lat", "lon"]).select("query_id", "u", "v", "edge_key", "length")


def largest_component_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    points = locations.located_points(net.points())
    return spatial.component_summary(points, net.located_edges, "query_id")


def _report(net: Network, comma_addresses: bool = False) -> DataFrame:
    points = locations.located_points(net.points(comma_addresses))
    return spatial.box_report(points, net.located_edges, "query_id")


def _export(spark: SparkSession, report: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write the report CSV (only when non-empty) and return the stored report."""
    out_dir = out_dir or new_run_path(spark, name)
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    stored = spark.read.parquet(f"{out_dir}/report")
    write_roads_csv(stored, f"{out_dir}/roads_csv")
    return stored


def road_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Street report of every location query; writes the roads CSV and keeps
    each query's parse status next to it."""
    net = Network(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "road_report")
    net.points().write.mode("overwrite").parquet(f"{out_dir}/query_status")
    return _export(spark, _report(net), "road_report", out_dir)


def road_report_comma_addresses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Street report with comma-containing address text geocoded."""
    return _export(spark, _report(Network(spark, tables_dir), comma_addresses=True), "road_report_comma", out_dir)


def roads_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the street report CSV and return it as read back from the file.

    The report is stored first, so the emptiness check and the CSV write
    both read stored rows instead of recomputing the report.
    """
    out_dir = out_dir or new_run_path(spark, "roads_csv")
    stored = _export(spark, _report(Network(spark, tables_dir)), "roads_csv", out_dir)
    path = f"{out_dir}/roads_csv"
    if not storage_exists(spark, path):
        return stored.limit(0)
    return read_roads_csv(spark, path)


def roads_summary_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    net = Network(spark, tables_dir)
    located = locations.located_points(net.points()).select("query_id")
    per = _report(net).groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.sum("length").alias("total_length"),
        F.countDistinct("name").alias("n_names"),
    )
    return located.join(per, "query_id", "left").select(
        "query_id",
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("total_length", F.lit(0.0)).alias("total_length"),
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
    )


def _valid_point(lat: float, lon: float) -> bool:
    return (
        lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
        and -90.0 <= lat <= 90.0 and -180.0 <= lon <= 180.0
    )


def roads_for_point(spark: SparkSession, tables_dir: str, lat: float, lon: float,
                    out_dir: str | None = None) -> DataFrame:
    """Street segments in the 1000 m box around one point (zero rows for an
    invalid point); writes the roads CSV only when there are rows."""
    net = Network(spark, tables_dir)
    schema = "point_id int, lat double, lon double"
    rows = [(0, float(lat), float(lon))] if _valid_point(lat, lon) else []
    point = spark.createDataFrame(rows, schema)
    report = spatial.box_report(point, net.located_edges, "point_id").drop("point_id")
    return _export(spark, report, "roads_for_point", out_dir)


def roads_for_address(spark: SparkSession, tables_dir: str, address: str, out_dir: str | None = None) -> DataFrame:
    """Geocode one address (no comma) and report the streets around it."""
    net = Network(spark, tables_dir)
    text = spark.createDataFrame([(0, address)], "point_id int, address string")
    if address is None or "," in address:
        text = text.limit(0)
    coded = locations.geocode(text, net.gazetteer).where("found").select(
        "point_id", F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon")
    )
    report = spatial.box_report(coded, net.located_edges, "point_id").drop("point_id")
    return _export(spark, report, "roads_for_address", out_dir)


def listing_nearby_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets around every listing whose stored coordinates are plain
    decimals within range (no exponent forms)."""
    net = Network(spark, tables_dir)
    points = listing_points(spark, tables_dir, PLAIN_DECIMAL).where(F.col("status") == "ok").select(
        "item_url", "lat", "lon")
    return spatial.box_report(points, net.located_edges, "item_url")


def _listing_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with its price and area as numbers and its point."""
    crawl = Crawl(spark, tables_dir)
    points = listing_points(spark, tables_dir, PLAIN_DECIMAL).select("item_url", "lat", "lon")
    area = F.replace(F.col("attrs")[crawl.layout.area_key], F.lit(crawl.layout.area_unit), F.lit(""))
    return crawl.listing_table.join(points, "item_url").select(
        "item_url", "title", "address", amount(F.col("price")).alias("price"), amount(area).alias("area"), "lat", "lon")


def listing_site_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with its price and area as numbers, its point and the streets around it."""
    streets = listing_nearby_roads(spark, tables_dir).groupBy("item_url").agg(
        F.count("*").alias("edges"), F.sum("length").alias("length"))
    has_point = F.col("lat").isNotNull()
    return _listing_sites(spark, tables_dir).join(streets, "item_url", "left").select(
        "item_url", "title", "address", "price", "area", "lat", "lon",
        F.when(has_point, F.coalesce("edges", F.lit(0))).alias("street_edges"),
        F.when(has_point, F.coalesce("length", F.lit(0.0))).alias("street_length"))


def listing_rent_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's rent per square metre against the median of the listings around it."""
    return market.rent_comparison(_listing_sites(spark, tables_dir))


def listings_near_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings in the 1000 m box around each location query, with their distance."""
    places = listing_points(spark, tables_dir).where("status = 'ok'").select("item_url", "lat", "lon").join(
        Crawl(spark, tables_dir).listing_table.select("item_url", "title", "price", "address"), "item_url")
    queries = locations.located_points(Network(spark, tables_dir).points())
    return spatial.places_in_boxes(queries, places, "query_id").select(
        "query_id", "item_url", "distance", "title", "price", "address")


def street_traffic_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which streets around each location carry the most through traffic.

    One trip is driven between all nodes of the street report, over the shortest routes inside it.
    """
    net = Network(spark, tables_dir)
    distinct, mapping = spatial.dedupe_points(locations.located_points(net.points()), "query_id")
    report = spatial.box_report(distinct.withColumn("point", F.struct("lat", "lon")), net.located_edges, "point")
    busy = routing.traffic_estimate(report.select("point.*", "u", "v", "edge_key", "name", "length", "highway"))
    return mapping.join(busy, ["lat", "lon"]).drop("lat", "lon")


def listing_drive_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving distance from each location query to every listing around it, one-way streets respected."""
    net = Network(spark, tables_dir)
    nodes = road_network_components(spark, tables_dir).join(net.nodes.select("node_id", "lat", "lon"), "node_id")
    nodes = written(nodes, "network-nodes")
    listings = listing_points(spark, tables_dir).where("status = 'ok'").select("item_url", "lat", "lon")
    starts = routing.nearest_nodes(locations.located_points(net.points()), "query_id", nodes)
    goals = routing.nearest_nodes(listings, "item_url", nodes)
    near = written(listings_near_location(spark, tables_dir).select("query_id", "item_url").join(
        starts.withColumnRenamed("node_id", "from_node"), "query_id", "left").join(
        goals.withColumnRenamed("node_id", "to_node"), "item_url", "left"), "drives")
    routes = routing.drive_distances(near.where("from_node is not null and to_node is not null"), net.directed, nodes)
    return near.join(routes, ["from_node", "to_node"], "left").select(
        "query_id", "item_url", "from_node", "to_node", "drive_distance")
