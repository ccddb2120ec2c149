"""Box range join between query points and network nodes, and the street
report of each box.

A pure inequality join plans as a nested loop, so nodes and boxes are both
keyed by a coarse grid cell: each node falls in one cell, each box is
exploded into the cells it overlaps, and the equi-join on the cell is
followed by the exact inclusive box test.  The box follows the rule
|node lat - lat| <= dlat and |node lon - lon| <= dlon with
dlat = degrees(1000 m / R) and dlon = dlat / cos(lat).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import BOX_DIST_M, box_dlat, box_dlon, haversine_m
from ..session import cut_lineage, ship_package

CELL_DEG = 0.01
#: Edges whose boxes are solved together in a task.
EDGES_AT_ONCE = 200_000


def _cell(value: F.Column, dist_m: float = BOX_DIST_M) -> F.Column:
    """Grid cell of a coordinate; cells grow with the boxes, so a box always overlaps few of them."""
    return F.floor(value / F.lit(CELL_DEG * max(1.0, dist_m / BOX_DIST_M))).cast("long")


def _boxes(points: DataFrame, key: list[str], dist_m: float) -> DataFrame:
    """Each point's box exploded into the grid cells it overlaps.

    The number of cells per point is bounded by the box size (about a dozen
    at mid latitudes); near the poles the longitude range is clamped to
    [-180, 180].
    """
    dlat = F.lit(box_dlat(dist_m))
    dlon = box_dlon(F.col("lat"), dist_m)
    lat_lo, lat_hi = F.col("lat") - dlat, F.col("lat") + dlat
    lon_lo = F.greatest(F.col("lon") - dlon, F.lit(-180.0))
    lon_hi = F.least(F.col("lon") + dlon, F.lit(180.0))
    cols = list(dict.fromkeys([*key, "lat", "lon"]))
    return points.select(
        *cols, dlon.alias("dlon"),
        F.explode(F.sequence(_cell(lat_lo, dist_m), _cell(lat_hi, dist_m))).alias("cy"),
        _cell(lon_lo, dist_m).alias("cx_lo"), _cell(lon_hi, dist_m).alias("cx_hi"),
    ).select(*cols, "dlon", "cy", F.explode(F.sequence("cx_lo", "cx_hi")).alias("cx"))


def _inside(lat: str, lon: str, dist_m: float = BOX_DIST_M) -> F.Column:
    return (F.abs(F.col(lat) - F.col("lat")) <= F.lit(box_dlat(dist_m))) & (
        F.abs(F.col(lon) - F.col("lon")) <= F.col("dlon")
    )


def nodes_in_boxes(points: DataFrame, nodes: DataFrame, key: list[str], dist_m: float = BOX_DIST_M) -> DataFrame:
    """(key..., node_id) for every node inside each point's box.

    ``points`` carries the key columns plus lat and lon.
    """
    gridded = nodes.select(
        "node_id", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
        _cell(F.col("lat"), dist_m).alias("cy"), _cell(F.col("lon"), dist_m).alias("cx"),
    )
    return _boxes(points, key, dist_m).join(gridded, ["cy", "cx"]).where(
        _inside("n_lat", "n_lon", dist_m)
    ).select(*key, "node_id")


def places_in_boxes(points: DataFrame, places: DataFrame, key: str, dist_m: float = BOX_DIST_M) -> DataFrame:
    """Every place inside each point's box, with the distance between them in metres.

    Both sides carry lat and lon; the result has the key, the places' other
    columns and the distance.
    """
    columns = [c for c in places.columns if c not in ("lat", "lon")]
    gridded = places.select(
        *columns, F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
        _cell(F.col("lat"), dist_m).alias("cy"), _cell(F.col("lon"), dist_m).alias("cx"),
    )
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
    return _boxes(points, [key], dist_m).join(gridded, ["cy", "cx"]).where(
        _inside("n_lat", "n_lon", dist_m)
    ).select(key, *columns, distance.alias("distance"))


def edge_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with the coordinates of both end nodes (u_lat, u_lon, v_lat, v_lon)."""
    n = nodes.select("node_id", "lat", "lon")
    return (
        edges.join(n.select(F.col("node_id").alias("u"), F.col("lat").alias("u_lat"), F.col("lon").alias("u_lon")), "u")
        .join(n.select(F.col("node_id").alias("v"), F.col("lat").alias("v_lat"), F.col("lon").alias("v_lon")), "v")
    )


def edges_in_boxes(points: DataFrame, located_edges: DataFrame, key: list[str],
                   dist_m: float = BOX_DIST_M) -> DataFrame:
    """Edges with both end nodes inside each point's box.

    ``located_edges`` carries the end coordinates (``edge_endpoints``), so a
    single grid join on the cell of u, with both ends tested in the filter,
    finds them.
    """
    gridded = located_edges.withColumn("cy", _cell(F.col("u_lat"), dist_m)).withColumn(
        "cx", _cell(F.col("u_lon"), dist_m))
    joined = _boxes(points, key, dist_m).join(gridded, ["cy", "cx"])
    keep = _inside("u_lat", "u_lon", dist_m) & _inside("v_lat", "v_lon", dist_m)
    drop = ["cy", "cx", "dlon", "u_lat", "u_lon", "v_lat", "v_lon"] + [c for c in ("lat", "lon") if c not in key]
    return joined.where(keep).drop(*drop)


def _largest_components(edges: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    """Keep, for every box in ``edges``, the edges of its largest piece.

    Works on many boxes at once: nodes are numbered per (box, node), labels
    spread by vectorised min-label propagation with pointer jumping until
    stable, then each box keeps the component with the most nodes (ties to
    the one holding the smallest node id).
    """
    if edges.empty:
        return edges.assign(component=pd.Series(dtype="int64"), n_nodes=pd.Series(dtype="int64"))
    box = edges.groupby(key, sort=False, dropna=False).ngroup().to_numpy()
    m = len(edges)
    boxes = np.concatenate([box, box])
    ids = np.concatenate([edges["u"].to_numpy(), edges["v"].to_numpy()])
    codes, uniques = pd.factorize(pd.MultiIndex.from_arrays([boxes, ids]))
    a, b = codes[:m], codes[m:]
    label = np.arange(len(uniques))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, label):
            break
        label = new
    node_box = uniques.get_level_values(0).to_numpy()
    node_id = uniques.get_level_values(1).to_numpy()
    comps = pd.DataFrame({"box": node_box, "label": label, "node": node_id}).groupby(["box", "label"]).agg(
        n_nodes=("node", "size"), component=("node", "min")).reset_index()
    comps = comps.sort_values(["box", "n_nodes", "component"], ascending=[True, False, True])
    best = comps.drop_duplicates("box").set_index("box")
    keep_label = best["label"].reindex(np.arange(box.max() + 1)).to_numpy()
    keep = label[a] == keep_label[box]
    out = edges.loc[keep].copy()
    kept_box = box[keep]
    out["component"] = best["component"].reindex(kept_box).to_numpy().astype("int64")
    out["n_nodes"] = best["n_nodes"].reindex(kept_box).to_numpy().astype("int64")
    return out


def largest_component_edges(box_edges: DataFrame, key: list[str], edges_at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """Edges (key..., u, v, edge_key) of the largest weakly connected component in each box.

    Largest = most nodes; ties go to the component holding the smallest node
    id, which also labels it (component, n_nodes).  Only ids are read.  Boxes
    stream through a task in order, and whole boxes are solved together once
    ``edges_at_once`` edges are waiting, so a task holds that many edges and
    one box, which is bounded by its area.
    """
    ids = box_edges.select(*key, "u", "v", "edge_key")
    out_schema = T.StructType(
        list(ids.schema.fields) + [T.StructField("component", T.LongType()), T.StructField("n_nodes", T.LongType())])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for frame in frames:
            waiting.append(frame)
            held += len(frame)
            if held >= edges_at_once:
                edges = pd.concat(waiting, ignore_index=True)
                last = (edges[key] == edges[key].iloc[-1]).all(axis=1)
                yield _largest_components(edges[~last], key)
                waiting, held = [edges[last]], int(last.sum())
        if held:
            yield _largest_components(pd.concat(waiting, ignore_index=True), key)

    ship_package(box_edges.sparkSession)
    return ids.repartition(*key).sortWithinPartitions(*key).mapInPandas(solve, out_schema)


def report_rows(edges: DataFrame) -> DataFrame:
    """Street rows: name and highway as sorted values joined with ';' (null if none)."""
    def joined(c: str) -> F.Column:
        return F.when(F.size(c) > 0, F.array_join(F.array_sort(c), ";"))

    return edges.select(
        *[c for c in edges.columns if c not in ("name", "highway", "length", "way_ids", "component", "n_nodes")],
        joined("name").alias("name"), "length", joined("highway").alias("highway"),
    )


def dedupe_points(points: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Distinct points and the key -> point mapping, so repeated points
    (the same text under many ids) are answered once and joined back.

    The mapping is stored once: it feeds both the box join and the final
    join back.
    """
    mapping = cut_lineage(points.select(key, "lat", "lon"))
    return mapping.select("lat", "lon").distinct(), mapping


def _largest_pieces(points: DataFrame, located_edges: DataFrame) -> DataFrame:
    ends = located_edges.select("u", "v", "edge_key", "u_lat", "u_lon", "v_lat", "v_lon")
    return largest_component_edges(edges_in_boxes(points, ends, ["lat", "lon"]), ["lat", "lon"])


def box_report(points: DataFrame, located_edges: DataFrame, key: str) -> DataFrame:
    """Street report rows per key for the largest component in each box."""
    distinct, mapping = dedupe_points(points, key)
    kept = _largest_pieces(distinct, located_edges)
    streets = report_rows(located_edges.select("u", "v", "edge_key", "name", "length", "highway"))
    rows = kept.select("lat", "lon", "u", "v", "edge_key").join(streets, ["u", "v", "edge_key"])
    return mapping.join(rows, ["lat", "lon"]).select(key, "u", "v", "edge_key", "name", "length", "highway")


def component_summary(points: DataFrame, located_edges: DataFrame, key: str) -> DataFrame:
    """Per key: node and edge counts and smallest node of the kept component."""
    distinct, mapping = dedupe_points(points, key)
    kept = _largest_pieces(distinct, located_edges)
    per_point = kept.groupBy("lat", "lon").agg(
        F.max("n_nodes").alias("n_nodes"), F.count(F.lit(1)).alias("n_edges"), F.max("component").alias("root_node")
    )
    return mapping.join(per_point, ["lat", "lon"]).select(key, "n_nodes", "n_edges", "root_node")
