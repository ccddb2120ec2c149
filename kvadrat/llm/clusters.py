"""Centroid clustering that scans only the vectors whose nearest centroid can have changed.

Lloyd's rounds over whole-number vectors.  Each vector keeps its cluster and a
lower bound of its distance to every other centroid.  When centroids move, the
usual correction takes the greatest whole movement off that bound.  Here a
cluster's vectors are enclosed in a sphere, and planar geometry limits how much
nearer a moved centroid can have come to any point of it (``loosening``), which
is less than the movement, and often negative.  A vector that is nearer to its
own centroid than the bound keeps its cluster; all others are compared with
every centroid exactly.

Spheres are taken per batch of rows, so a task needs nothing but the old and
new centroids.  Each round's clusters and bounds are written to the shared work
folder and read by the next one; the driver sees sums per cluster only.

Defined results: vectors of another length, null, or with a null or non-finite
component are left out; repeated rows are clustered each; a tie goes to the
smaller cluster number; fewer vectors than ``k`` give fewer clusters; an empty
table gives an empty result; extra columns are ignored.  Scaled components are
kept within +-2**22, where sums of squares are exact.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .texts import stored_run

SCALE = 64
LARGEST = 1 << 22
#: Relative room for rounding in the bounds; distances themselves are exact.
SLACK = 1e-9
STATE = "vec_id long, vector binary, cluster int, distance long, others double"


def whole_vectors(embeddings: DataFrame, dim: int) -> DataFrame:
    """vec_id and floor(SCALE * x) of the usable vectors, as packed 32-bit numbers."""

    def run(batches):
        for batch in batches:
            rows = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), dim), False))
            flat = rows["embedding"].flatten().cast(pa.float64())
            values = flat.to_numpy(zero_copy_only=False).reshape(-1, dim)
            usable = np.isfinite(values).all(axis=1)
            scaled = np.clip(np.floor(SCALE * values[usable]), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_pydict({
                "vec_id": rows["vec_id"].filter(pa.array(usable)), "vector": pa.array([v.tobytes() for v in scaled], pa.binary())})

    ship_package(embeddings.sparkSession)
    return embeddings.select("vec_id", "embedding").mapInArrow(run, "vec_id long, vector binary")


def unpacked(column: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dim).astype(np.float64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact for whole numbers within LARGEST: every partial sum is below 2**53."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer centroid j can have come to a point of cluster i's sphere, at [i, j].

    In the plane through the sphere's centre and the path of centroid j, a point
    seen from the path's start at an angle t to its direction comes nearer by
    cos(t) of the path at most.  The least such angle over the sphere is the
    centre's, less the half angle under which the sphere is seen.  A sphere that
    holds the start gives the whole path.
    """
    path = new - old
    length = np.linalg.norm(path, axis=1)
    towards = old[:, None] - old[None]  # [i, j]: from centroid j to the centre of i
    apart = np.linalg.norm(towards, axis=2)
    outside = (radii[:, None] < apart) & (length > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = np.arccos(np.clip((towards * path).sum(axis=2) / (apart * length), -1, 1))
        half = np.arcsin(np.clip(radii[:, None] / apart, 0, 1))
        nearer = np.cos(np.maximum(0, seen - half)) * length
    return np.where(outside, nearer, length)


@dataclass
class Assigned:
    cluster: np.ndarray
    distance: np.ndarray  # squared, exact
    others: np.ndarray  # lower bound of the distance to every other centroid
    scanned: int


def scan(vectors: np.ndarray, centroids: np.ndarray) -> Assigned:
    """Compare every vector with every centroid."""
    squared = squared_distances(vectors, centroids)
    rows, cluster = np.arange(len(vectors)), squared.argmin(axis=1)
    distance = squared[rows, cluster]
    squared[rows, cluster] = np.inf
    return Assigned(cluster, distance, np.sqrt(squared.min(axis=1, initial=np.inf)), len(vectors))


def reassign(vectors: np.ndarray, before: Assigned, old: np.ndarray, new: np.ndarray) -> Assigned:
    """Clusters after the centroids moved from ``old`` to ``new``."""
    radii = np.zeros(len(old))
    np.maximum.at(radii, before.cluster, np.sqrt(before.distance))
    nearer = loosening(old, new, radii * (1 + SLACK))
    np.fill_diagonal(nearer, -np.inf)
    others = before.others - nearer.max(axis=1)[before.cluster]
    distance = ((vectors - new[before.cluster])**2).sum(axis=1)
    room = SLACK * (1 + before.others + np.abs(new).max(initial=0))
    unsure = np.flatnonzero(~(np.sqrt(distance) < others - room))
    found = scan(vectors[unsure], new)
    cluster = before.cluster.copy()
    cluster[unsure], distance[unsure], others[unsure] = found.cluster, found.distance, found.others
    return Assigned(cluster, distance, others, len(unsure))


def assigned(vectors: DataFrame, new: np.ndarray, old: np.ndarray | None = None) -> DataFrame:
    """Every vector with its cluster; ``old`` are the centroids of the clusters it already has."""
    dim = new.shape[1]

    def run(batches):
        for batch in batches:
            values = unpacked(batch["vector"], dim)
            if old is None:
                found = scan(values, new)
            else:
                before = Assigned(*(batch[c].to_numpy() for c in ("cluster", "distance", "others")), 0)
                found = reassign(values, before, old, new)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "vector": batch["vector"], "cluster": found.cluster.astype(np.int32),
                "distance": found.distance.astype(np.int64), "others": found.others})

    return stored_run(vectors.mapInArrow(run, STATE), "clustered-vectors")


def cluster_sums(state: DataFrame, k: int, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sums, sizes and summed distances per cluster, added up in the tasks first."""

    def run(batches):
        sums = np.zeros((k, dim + 2), np.int64)
        for batch in batches:
            rows = np.column_stack([unpacked(batch["vector"], dim).astype(np.int64), batch["distance"].to_numpy(),
                                    np.ones(batch.num_rows, np.int64)])
            np.add.at(sums, batch["cluster"].to_numpy(), rows)
        at = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": at.astype(np.int32), "sums": pa.array(sums[at].tolist(), pa.list_(pa.int64()))})

    parts = state.select("cluster", "vector", "distance").mapInArrow(run, "cluster int, sums array<long>")
    total = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("n"))
    out = np.zeros((k, dim + 2), np.int64)
    for row in total.collect():
        out[row["cluster"], row["pos"]] = row["n"]
    return out[:, :dim], out[:, -1], out[:, -2]


def first_centroids(vectors: DataFrame, k: int, dim: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the least SHA-256 of ``seed:vec_id``, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key, "vector").select("vector").limit(k).collect()
    return np.array([np.frombuffer(r["vector"], "<i4") for r in rows], dtype=np.float64).reshape(-1, dim)


def centroid_digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(str(int(x)) for x in centroid).encode()).hexdigest()


RESULT = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, seed: int = 1) -> DataFrame:
    """Cluster of every vector after ``rounds`` moves of the centroids, with its squared distance,
    the distance summed over its cluster and over all, and a digest of its centroid."""
    spark = embeddings.sparkSession
    vectors = stored_run(whole_vectors(embeddings, dim), "whole-vectors")
    centroids = first_centroids(vectors, k, dim, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    state = assigned(vectors, centroids)
    for _ in range(rounds):
        sums, sizes, _ = cluster_sums(state, len(centroids), dim)
        moved = np.where(sizes[:, None] > 0, sums // np.maximum(1, sizes)[:, None], centroids)
        state, centroids = assigned(state, moved.astype(np.float64), centroids), moved.astype(np.float64)
    inertia = cluster_sums(state, len(centroids), dim)[2].tolist()
    clusters = spark.createDataFrame(
        [(i, n, sum(inertia), centroid_digest(c)) for i, (n, c) in enumerate(zip(inertia, centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(clusters), "cluster").select(*RESULT)
