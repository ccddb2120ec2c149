"""Distributed graph algorithms on edge DataFrames.

* ``simplify_edges`` merges chains of edges through interior nodes (nodes
  that are neither junctions nor dead ends) into single edges.  Stretches of
  a chain are joined to the stretch that follows, which doubles them, so
  O(log L) rounds of self-joins reach both ends, L being the longest chain.
* ``connected_components`` labels nodes with the smallest node id of their
  weakly connected component using the alternating large-star / small-star
  rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (SoCC 2014), which converge in O(log^2 n) rounds.  Components can be
  computed per group (e.g. per query box) in one job by passing group
  columns, which become part of the node identity.

Every round is checkpointed to the shared folder, so lineage stays short and
a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

EDGE_ID = ["way_id", "pos", "u"]


def _successors(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """For edges arriving at an interior node, the edge that continues from it.

    An interior node has two neighbours, so an edge from one of them goes on to
    the other.  Parallel edges are numbered by way and position, and an edge
    continues on the one with its own number: a one-way street drawn twice
    gives two paths, not one per combination of its pieces.
    """
    interior = junctions.where(~F.col("endpoint")).select(F.col("node_id").alias("n"))
    number = F.row_number().over(Window.partitionBy("u", "v").orderBy("way_id", "pos"))
    numbered = edges.select("u", "v", F.struct(*EDGE_ID).alias("eid"), number.alias("number"))
    came = numbered.join(interior, F.col("v") == F.col("n")).select("n", "number", F.col("u").alias("came"), "eid")
    goes = numbered.join(interior, F.col("u") == F.col("n")).select(
        "n", "number", F.col("v").alias("goes"), F.col("eid").alias("next"))
    return came.join(goes, ["n", "number"]).where("came != goes").select("eid", "next")


def chain_paths(edges: DataFrame, junctions: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every path from an edge through interior nodes to the next kept node.

    A row is a stretch of a path: its first edge, the edge that follows it
    (null at a kept node) and what the merged edge needs.  Each round appends
    to every open stretch the stretch that follows, doubling its length.
    Stretches that end at an interior node without a way on, and cycles made
    only of interior nodes, are absent.
    """
    kept = junctions.where("endpoint").select(F.col("node_id").alias("v"), F.lit(True).alias("ends"))
    one = lambda name: F.array_compact(F.array(name))
    state = edges.join(kept, "v", "left").withColumn("eid", F.struct(*EDGE_ID)).join(
        _successors(edges, junctions), "eid", "left"
    ).where("ends or next is not null").select(
        "eid", "next", "v", "length", one("name").alias("name"), one("highway").alias("highway"), one("way_id").alias("way_ids"))
    state = cut_lineage(state)
    open_starts = None
    for _ in range(max_rounds):
        following = state.select(F.col("eid").alias("at"), *[F.col(c).alias(f"{c}_on") for c in state.columns[1:]])
        left = state.where("next is not null").select("eid").distinct().count()
        if left in (0, open_starts):
            break  # all done, or only cycles of interior nodes are left
        open_starts = left
        longer = state.join(following, F.col("next") == F.col("at")).select(
            "eid", F.col("next_on").alias("next"), F.col("v_on").alias("v"), (F.col("length") + F.col("length_on")).alias("length"),
            *[F.array_union(c, f"{c}_on").alias(c) for c in ("name", "highway", "way_ids")])
        state = cut_lineage(state.where("next is null").unionByName(longer))
    else:
        raise RuntimeError(f"{open_starts} edges have no complete path after {max_rounds} rounds")
    return state.where("next is null").drop("next")


def simplify_edges(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Merge chains through interior nodes into single edges.

    Output: u, v, edge_key, length (sum), name, highway (sorted distinct
    non-null values), way_ids (sorted distinct).  edge_key numbers edges that
    share (u, v) from 0 by length (to a micrometre), then way_ids.
    """
    starts = junctions.where("endpoint").select(F.col("node_id").alias("u"))
    merged = chain_paths(edges, junctions).withColumn("u", F.col("eid.u")).join(starts, "u", "left_semi")
    merged = merged.select("u", "v", "eid", "length", *[F.array_sort(c).alias(c) for c in ("name", "highway", "way_ids")])
    key_order = Window.partitionBy("u", "v").orderBy(F.round("length", 6), "way_ids", "eid")
    return merged.select(
        "u", "v", (F.row_number().over(key_order) - 1).cast("int").alias("edge_key"),
        "length", "name", "highway", "way_ids",
    )


def _undirected(edges: DataFrame, group: list[str]) -> DataFrame:
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return edges.select(*group, lo.alias("a"), hi.alias("b")).where(F.col("a") != F.col("b")).distinct()


def _both_ways(e: DataFrame, group: list[str]) -> DataFrame:
    return e.select(*group, F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(*group, F.col("b").alias("x"), F.col("a").alias("y"))
    )


def _large_star(e: DataFrame, group: list[str]) -> DataFrame:
    both = _both_ways(e, group)
    m = both.groupBy(*group, "x").agg(F.min("y").alias("mn"))
    # Stored, so that Spark can split the join at a node with very many edges.
    m = cut_lineage(m.select(*group, "x", F.least("x", "mn").alias("m")))
    return both.where(F.col("y") > F.col("x")).join(m, [*group, "x"]).select(
        *group, F.least("y", "m").alias("a"), F.greatest("y", "m").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame, group: list[str]) -> DataFrame:
    # Every undirected edge (a < b) belongs to the smaller-neighbour set of b:
    # connect each of b's smaller neighbours, and b itself, to their minimum m.
    m = cut_lineage(e.groupBy(*group, "b").agg(F.min("a").alias("m")))
    spokes = e.join(m, [*group, "b"]).select(*group, F.least("a", "m").alias("a"), F.greatest("a", "m").alias("b"))
    own = m.select(*group, F.col("m").alias("a"), F.col("b").alias("b"))
    return spokes.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame, group: list[str]) -> bool:
    """True when every component is a star around its smallest node."""
    roles = e.select(*group, F.col("a").alias("n"), F.lit(1).alias("as_a"), F.lit(0).alias("as_b")).unionByName(
        e.select(*group, F.col("b").alias("n"), F.lit(0).alias("as_a"), F.lit(1).alias("as_b"))
    )
    per = roles.groupBy(*group, "n").agg(F.max("as_a").alias("as_a"), F.sum("as_b").alias("as_b"))
    return per.where(((F.col("as_a") == 1) & (F.col("as_b") > 0)) | (F.col("as_b") > 1)).isEmpty()


def connected_components(edges: DataFrame, group: list[str] | None = None, max_rounds: int = 200) -> DataFrame:
    """Weakly connected components of (group..., src, dst) edges.

    Returns (group..., node, component) for every node that is an end of an
    edge, component being the smallest node id in its component.
    """
    group = list(group or [])
    nodes = edges.select(*group, F.col("src").alias("node")).unionByName(
        edges.select(*group, F.col("dst").alias("node"))
    ).distinct()
    e = cut_lineage(_undirected(edges, group))
    for _ in range(max_rounds):
        if _is_star_forest(e, group):
            break
        e = cut_lineage(_small_star(_large_star(e, group), group))
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    labels = e.select(*group, F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(labels, [*group, "node"], "left").select(
        *group, "node", F.coalesce("component", "node").alias("component")
    )
