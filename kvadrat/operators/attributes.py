"""Listing attribute state built from the observation log.

Every valid detail snapshot writes its merged attributes; the write order is
(fetched_at, snapshot_id, pos).  The state keeps, per (item_url, key), the
value of the latest write: a null value wins like any other, and a visit that
omits a key leaves its earlier value.  Arrival order and replayed copies
never matter, so the same state comes out of a batch run, an incremental
merge or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .details import merged_entries

STATE_COLUMNS = ["item_url", "key", "value", "fetched_at", "snapshot_id"]


def attribute_observations(valid: DataFrame) -> DataFrame:
    """Long observation log: one row per (snapshot_id, key) of the merged map."""
    entries = merged_entries(valid)
    return entries.select(
        F.col("url").alias("item_url"), "fetched_at", "snapshot_id", F.explode("entries").alias("e")
    ).select(
        "item_url", F.col("e.key").alias("key"), F.col("e.value").alias("value"),
        "fetched_at", "snapshot_id", F.col("e.pos").cast("int").alias("pos"),
    )


def latest_write(observations: DataFrame) -> DataFrame:
    """State per (item_url, key): the observation with the greatest (fetched_at, snapshot_id).

    A plain aggregation: each task combines its rows before the shuffle, so a
    listing with very many revisits sends one row per key per task.
    """
    order = F.struct("fetched_at", "snapshot_id")
    win = F.max_by(F.struct("value", "fetched_at", "snapshot_id"), order)
    return observations.groupBy("item_url", "key").agg(win.alias("w")).select(
        "item_url", "key", F.col("w.value").alias("value"),
        F.col("w.fetched_at").alias("fetched_at"), F.col("w.snapshot_id").alias("snapshot_id"),
    )


def upsert_state(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new observations (or another state) into a state table.

    An incoming value replaces the stored one only when its (fetched_at,
    snapshot_id) is greater; new keys and listings are added; nothing is
    deleted.  Merging the same batch again changes nothing.
    """
    return latest_write(state.select(STATE_COLUMNS).unionByName(incoming.select(STATE_COLUMNS)))


def _runs(observations: DataFrame, bucket: F.Column) -> DataFrame:
    """Mark each observation that starts a new run of equal values.

    Runs are found per (item_url, key) in time order.  To keep a heavily
    revisited listing from landing whole in one task, observations are
    windowed per (item_url, key, hour): the last value of the preceding
    non-empty hour comes from a per-hour summary, which has at most one row
    per hour of the crawl for each (item_url, key).
    """
    obs = observations.select("item_url", "key", "value", "fetched_at", "snapshot_id").withColumn("_b", bucket)
    order = F.struct("fetched_at", "snapshot_id")
    per_bucket = obs.groupBy("item_url", "key", "_b").agg(
        F.max_by(F.struct("value"), order).alias("_last")
    )
    prev_bucket = Window.partitionBy("item_url", "key").orderBy("_b")
    per_bucket = per_bucket.select(
        "item_url", "key", "_b", F.lag("_last").over(prev_bucket).alias("_prev_bucket_last")
    )
    within = Window.partitionBy("item_url", "key", "_b").orderBy("fetched_at", "snapshot_id")
    marked = (
        obs.withColumn("_prev_in", F.lag(F.struct("value")).over(within))
        .join(per_bucket, ["item_url", "key", "_b"])
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_bucket_last"))
        .withColumn(
            "starts_run",
            F.col("_prev").isNull() | ~F.col("_prev.value").eqNullSafe(F.col("value")),
        )
    )
    return marked.drop("_prev_in", "_prev_bucket_last", "_prev")


def listing_attribute_history(observations: DataFrame) -> DataFrame:
    """Validity intervals: one row per run of an unchanged value per (item_url, key)."""
    marked = _runs(observations, F.date_trunc("hour", "fetched_at"))
    # Run starts feed two branches below; store them once.
    starts = cut_lineage(
        marked.where("starts_run").select("item_url", "key", "_b", "value", "fetched_at", "snapshot_id")
    )
    # The next run's start bounds this run; the same hour buckets keep the
    # window partitions small.
    nxt_bucket = starts.groupBy("item_url", "key", "_b").agg(
        F.min(F.struct("fetched_at", "snapshot_id")).alias("_first")
    )
    after = Window.partitionBy("item_url", "key").orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    nxt_bucket = nxt_bucket.select(
        "item_url", "key", "_b", F.min("_first").over(after).alias("_next_bucket_first")
    )
    within = Window.partitionBy("item_url", "key", "_b").orderBy("fetched_at", "snapshot_id")
    runs = (
        starts.withColumn("_next_in", F.lead(F.struct("fetched_at", "snapshot_id")).over(within))
        .join(nxt_bucket, ["item_url", "key", "_b"])
        .withColumn("_next", F.coalesce("_next_in", "_next_bucket_first"))
    )
    return runs.select(
        "item_url", "key", F.col("snapshot_id").alias("from_snapshot_id"), "value",
        F.col("fetched_at").alias("valid_from"), F.col("_next.fetched_at").alias("valid_to"),
    )


def listing_revisit_changes(observations: DataFrame) -> DataFrame:
    """Attributes whose value changed between the first and latest reading."""
    marked = _runs(observations, F.date_trunc("hour", "fetched_at"))
    order = F.struct("fetched_at", "snapshot_id")
    agg = marked.groupBy("item_url", "key").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min_by(F.struct("value"), order).alias("_first"),
        F.max_by(F.struct("value"), order).alias("_latest"),
        (F.count_if("starts_run") - 1).alias("changes"),
    )
    return agg.where((F.col("n_obs") >= 2) & (F.col("changes") >= 1)).select(
        "item_url", "key", F.col("_first.value").alias("first_value"),
        F.col("_latest.value").alias("latest_value"), F.col("changes").cast("bigint").alias("changes"),
    )
