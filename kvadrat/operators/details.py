"""Detail-page operators: validation, labelled attributes, delimited premises
parameters, map coordinates and the merged attribute map of a snapshot.

A detail snapshot is any snapshot whose URL is exactly a listing URL found
on the walked result pages.  All snapshots of such a URL count, not only the
latest, since each revisit writes attribute values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_label, strip_space
from ..layout import DEFAULT_LAYOUT, Layout
from ..storage import written


def detail_snapshots(parsed: DataFrame, item_urls: DataFrame) -> DataFrame:
    """Parsed snapshots whose URL is one of ``item_urls`` (column item_url).

    A semi-join on the URL.  A promoted listing can hold a large share of all
    snapshots; Spark splits such a URL over tasks when the join reads stored
    URLs and nothing above it needs its partitioning, so the URL set is stored
    first and replayed copies collapse by snapshot_id.
    """
    urls = written(item_urls.select(F.col("item_url").alias("url")).distinct(), "listing-urls")
    return parsed.join(urls, "url", "left_semi").dropDuplicates(["snapshot_id"])


def detail_reason() -> F.Column:
    return (
        F.when(F.col("html_null"), "no_page")
        .when(~F.col("has_premises"), "no_premises")
        .when(~F.col("has_building"), "no_building")
        .when(~F.col("has_map"), "no_map")
    )


def detail_page_validation(details: DataFrame) -> DataFrame:
    """Reason (null = valid) and count of unreadable items per detail snapshot."""
    both = F.col("has_premises") & F.col("has_building")
    bad = F.size(F.filter("items", lambda i: i["bad"]))
    return details.select(
        "snapshot_id", "url", "fetched_at",
        detail_reason().alias("reason"),
        F.when(both, bad).otherwise(0).cast("int").alias("bad_items"),
    )


def valid_details(details: DataFrame) -> DataFrame:
    return details.where(detail_reason().isNull())


def detail_attributes(valid: DataFrame) -> DataFrame:
    """Labelled attributes of the premises and building blocks, document order."""
    items = valid.select("snapshot_id", F.explode("items").alias("i")).where(~F.col("i.bad"))
    return items.select(
        "snapshot_id",
        F.col("i.block").alias("block"),
        F.col("i.pos").alias("pos"),
        clean_label(F.col("i.label")).alias("key"),
        strip_space(F.col("i.value")).alias("value"),
    )


def listing_coordinates(details: DataFrame) -> DataFrame:
    """Raw lat/lon attribute strings of the first map element, where present."""
    return details.where(F.col("has_map")).select(
        "snapshot_id", "url", F.col("map_lat").alias("lat"), F.col("map_lon").alias("lon")
    )


def _keep_last_per_key(entries: F.Column) -> F.Column:
    """Drop every entry whose key appears again later in the array."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda later: later["key"] == e["key"]),
    )


def merged_entries(valid: DataFrame) -> DataFrame:
    """Per valid snapshot: winning (key, value, pos) entries of the merge.

    Merge sequence: premises items by pos, then building items by pos, then
    lat and lon from the map element; pos numbers that sequence from 1 over
    present entries, and a later entry replaces an earlier one with the same
    key.  Done with array functions inside each row, so it needs no shuffle.
    """
    good = F.filter("items", lambda i: ~i["bad"])
    labelled = F.transform(
        good,
        lambda i: F.struct(clean_label(i["label"]).alias("key"), strip_space(i["value"]).alias("value")),
    )
    coords = F.array(
        F.struct(F.lit("lat").alias("key"), F.col("map_lat").alias("value")),
        F.struct(F.lit("lon").alias("key"), F.col("map_lon").alias("value")),
    )
    seq = F.concat(labelled, coords)
    numbered = F.transform(
        seq, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), (i + 1).alias("pos"))
    )
    # A column of its own, so that texts are cleaned once and not in every comparison.
    cleaned = valid.select("snapshot_id", "url", "fetched_at", numbered.alias("entries"))
    return cleaned.withColumn("entries", _keep_last_per_key(F.col("entries")))


def merged_detail_attributes(valid: DataFrame) -> DataFrame:
    """One map of all attributes per valid detail snapshot, later sources winning."""
    merged = merged_entries(valid)
    attrs = F.map_from_entries(F.transform("entries", lambda e: F.struct(e["key"], e["value"])))
    return merged.select("snapshot_id", "url", "fetched_at", attrs.alias("attrs"))


def delimited_premises_params(details: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Premises items read as colon-delimited text, one row per (snapshot, key).

    Text nodes are stripped and empty ones dropped, joined with ':' and split
    at every ':'; the first part is the key, empty parts right after it are
    dropped, the rest rejoined with ':' is the value with the area unit
    removed.  A repeated key keeps its last value.
    """
    rows = details.where(~F.col("html_null") & F.col("has_premises"))
    item = F.col("d")
    texts = F.filter(F.transform(item["texts"], strip_space), lambda t: t != "")
    parts = F.transform(F.split(F.array_join(texts, ":"), ":"), strip_space)
    exploded = rows.select("snapshot_id", F.explode("delimited").alias("d")).select(
        "snapshot_id", item["pos"].alias("pos"), parts.alias("parts")
    ).where(F.size("parts") >= 2)
    rest = F.slice("parts", 2, F.size("parts"))
    first_filled = F.array_position(F.transform(rest, lambda p: p != ""), True)
    kept = F.when(first_filled == 0, F.array().cast("array<string>")).otherwise(
        F.slice(rest, F.greatest(first_filled, F.lit(1)).cast("int"), F.size(rest))
    )
    value = strip_space(F.replace(F.array_join(kept, ":"), F.lit(layout.area_unit), F.lit("")))
    pairs = exploded.select("snapshot_id", "pos", F.col("parts")[0].alias("key"), value.alias("value"))
    last = pairs.groupBy("snapshot_id", "key").agg(F.max_by("value", "pos").alias("value"))
    return last
