"""Declared schemas of the input tables and of the parsed-page table.

Inputs are always read with these schemas, never inferred, so a changed or
corrupt file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SAVED_SEARCHES = T.StructType([
    T.StructField("base_url", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
])

OSM_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

OSM_WAYS = T.StructType([
    T.StructField("way_id", T.LongType()),
    T.StructField("node_ids", T.ArrayType(T.LongType())),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

GAZETTEER = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

LOCATION_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
])

TABLE_SCHEMAS = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "saved_searches": SAVED_SEARCHES,
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "gazetteer": GAZETTEER,
    "location_queries": LOCATION_QUERIES,
}

CARD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("date", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("block", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("bad", T.BooleanType()),
])

DELIMITED_ITEM = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
])

# Output of one parse of a saved page (see functions.page_fields).
PAGE_FIELDS = T.StructType([
    T.StructField("n_cards", T.IntegerType()),
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("has_next", T.BooleanType()),
    T.StructField("next_href", T.StringType()),
    T.StructField("has_premises", T.BooleanType()),
    T.StructField("has_building", T.BooleanType()),
    T.StructField("has_map", T.BooleanType()),
    T.StructField("map_lat", T.StringType()),
    T.StructField("map_lon", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("delimited", T.ArrayType(DELIMITED_ITEM)),
])

PARSED_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html_null", T.BooleanType()),
        T.StructField("html_blank", T.BooleanType()),
    ]
    + list(PAGE_FIELDS.fields)
)
