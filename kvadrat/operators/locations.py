"""Location queries: parsing coordinates, geocoding addresses against the
gazetteer, and the point and status of every query.

A query with a comma must be exactly two plain numbers (latitude first, in
range); text without a comma is an address.  Geocoding is an equi-join on
the normalised address text against the best candidate of each address, so
any number of queries resolve in one distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import FULL_NUMBER, is_number, normalize_address, parse_number, strip_space
from ..storage import written


def _in_range(lat: F.Column, lon: F.Column) -> F.Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def location_parsing(queries: DataFrame) -> DataFrame:
    """kind ('empty', 'coordinates', 'bad_coordinates', 'address'), lat, lon, address."""
    q = F.col("query")
    parts = F.split(q, ",")
    lat = parse_number(F.get(parts, 0))
    lon = parse_number(F.get(parts, 1))
    pair_ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull() & _in_range(lat, lon)
    empty = q.isNull() | (strip_space(q) == "")
    kind = (
        F.when(empty, "empty")
        .when(q.contains(","), F.when(pair_ok, "coordinates").otherwise("bad_coordinates"))
        .otherwise("address")
    )
    all_numeric = F.forall(parts, lambda p: is_number(p))
    return queries.select(
        "query_id", "query", kind.alias("kind"),
        F.when(kind == "coordinates", lat).alias("lat"),
        F.when(kind == "coordinates", lon).alias("lon"),
        F.when(kind == "address", q).alias("address"),
        all_numeric.alias("all_numeric"),
    )


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """Per normalised address: the placed candidate with the smallest rank
    (null rank last), then smallest lat, then lon.  Aggregated map-side, so
    an address with many candidates is combined before the shuffle."""
    placed = gazetteer.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    order = F.struct(F.col("rank").isNull().alias("r_null"), "rank", "lat", "lon")
    best = placed.groupBy(normalize_address(F.col("address")).alias("norm")).agg(F.min(order).alias("b"))
    return best.select("norm", F.col("b.lat").alias("g_lat"), F.col("b.lon").alias("g_lon"))


def geocode(texts: DataFrame, gazetteer: DataFrame, text_col: str = "address") -> DataFrame:
    """Add g_lat, g_lon and found to rows with a text column, by exact
    normalised match.  Distinct texts are resolved once and joined back, so
    a text repeated under many ids costs one lookup.  The resolved texts are
    stored, which lets Spark split the join at a text that very many ids share."""
    norm = texts.withColumn("norm", normalize_address(F.col(text_col)))
    distinct = norm.select("norm").distinct()
    resolved = written(distinct.join(best_candidates(gazetteer), "norm", "left"), "resolved-addresses")
    return norm.join(resolved, "norm", "left").withColumn("found", F.col("g_lat").isNotNull()).drop("norm")


def geocode_addresses(parsed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    addresses = parsed.where(F.col("kind") == "address").select("query_id", "address")
    return geocode(addresses, gazetteer).select(
        "query_id", F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon"), "found"
    )


def comma_address_queries(parsed: DataFrame) -> DataFrame:
    """Address queries when comma text that is not a numeric list is an address."""
    comma_text = (F.col("kind") == "bad_coordinates") & ~F.col("all_numeric")
    return parsed.where((F.col("kind") == "address") | comma_text).select(
        "query_id", F.col("query").alias("address")
    )


def geocode_with_comma_addresses(parsed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return geocode(comma_address_queries(parsed), gazetteer).select(
        "query_id", F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon"), "found"
    )


def location_points(parsed: DataFrame, gazetteer: DataFrame, comma_addresses: bool = False) -> DataFrame:
    """query_id, status and point of every query.

    status: 'coordinates', 'geocoded', 'not_found', 'bad_coordinates' or
    'empty'.  With ``comma_addresses``, comma text that is not a numeric
    list is geocoded instead of rejected.
    """
    if comma_addresses:
        addresses = comma_address_queries(parsed)
    else:
        addresses = parsed.where(F.col("kind") == "address").select("query_id", "address")
    coded = geocode(addresses, gazetteer).select("query_id", "g_lat", "g_lon", "found")
    joined = parsed.join(coded, "query_id", "left")
    is_address = F.col("found").isNotNull()
    status = (
        F.when(F.col("kind") == "coordinates", "coordinates")
        .when(is_address & F.col("found"), "geocoded")
        .when(is_address, "not_found")
        .otherwise(F.col("kind"))
    )
    return joined.select(
        "query_id", status.alias("status"),
        F.coalesce("lat", "g_lat").alias("lat"), F.coalesce("lon", "g_lon").alias("lon"),
    )


def located_points(points: DataFrame) -> DataFrame:
    return points.where(F.col("status").isin("coordinates", "geocoded")).select("query_id", "lat", "lon")


def gazetteer_ambiguous_addresses(gazetteer: DataFrame) -> DataFrame:
    """Addresses whose best rank is shared by several placed candidates."""
    placed = gazetteer.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        normalize_address(F.col("address")).alias("address"), "rank"
    )
    # Two map-side-combined aggregations: candidates per (address, rank),
    # then per address the count at the best rank (null rank sorts last).
    per_rank = placed.groupBy("address", "rank").agg(F.count(F.lit(1)).alias("n"))
    best_first = F.struct(F.col("rank").isNull(), F.col("rank"))
    per = per_rank.groupBy("address").agg(
        F.min("rank").alias("best_rank"),
        F.min_by("n", best_first).alias("n_best"),
        F.sum("n").alias("n_candidates"),
    )
    return per.where("n_best > 1").select(
        "address", F.col("best_rank").cast("int").alias("best_rank"),
        F.col("n_best").cast("bigint").alias("n_best"), F.col("n_candidates").cast("bigint").alias("n_candidates"),
    )


def checked_point(texts: DataFrame, pattern: str = FULL_NUMBER) -> DataFrame:
    """Parse lat_text/lon_text into a point with status missing, bad or ok.

    ``pattern`` is the accepted number form (``FULL_NUMBER`` allows an exponent,
    ``PLAIN_DECIMAL`` does not).
    """
    lat = parse_number(F.col("lat_text"), pattern)
    lon = parse_number(F.col("lon_text"), pattern)
    missing = F.col("lat_text").isNull() | F.col("lon_text").isNull()
    ok = lat.isNotNull() & lon.isNotNull() & _in_range(lat, lon)
    status = F.when(missing, "missing").when(ok, "ok").otherwise("bad")
    return texts.select(
        "item_url", "lat_text", "lon_text", status.alias("status"),
        F.when(status == "ok", lat).alias("lat"), F.when(status == "ok", lon).alias("lon"),
    )
