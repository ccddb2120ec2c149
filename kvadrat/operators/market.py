"""Reports on the market: how long listings stay online, and rents compared with those around."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .details import detail_reason
from .listings import shown_cards
from .spatial import places_in_boxes


def listing_events(details: DataFrame, chain: DataFrame, parsed: DataFrame, listings: DataFrame) -> DataFrame:
    """Sightings and removals of ``listings`` (column item_url), one row per listing and snapshot.

    A listing page that answers 404 is a removal.  A valid listing page is a
    sighting, and so is a valid card on any snapshot of a result page.
    """
    removed = F.coalesce(F.col("status") == 404, F.lit(False))
    pages = details.withColumn("removed", removed).where(removed | detail_reason().isNull()).select(
        F.col("url").alias("item_url"), "snapshot_id", "fetched_at", "removed")
    cards = shown_cards(chain, parsed).select("item_url", "snapshot_id", "fetched_at", F.lit(False).alias("removed")).join(
        listings.select("item_url").distinct(), "item_url", "left_semi")
    return pages.unionByName(cards).groupBy("item_url", "snapshot_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.max("removed").alias("removed"))


def online_periods(events: DataFrame) -> DataFrame:
    """One row per period online: sightings with no removal between them.

    Sightings belong together when the same removal comes next.  It is looked
    up inside the hour first, then among the first removals of later hours, so
    a listing that is seen very often is spread over tasks.
    """
    events = cut_lineage(events.withColumn("hour", F.date_trunc("hour", "fetched_at")))
    at = F.struct("fetched_at", "snapshot_id")
    # Latest first: a running minimum then holds the nearest removal that follows.
    inside = Window.partitionBy("item_url", "hour").orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    hours = Window.partitionBy("item_url").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = events.groupBy("item_url", "hour").agg(F.min(F.when(F.col("removed"), at)).alias("first")).select(
        "item_url", "hour", F.min("first").over(hours).alias("later"))
    following = events.withColumn("soon", F.min(F.when(F.col("removed"), at)).over(inside)).where("not removed").join(
        later, ["item_url", "hour"])
    periods = following.groupBy("item_url", F.coalesce("soon", "later").alias("removal")).agg(
        F.min("fetched_at").alias("online_from"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("sightings"))
    number = F.row_number().over(Window.partitionBy("item_url").orderBy(F.asc_nulls_last("removal")))
    return periods.select("item_url", number.alias("period"), "online_from", "last_seen", "sightings",
                          F.col("removal.fetched_at").alias("removed_at"))


def rent_comparison(sites: DataFrame) -> DataFrame:
    """Each listing's rent per square metre and the median rent of the others in its box.

    ``sites`` has item_url, price, area, lat and lon.  Listings at one point
    see the same rents, so rents are counted per point and only points are
    paired: many listings in one building give no pairs of listings.  A
    listing's own rent is then taken out of its point's ordered rents, for
    which the three in the middle are enough.
    """
    rents = cut_lineage(sites.where("price is not null and area > 0 and lat is not null and lon is not null").select(
        "item_url", "lat", "lon", (F.col("price") / F.col("area")).alias("rent")))
    offers = rents.groupBy("lat", "lon", "rent").agg(F.count("*").alias("offers"))
    points = rents.select("lat", "lon").distinct().withColumn("point", F.struct("lat", "lon"))
    around = places_in_boxes(points, offers, "point").groupBy("point", "rent").agg(F.sum("offers").alias("offers"))

    ordered = Window.partitionBy("point").orderBy("rent")
    counted = around.withColumn("upto", F.sum("offers").over(ordered)).withColumn(
        "neighbours", F.sum("offers").over(Window.partitionBy("point")) - 1)
    first = F.floor((F.col("neighbours") - 1) / 2)
    holds = lambda place: (F.col("upto") - F.col("offers") <= place) & (place < F.col("upto"))
    middle = counted.groupBy("point", "neighbours").agg(
        *[F.min(F.when(holds(first + i), F.col("rent"))).alias(f"rent_{i}") for i in range(3)])

    # Without one rent, the place of every rent from it upwards moves down by one.
    without_own = lambda i: F.when(F.col(f"rent_{i}") < F.col("rent"), F.col(f"rent_{i}")).otherwise(F.col(f"rent_{i + 1}"))
    lower = without_own(0)
    upper = F.when(F.col("neighbours") % 2 == 1, lower).otherwise(without_own(1))
    median = F.when(F.col("neighbours") > 0, (lower + upper) / 2)
    return rents.withColumn("point", F.struct("lat", "lon")).join(cut_lineage(middle), "point").select(
        "item_url", "rent", "neighbours", median.alias("median_rent")).withColumn(
        "rent_ratio", F.when(F.col("median_rent") != 0, F.col("rent") / F.col("median_rent")))
