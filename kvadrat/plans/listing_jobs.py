"""Listing jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the crawl's tables (``page_snapshots``,
``saved_searches``) as Parquet.  Jobs with side effects (quarantine tables,
CSV exports) write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import FULL_NUMBER
from ..operators import attributes, cards, details, listings, market, snapshots
from ..operators.locations import checked_point
from ..session import new_run_path
from ..sources.csv_sinks import read_listings_csv, write_listings_csv
from ..storage import VersionedTable
from .crawl import Crawl


def latest_snapshot_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot of every URL, with its number of distinct snapshots."""
    return snapshots.latest_snapshot_per_url(Crawl(spark, tables_dir).raw_snapshots)


def snapshot_ingest_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every snapshot as usable or quarantined and store both sets.

    Usable snapshots (html included) go to ``clean``, quarantined ones with
    their reason to ``quarantine``; the returned frame is the check table.
    """
    crawl = Crawl(spark, tables_dir)
    checks = snapshots.snapshot_ingest_validation(crawl.raw_snapshots)
    out_dir = out_dir or new_run_path(spark, "snapshot_ingest")
    checks.write.mode("overwrite").parquet(f"{out_dir}/checks")
    stored = spark.read.parquet(f"{out_dir}/checks")
    snapshots.without_replays(crawl.raw_snapshots, snapshots.usable_row()).write.mode(
        "overwrite").parquet(f"{out_dir}/clean")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def result_pages_with_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.result_pages_with_cards(Crawl(spark, tables_dir).parsed)


def card_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All cards of every URL's latest snapshot; rejects also go to quarantine."""
    result = cards.card_validation(Crawl(spark, tables_dir).parsed)
    out_dir = out_dir or new_run_path(spark, "card_validation")
    result.write.mode("overwrite").parquet(f"{out_dir}/cards")
    stored = spark.read.parquet(f"{out_dir}/cards")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def next_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.next_page_links(Crawl(spark, tables_dir).parsed)


def pagination_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Crawl(spark, tables_dir).chain


def resolved_card_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain_cards = Crawl(spark, tables_dir).chain_cards
    return chain_cards.where(F.col("href").isNotNull()).select("base_url", "page_no", "card_pos", "href", "item_url")


def listing_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid cards of every chain page; rejected cards go to quarantine."""
    crawl = Crawl(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "listing_cards")
    crawl.rejected_cards.select("base_url", "page_no", "card_pos", "href", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    return crawl.listing_cards.select(
        "base_url", "page_no", "card_pos", "title", "price", "address", "item_url", "date"
    )


def latest_card_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.latest_card_fields(Crawl(spark, tables_dir).listing_cards)


def repeated_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.repeated_cards(Crawl(spark, tables_dir).listing_cards)


def approx_distinct_listings_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.approx_distinct_listings_per_search(Crawl(spark, tables_dir).listing_cards)


def approx_daily_fetched_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs fetched per UTC day, with exact snapshot counts."""
    snaps = Crawl(spark, tables_dir).raw_snapshots
    # UTC day from epoch seconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    # Apart from the exact count, which groups by snapshot, a day needs one sketch per task.
    urls = snaps.groupBy(day.alias("day")).agg(listings.approx_distinct("url").alias("approx_urls"))
    exact = snaps.groupBy(day.alias("exact_day")).agg(F.countDistinct("snapshot_id").alias("snapshots"))
    return urls.join(exact, F.col("day").eqNullSafe(F.col("exact_day"))).select("day", "approx_urls", "snapshots")


def detail_page_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation of every detail snapshot; rejects go to quarantine."""
    crawl = Crawl(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "detail_validation")
    crawl.validation.write.mode("overwrite").parquet(f"{out_dir}/validation")
    stored = spark.read.parquet(f"{out_dir}/validation")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def detail_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details.detail_attributes(Crawl(spark, tables_dir).valid)


def delimited_premises_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = Crawl(spark, tables_dir)
    return details.delimited_premises_params(crawl.details, crawl.layout)


def listing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details.listing_coordinates(Crawl(spark, tables_dir).details)


def merged_detail_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return details.merged_detail_attributes(Crawl(spark, tables_dir).valid)


def cards_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Crawl(spark, tables_dir).url_status


def search_detail_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = Crawl(spark, tables_dir)
    return listings.search_detail_coverage(crawl.listing_cards, crawl.url_status)


def attribute_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Crawl(spark, tables_dir).observations


def listing_attribute_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Crawl(spark, tables_dir).state


def listing_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes.listing_attribute_history(Crawl(spark, tables_dir).observations)


def listing_revisit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes.listing_revisit_changes(Crawl(spark, tables_dir).observations)


def attribute_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Crawl(spark, tables_dir).key_catalog.drop("first_pos")


def listings_wide_fixed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.listings_wide_fixed_keys(Crawl(spark, tables_dir).state)


def listings_wide_all_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = Crawl(spark, tables_dir)
    return listings.listings_wide_all_keys(crawl.listing_table, crawl.key_catalog)


def listings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = Crawl(spark, tables_dir)
    return listings.listings_profile(crawl.listing_table, crawl.state)


def listings_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return listings.listings_preview(Crawl(spark, tables_dir).listing_table, n)


def crawl_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = Crawl(spark, tables_dir)
    valid_urls = crawl.validation.where(F.col("reason").isNull()).select(F.col("url").alias("item_url"))
    return listings.crawl_counts(crawl.chain, crawl.chain_cards, valid_urls)


def listings_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide listings CSV and return it as read back (empty if nothing written).

    The wide table is stored first, so the emptiness check and the CSV write
    read stored rows instead of recomputing it.
    """
    wide = listings_wide_all_keys(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "listings_csv")
    wide.write.mode("overwrite").parquet(f"{out_dir}/wide")
    stored = spark.read.parquet(f"{out_dir}/wide")
    path = f"{out_dir}/listings_csv"
    if not write_listings_csv(stored, path):
        return stored.limit(0)
    return read_listings_csv(spark, path, stored.columns)


def listing_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the listings table and all of its outputs.

    Writes, under ``out_dir`` (a fresh folder in the work area by default):
    quarantined cards and detail pages with reasons, the listings table, the
    wide CSV (header, UTF-8 with BOM, nothing when empty), the column profile,
    the per-search run counts and the preview.  Returns the stored listings.
    """
    crawl = Crawl(spark, tables_dir)
    out_dir = out_dir or new_run_path(spark, "listing_table")
    crawl.rejected_cards.select("base_url", "page_no", "card_pos", "href", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/rejected_cards")
    crawl.validation.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/rejected_details")
    crawl.listing_table.write.mode("overwrite").parquet(f"{out_dir}/listings")
    table = spark.read.parquet(f"{out_dir}/listings")
    keys = listings.ordered_keys(crawl.key_catalog)
    wide = listings.pivot_attributes(table, keys, listings.wide_column_names(keys, listings.LISTING_COLUMNS))
    write_listings_csv(wide, f"{out_dir}/listings_csv")
    listings.listings_profile(table, crawl.state).write.mode("overwrite").parquet(f"{out_dir}/profile")
    valid_urls = crawl.validation.where(F.col("reason").isNull()).select(F.col("url").alias("item_url"))
    listings.crawl_counts(crawl.chain, crawl.chain_cards, valid_urls).write.mode(
        "overwrite").parquet(f"{out_dir}/counts")
    listings.listings_preview(table).write.mode("overwrite").parquet(f"{out_dir}/preview")
    return table


def listing_points(spark: SparkSession, tables_dir: str, pattern: str = FULL_NUMBER) -> DataFrame:
    """Each listing's coordinate strings parsed into a checked point."""
    table = Crawl(spark, tables_dir).listing_table
    return checked_point(table.select(
        "item_url", F.col("attrs")["lat"].alias("lat_text"), F.col("attrs")["lon"].alias("lon_text")
    ), pattern)


def merge_into_state(spark: SparkSession, state_path: str, incoming: DataFrame) -> DataFrame:
    """Merge observations (or another state) into the stored state table.

    The stored table at ``state_path`` is updated as a new version: a cell
    changes only when the incoming write is newer by (fetched_at,
    snapshot_id); new listings and keys are added; nothing is deleted.
    Merging the same batch again yields an equal table.
    """
    table = VersionedTable(spark, state_path)
    current = table.read()
    if current is None:
        merged = attributes.latest_write(incoming)
    else:
        merged = attributes.upsert_state(current, incoming)
    table.write_version(merged)
    return table.read()


def listings_upsert_batch(spark: SparkSession, tables_dir: str, cutoff: int, state_path: str | None = None) -> DataFrame:
    """Build the stored state from snapshots up to ``cutoff`` and merge the rest in.

    Which URLs are listing pages is judged over the whole crawl.  The result
    equals the attribute state over the whole table for any cutoff.
    """
    crawl = Crawl(spark, tables_dir)
    obs = crawl.observations
    state_path = state_path or new_run_path(spark, "listing_state")
    merge_into_state(spark, state_path, obs.where(F.col("snapshot_id") <= cutoff))
    return merge_into_state(spark, state_path, obs.where(F.col("snapshot_id") > cutoff))


def listings_for_search(spark: SparkSession, tables_dir: str, start_url: str, out_dir: str | None = None) -> DataFrame:
    """The listings shown by one search's result pages, with their attributes.

    ``start_url`` need not be a saved search.  The wide CSV, column profile,
    preview and count are written under ``out_dir``, as for the full table.
    """
    crawl = Crawl(spark, tables_dir, start_urls=(start_url,))
    out_dir = out_dir or new_run_path(spark, "listings_for_search")
    sightings = crawl.listing_cards
    first = F.min(F.struct("page_no", "card_pos"))
    latest = F.min_by(F.struct("title", "price", "address", "date"), F.struct(
        -F.unix_micros("page_fetched_at"), -F.col("page_snapshot_id"), "card_pos", "page_no"))
    cards = sightings.groupBy("item_url").agg(first.alias("first"), latest.alias("card"))
    attrs = crawl.state.groupBy("item_url").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("attrs"))
    cards.join(attrs, "item_url").select(
        "item_url", "first.*", "card.*", "attrs").write.parquet(f"{out_dir}/listings")
    table = spark.read.parquet(f"{out_dir}/listings")
    named = table.withColumn("base_url", F.lit(start_url))
    write_listings_csv(listings.listings_wide_all_keys(named, crawl.key_catalog), f"{out_dir}/csv")
    listings.listings_profile(named, crawl.state).write.parquet(f"{out_dir}/profile")
    table.orderBy("page_no", "card_pos").limit(5).write.parquet(f"{out_dir}/preview")
    table.agg(F.count("*").alias("listings")).write.parquet(f"{out_dir}/count")
    return table


def search_page_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the latest snapshot of every result page when the crawl ended."""
    crawl = Crawl(spark, tables_dir)
    fetched = crawl.raw_snapshots.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    # One row: the end of the crawl.
    end = crawl.raw_snapshots.agg(F.max("fetched_at").alias("end_at"))
    age = F.floor((F.unix_micros("end_at") - F.unix_micros("fetched_at")) / 1_000_000).cast("bigint")
    return crawl.chain.join(fetched, "url", "left").crossJoin(F.broadcast(end)).select(
        "base_url", "page_no", "url", "fetched_at", age.alias("age_seconds"))


def crawl_fetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result pages and listing pages that an interrupted crawl still has to fetch.

    A result page is due while its latest snapshot is missing or shows no
    card, a listing page until one of its snapshots was valid.
    """
    crawl = Crawl(spark, tables_dir)
    searches = F.countDistinct("base_url").alias("searches")
    pages = crawl.chain.where(F.col("stop_reason").isin("missing_page", "no_cards")).groupBy("url").agg(searches)
    unread = crawl.url_status.where("status <> 'ok'").select("item_url")
    items = crawl.listing_cards.groupBy("item_url").agg(searches).join(unread, "item_url")
    due = pages.withColumn("kind", F.lit("result_page")).unionByName(
        items.withColumnRenamed("item_url", "url").withColumn("kind", F.lit("listing_page")))
    return due.join(snapshots.latest_fetches(crawl.raw_snapshots), "url", "left").select(
        "url", "kind", "searches", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status", "last_fetched_at")


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices each listing was shown at across all fetches of its result pages."""
    crawl = Crawl(spark, tables_dir)
    return listings.listing_price_history(crawl.chain, crawl.parsed)


def listing_online_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each listing stayed on the market: its periods online and their removals."""
    crawl = Crawl(spark, tables_dir)
    return market.online_periods(market.listing_events(crawl.details, crawl.chain, crawl.parsed, crawl.listing_cards))
