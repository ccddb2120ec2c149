"""Listing-level operators: the listings table, its wide form, profile,
preview and key catalog, and the per-card and per-search reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .cards import page_cards, with_item_urls

CARD_FIELDS = ["title", "price", "address", "date"]
LISTING_COLUMNS = ["item_url", "base_url", "page_no", "card_pos"] + CARD_FIELDS


def earliest_sighting(cards: DataFrame) -> DataFrame:
    """Per item_url: smallest (base_url, page_no, card_pos) among its sightings."""
    first = cards.groupBy("item_url").agg(F.min(F.struct("base_url", "page_no", "card_pos")).alias("s"))
    return first.select("item_url", "s.base_url", "s.page_no", "s.card_pos")


def latest_card_fields(cards: DataFrame) -> DataFrame:
    """Per item_url: card fields of the sighting on the most recently fetched
    page (greatest fetched_at, snapshot_id; ties to the smallest card_pos),
    the number of sightings and of distinct searches."""
    order = F.struct("page_fetched_at", "page_snapshot_id", (-F.col("card_pos")).alias("neg_pos"))
    agg = cards.groupBy("item_url").agg(
        F.max_by(F.struct(*CARD_FIELDS), order).alias("c"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("base_url").alias("searches"),
    )
    return agg.select("item_url", *[F.col(f"c.{f}").alias(f) for f in CARD_FIELDS], "sightings", "searches")


def attrs_map(state: DataFrame) -> DataFrame:
    """Per item_url: its attribute state as a map (values may be null).

    A listing's group holds one row per key, so it stays small however often
    the listing was revisited.
    """
    return state.groupBy("item_url").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("attrs")
    )


def listing_table(cards: DataFrame, state: DataFrame) -> DataFrame:
    """One row per listing URL that has attribute state: earliest sighting,
    latest card fields and the attribute map."""
    attrs = attrs_map(state)
    return (
        earliest_sighting(cards)
        .join(latest_card_fields(cards).drop("sightings", "searches"), "item_url")
        .join(attrs, "item_url")
        .select(*LISTING_COLUMNS, "attrs")
    )


def attribute_key_catalog(observations: DataFrame, state: DataFrame) -> DataFrame:
    """Every key with its listing counts, first sighting and case collisions."""
    counts = state.groupBy("key").agg(
        F.countDistinct("item_url").alias("listings"),
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("item_url"))).alias("non_null"),
    )
    first = observations.groupBy("key").agg(F.min(F.struct("fetched_at", "snapshot_id", "pos")).alias("f"))
    folded = counts.groupBy(F.lower("key").alias("_lk")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.join(first, "key")
        .join(folded, F.lower(counts["key"]) == folded["_lk"])
        .select(
            "key", "listings", "non_null",
            F.col("f.fetched_at").alias("first_seen_at"),
            F.col("f.snapshot_id").alias("first_snapshot_id"),
            F.col("f.pos").alias("first_pos"),
            (F.col("_n") > 1).alias("collides_case"),
        )
    )


def ordered_keys(catalog: DataFrame) -> list[str]:
    """Attribute keys in the order the wide table adds columns.

    This collects the key names only (one short string per distinct key),
    which is the column list of the wide table, never listing data.
    """
    rows = catalog.select("key", "first_seen_at", "first_snapshot_id", "first_pos").collect()
    rows.sort(key=lambda r: (r["first_seen_at"], r["first_snapshot_id"], r["first_pos"], r["key"]))
    return [r["key"] for r in rows]


def wide_column_names(keys: list[str], reserved: list[str]) -> list[str]:
    """Output names for attribute columns: the key itself, or the key with a
    numeric suffix when it would clash (case-insensitively, as Spark's file
    writers compare names) with a card column or an earlier key."""
    taken = {r.lower() for r in reserved}
    names = []
    for key in keys:
        name, n = key, 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        names.append(name)
    return names


def pivot_attributes(listings: DataFrame, keys: list[str], names: list[str] | None = None,
                     base_columns: list[str] | None = None) -> DataFrame:
    """One column per requested key, read from the attrs map (null if absent)."""
    base_columns = LISTING_COLUMNS if base_columns is None else base_columns
    names = keys if names is None else names
    attr_cols = [F.col("attrs")[F.lit(k)].alias(n) for k, n in zip(keys, names)]
    return listings.select(*base_columns, *attr_cols)


def listings_wide_all_keys(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = ordered_keys(catalog)
    return pivot_attributes(listings, keys, wide_column_names(keys, LISTING_COLUMNS))


FIXED_KEYS = {
    # Attribute keys of the site as labelled on detail pages, with output names.
    "Общая площадь": "area",
    "Этаж": "floor",
    "Тип здания": "building_type",
    "lat": "lat",
    "lon": "lon",
}


def listings_wide_fixed_keys(state: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """One row per listing in the state, one column per requested key."""
    keys = FIXED_KEYS if keys is None else keys
    attrs = attrs_map(state)
    return pivot_attributes(attrs, list(keys), list(keys.values()), ["item_url"])


def listings_profile(listings: DataFrame, state: DataFrame) -> DataFrame:
    """Row count and per-column non-null count of the wide listings table."""
    base = listings.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(c) for c in LISTING_COLUMNS],
    )
    base_long = base.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("non_null")) for c in LISTING_COLUMNS])).alias("p"),
    ).select(F.col("p.column").alias("column"), F.col("p.non_null").alias("non_null"), F.col("_rows").alias("rows"))
    in_table = state.join(listings.select("item_url"), "item_url", "left_semi")
    keys = in_table.groupBy("key").agg(F.count("value").alias("non_null"))
    # The listing count is a one-row table, attached with a broadcast equi-join.
    rows = listings.agg(F.count(F.lit(1)).alias("rows")).withColumn("_one", F.lit(1))
    key_long = keys.withColumn("_one", F.lit(1)).join(F.broadcast(rows), "_one").select(
        F.col("key").alias("column"), "non_null", "rows"
    )
    return base_long.unionByName(key_long)


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, type and non-null count of every column of any table.

    One aggregation pass computes all counts; the result has one row per
    column (column, type, non_null, rows).
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col("`" + c.replace("`", "``") + "`")).alias(f"_c{i}") for i, c in enumerate(names)],
    )
    types = {c: df.schema[c].dataType.simpleString() for c in names}
    entries = [
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(f"_c{i}").alias("non_null"))
        for i, c in enumerate(names)
    ]
    return counts.select("_rows", F.explode(F.array(*entries)).alias("p")).select(
        F.col("p.column").alias("column"), F.col("p.type").alias("type"),
        F.col("p.non_null").alias("non_null"), F.col("_rows").alias("rows"),
    )


def listings_preview(listings: DataFrame, n: int = 5) -> DataFrame:
    """First n listings by earliest sighting (a top-n report)."""
    return listings.orderBy("base_url", "page_no", "card_pos").limit(n).select(*LISTING_COLUMNS)


def repeated_cards(cards: DataFrame) -> DataFrame:
    """Listing URLs with two or more sightings and where they appeared."""
    agg = cards.groupBy("item_url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("base_url", "page_no").alias("pages"),
        F.countDistinct("base_url").alias("searches"),
        F.min(F.struct("base_url", "page_no", "card_pos")).alias("f"),
    )
    return agg.where("sightings >= 2").select(
        "item_url", "sightings", "pages", "searches",
        F.col("f.base_url").alias("first_base_url"), F.col("f.page_no").alias("first_page_no"),
        F.col("f.card_pos").alias("first_card_pos"),
    )


def cards_with_details(cards: DataFrame, validation: DataFrame) -> DataFrame:
    """Per listed URL: its card rows, detail snapshots, valid ones and status."""
    per_url = cards.groupBy("item_url").agg(F.count(F.lit(1)).alias("n_cards"))
    snaps = validation.groupBy(F.col("url").alias("item_url")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
    )
    joined = per_url.join(snaps, "item_url", "left").fillna(0, ["n_snapshots", "n_valid"])
    status = F.when(F.col("n_snapshots") == 0, "no_snapshot").when(F.col("n_valid") == 0, "invalid").otherwise("ok")
    return joined.select(
        "item_url", "n_cards", F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
        F.col("n_valid").cast("bigint").alias("n_valid"), status.alias("status"),
    )


def search_detail_coverage(cards: DataFrame, url_status: DataFrame) -> DataFrame:
    """Per search: distinct listing URLs by detail lookup outcome."""
    pairs = cards.select("base_url", "item_url").distinct().join(url_status.select("item_url", "status"), "item_url")
    return pairs.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "no_snapshot").alias("no_snapshot"),
    )


def crawl_counts(chain: DataFrame, chain_cards: DataFrame, valid_urls: DataFrame) -> DataFrame:
    """Per search: pages walked, cards found, cards kept, cards with a valid
    detail page, and the chain's stop reason.

    ``chain_cards`` holds every card element of the chain pages (valid or
    not, with its reason); ``valid_urls`` the listing URLs with at least one
    valid detail snapshot.
    """
    pages = chain.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max_by("stop_reason", "page_no").alias("stop_reason"),
    )
    ok_urls = valid_urls.select("item_url").distinct().withColumn("_ok", F.lit(True))
    flagged = chain_cards.select("base_url", "reason", "item_url").join(ok_urls, "item_url", "left")
    valid = F.col("reason").isNull()
    found = flagged.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("cards_found"),
        F.count_if(valid).alias("cards_valid"),
        F.count_if(valid & F.col("_ok").isNotNull()).alias("details_valid"),
    )
    return pages.join(found, "base_url", "left").select(
        "base_url", "pages",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cards_found", "cards_valid", "details_valid")],
        "stop_reason",
    )


def approx_distinct(col: str, lg_k: int = 14) -> F.Column:
    """Mergeable HLL sketch estimate of the distinct values of ``col``.

    The sketch keeps exact coupon lists while a group is small, so small
    counts come out exact; with 2**14 buckets the relative standard error of
    large counts is below one percent.  Sketches merge map-side, so no
    distinct values are shuffled.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_listings_per_search(cards: DataFrame) -> DataFrame:
    """Estimated distinct listing URLs shown by each search's result pages."""
    return cards.groupBy("base_url").agg(approx_distinct("item_url").alias("approx_urls"))


def shown_cards(chain: DataFrame, parsed: DataFrame) -> DataFrame:
    """Valid cards on all snapshots of the chain pages, not only the latest ones."""
    pages = chain.select("base_url", "url").distinct()
    # Stored URLs and copies collapsed by id let Spark split a page that was fetched very often.
    urls = cut_lineage(pages.select("url").distinct())
    snaps = parsed.join(urls, "url", "left_semi").dropDuplicates(["snapshot_id"])
    return with_item_urls(page_cards(snaps).join(pages, "url")).where(F.col("reason").isNull())


def listing_price_history(chain: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every price a listing was shown at on its search's result pages.

    Reads all snapshots of the chain pages, so price changes between fetches
    of a result page are kept.  One row per (item_url, price) with the first
    and last fetch showing it and the number of snapshots showing it; an
    aggregation, combined map-side.
    """
    return shown_cards(chain, parsed).groupBy("item_url", "price").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.countDistinct("snapshot_id").alias("snapshots"),
    )
