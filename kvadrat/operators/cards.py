"""Result-page operators over the parsed page table: card extraction and
validation, acceptance of result pages, and next-page links.

Result pages are always read from the latest snapshot of their URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..functions.urls import resolve_links


def latest_pages(parsed: DataFrame, only: F.Column | None = None) -> DataFrame:
    """Parsed rows of the latest snapshot (greatest fetched_at, snapshot_id) per URL.

    The latest key is chosen over all snapshots; ``only`` then limits which
    rows are fetched (e.g. pages with cards), before the join, so the
    shuffle carries only those.  Replayed copies of a latest snapshot
    collapse after the semi-join, which already clusters rows by snapshot_id.
    """
    keys = parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("k"))
    rows = parsed if only is None else parsed.where(only)
    latest = rows.join(keys.select(F.col("k.snapshot_id").alias("snapshot_id")), "snapshot_id", "left_semi")
    return latest.dropDuplicates(["snapshot_id"])


def result_pages_with_cards(parsed: DataFrame) -> DataFrame:
    """Every URL with its latest snapshot's card count and acceptance."""
    return latest_pages(parsed).select(
        "url", "snapshot_id", F.col("n_cards").cast("int").alias("n_cards"),
        (F.col("n_cards") > 0).alias("accepted"),
    )


def card_reason() -> F.Column:
    return (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("price").isNull(), "no_price")
        .when(F.col("address").isNull(), "no_address")
        .when(F.col("href").isNull(), "no_link")
        .when(F.col("date").isNull(), "no_date")
    )


def page_cards(pages: DataFrame) -> DataFrame:
    """One row per card element of the given pages, fields cleaned, with a reason.

    title, address and date are stripped of Unicode whitespace; price and
    href stay exactly as written.
    """
    exploded = pages.select("snapshot_id", "url", "fetched_at", F.posexplode("cards").alias("pos", "card"))
    return exploded.select(
        "snapshot_id", "url", "fetched_at",
        (F.col("pos") + 1).cast("int").alias("card_pos"),
        strip_space(F.col("card.title")).alias("title"),
        F.col("card.price").alias("price"),
        strip_space(F.col("card.address")).alias("address"),
        F.col("card.href").alias("href"),
        strip_space(F.col("card.date")).alias("date"),
    ).withColumn("reason", card_reason())


def with_item_urls(cards: DataFrame) -> DataFrame:
    """Add item_url, the card's link made absolute against its search's base_url.

    A card whose link cannot be resolved is rejected as ``bad_link``.
    """
    resolved = cards.withColumn("item_url", resolve_links(F.col("base_url"), F.col("href")))
    bad = F.col("reason").isNull() & F.col("item_url").isNull()
    return resolved.withColumn("reason", F.when(bad, "bad_link").otherwise(F.col("reason")))


def card_validation(parsed: DataFrame) -> DataFrame:
    """Cards of every URL's latest snapshot with their rejection reason."""
    return page_cards(latest_pages(parsed, F.col("n_cards") > 0)).select(
        "url", "card_pos", "title", "price", "address", "href", "date", "reason"
    )


def page_links(parsed: DataFrame) -> DataFrame:
    """Per URL: latest snapshot's html state, card count and absolute next link."""
    latest = latest_pages(parsed)
    return latest.select(
        "url", "snapshot_id", "html_null", "n_cards",
        resolve_links(F.col("url"), F.col("next_href")).alias("next_url"),
    )


def next_page_links(parsed: DataFrame) -> DataFrame:
    """Next-page link of every result page (latest snapshot with cards)."""
    return page_links(parsed).where(F.col("n_cards") > 0).select("url", "next_url")
