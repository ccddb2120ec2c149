"""The listings side of the engine as one object of lazily built tables.

``Crawl(spark, tables_dir)`` exposes every intermediate table of the
listings pipeline (parsed pages, links, chains, cards, detail validation,
observations, attribute state ...).  Each is defined once, built on first
use and shared by every job that needs it, so a report never re-derives
what another one already declared.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import attributes, cards, details, listings, pagination, snapshots
from ..sources.tables import read_saved_searches, read_snapshots, seeds, table_path
from ..storage import source_fingerprint, stored


class Crawl:
    def __init__(self, spark: SparkSession, tables_dir: str, layout: Layout = DEFAULT_LAYOUT,
                 max_pages: int = pagination.DEFAULT_MAX_PAGES, start_urls: tuple[str, ...] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.layout = layout
        self.max_pages = max_pages
        self.start_urls = start_urls

    @cached_property
    def _key(self) -> str:
        """Version key of the crawl's inputs and settings for stored tables."""
        files = source_fingerprint(
            self.spark,
            table_path(self.tables_dir, "page_snapshots"),
            table_path(self.tables_dir, "saved_searches"),
        )
        settings = hashlib.sha256(f"{self.layout!r}|{self.max_pages}|{self.start_urls}".encode()).hexdigest()[:12]
        return f"{files}-{settings}"

    def _stored(self, name: str, build) -> DataFrame:
        return stored(self.spark, name, self._key, build)

    # -- inputs -------------------------------------------------------------
    @cached_property
    def raw_snapshots(self) -> DataFrame:
        return read_snapshots(self.spark, self.tables_dir)

    @cached_property
    def parsed(self) -> DataFrame:
        return snapshots.parsed_snapshots(self.spark, self.tables_dir, self.layout)

    @cached_property
    def searches(self) -> DataFrame:
        """The searches to walk: the saved ones, or the start URLs given instead."""
        if self.start_urls is not None:
            return self.spark.createDataFrame([(u,) for u in self.start_urls], "base_url string")
        return seeds(read_saved_searches(self.spark, self.tables_dir))

    # -- result pages -------------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return cards.page_links(self.parsed)

    @cached_property
    def chain(self) -> DataFrame:
        return self._stored("chains", lambda: pagination.follow_pagination(self.searches, self.links, self.max_pages))

    @cached_property
    def chain_cards(self) -> DataFrame:
        """Every card on every chain page (latest snapshot), valid or not."""
        return self._stored("chain_cards", self._chain_cards)

    def _chain_cards(self) -> DataFrame:
        latest = cards.latest_pages(self.parsed, F.col("n_cards") > 0)
        page_cards = cards.page_cards(latest).withColumnRenamed("fetched_at", "page_fetched_at")
        on_chain = self.chain.select("base_url", "page_no", "url").join(page_cards, "url")
        return cards.with_item_urls(on_chain).select(
            "base_url", "page_no", "card_pos", "title", "price", "address", "href", "date", "reason", "item_url",
            F.col("page_fetched_at"), F.col("snapshot_id").alias("page_snapshot_id"),
        )

    @cached_property
    def listing_cards(self) -> DataFrame:
        return self.chain_cards.where(F.col("reason").isNull()).drop("reason", "href")

    @cached_property
    def rejected_cards(self) -> DataFrame:
        return self.chain_cards.where(F.col("reason").isNotNull())

    # -- detail pages -------------------------------------------------------
    @cached_property
    def details(self) -> DataFrame:
        return details.detail_snapshots(self.parsed, self.listing_cards.select("item_url"))

    @cached_property
    def valid(self) -> DataFrame:
        return details.valid_details(self.details)

    @cached_property
    def validation(self) -> DataFrame:
        return self._stored("detail_validation", lambda: details.detail_page_validation(self.details))

    @cached_property
    def observations(self) -> DataFrame:
        return self._stored("observations", lambda: attributes.attribute_observations(self.valid))

    @cached_property
    def state(self) -> DataFrame:
        return self._stored("attribute_state", lambda: attributes.latest_write(self.observations))

    # -- listings -----------------------------------------------------------
    @cached_property
    def url_status(self) -> DataFrame:
        return listings.cards_with_details(self.listing_cards, self.validation)

    @cached_property
    def listing_table(self) -> DataFrame:
        return listings.listing_table(self.listing_cards, self.state)

    @cached_property
    def key_catalog(self) -> DataFrame:
        return listings.attribute_key_catalog(self.observations, self.state)
