"""Incremental processing of arriving page snapshots (Structured Streaming).

``CrawlStream`` reads the snapshot table as a file stream and, in each
micro-batch (``foreachBatch``):

parses the batch's pages once and appends the parsed rows and the attribute
observations to two logs, each batch in its own folder named by batch id (a
batch replayed after a failure rewrites the same folder, so progress is
exactly once across stops and restarts).

Compaction folds the log batches not yet covered into the latest-page table
(per URL the snapshot with the greatest (fetched_at, snapshot_id)) and the
attribute state of every URL (last write wins by (fetched_at, snapshot_id)),
each stored as numbered versions.  A batch costs the batch; compaction costs
the state plus the new batches.  Which URLs are listings depends on result
pages that may arrive after the detail pages, so the listing filter (chains
from the saved searches, their cards) is applied when the outputs are read:
a detail snapshot that arrived early counts as soon as its result page does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..layout import DEFAULT_LAYOUT, Layout
from ..operators import attributes, cards, details, pagination, snapshots
from ..functions.urls import resolve_links
from ..sources.tables import seeds
from ..storage import VersionedTable, _fs

PAGE_COLUMNS = ["url", "snapshot_id", "fetched_at", "html_null", "n_cards", "next_href", "cards"]
OBSERVATIONS = "item_url string, key string, value string, fetched_at timestamp, snapshot_id bigint"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for a table stored as a folder or as one file.

    A single file is addressed through a glob that matches only itself,
    since file streams list folders.
    """
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAGE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


class CrawlStream:
    def __init__(self, spark: SparkSession, work_dir: str, saved_searches: DataFrame,
                 layout: Layout = DEFAULT_LAYOUT, max_pages: int = pagination.DEFAULT_MAX_PAGES):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.searches = seeds(saved_searches)
        self.layout = layout
        self.max_pages = max_pages
        self.pages = VersionedTable(spark, f"{self.work_dir}/pages")
        self.state = VersionedTable(spark, f"{self.work_dir}/state")

    # -- per batch: append only --------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the batch once and append it to the page and observation logs.

        Each batch writes only its own folder (overwritten if the batch is
        replayed after a failure), so the cost of a batch is the batch.
        """
        parsed_path = f"{self.work_dir}/parsed/batch={batch_id}"
        snapshots.parse_snapshots(batch, self.layout).write.mode("overwrite").parquet(parsed_path)
        parsed = self.spark.read.parquet(parsed_path)
        obs = attributes.attribute_observations(details.valid_details(parsed)).drop("pos")
        obs.write.mode("overwrite").parquet(f"{self.work_dir}/observations/batch={batch_id}")

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, resuming from the checkpoint,
        then compact the logs into the latest-page and state tables."""
        stream = read_snapshot_stream(self.spark, source_path, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.compact()

    # -- compaction ---------------------------------------------------------
    def _batches(self, log: str) -> list[int]:
        fs, jpath = _fs(self.spark, f"{self.work_dir}/{log}")
        if not fs.exists(jpath):
            return []
        out = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("batch=") and name[6:].isdigit():
                out.append(int(name[6:]))
        return sorted(out)

    def _log_after(self, log: str, schema, after: int) -> DataFrame | None:
        newer = [b for b in self._batches(log) if b >= after]
        if not newer:
            return None
        paths = [f"{self.work_dir}/{log}/batch={b}" for b in newer]
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self) -> None:
        """Fold log batches newer than the stored tables into new versions.

        Version v of a table covers log batches 0 .. v-1.  Folding is the same
        last-write-wins merge as the batch jobs, so compacting twice, or after
        a replayed batch, gives the same tables.
        """
        batches = self._batches("parsed")
        if not batches:
            return
        target = batches[-1] + 1
        page_version = self.pages.current_version() or 0
        if page_version < target:
            new_pages = self._log_after("parsed", schemas.PARSED_SNAPSHOTS, page_version)
            pages = new_pages.select(*PAGE_COLUMNS)
            if page_version:
                pages = self.pages.read().unionByName(pages)
            self.pages.write_version(cards.latest_pages(pages.dropDuplicates(["snapshot_id"])), target)
        state_version = self.state.current_version() or 0
        if state_version < target:
            new_obs = self._log_after("observations", OBSERVATIONS, state_version)
            current = self.state.read() if state_version else None
            if new_obs is None:
                merged = current
            elif current is None:
                merged = attributes.latest_write(new_obs)
            else:
                merged = attributes.upsert_state(current, new_obs)
            if merged is not None:
                self.state.write_version(merged, target)

    # -- outputs ------------------------------------------------------------
    def _parsed(self) -> DataFrame:
        if not self._batches("parsed"):
            return self.spark.createDataFrame([], schemas.PARSED_SNAPSHOTS)
        return self.spark.read.schema(schemas.PARSED_SNAPSHOTS).parquet(f"{self.work_dir}/parsed").drop("batch")

    def latest_pages(self) -> DataFrame:
        """Latest page of every URL; empty before the first file has arrived."""
        pages = self.pages.read()
        return self._parsed().select(*PAGE_COLUMNS) if pages is None else pages

    def listing_urls(self) -> DataFrame:
        pages = self.latest_pages()
        links = pages.select(
            "url", "snapshot_id", "html_null", "n_cards",
            resolve_links(F.col("url"), F.col("next_href")).alias("next_url"),
        )
        chain = pagination.follow_pagination(self.searches, links, self.max_pages)
        # Spark would judge the stored cards by the size of their packed files and
        # broadcast them, which takes the cards of all pages to the driver.
        on_chain = chain.select("base_url", "url").join(cards.page_cards(pages).hint("merge"), "url")
        return cards.with_item_urls(on_chain).where(F.col("reason").isNull()).select("item_url").distinct()

    def listing_state(self) -> DataFrame:
        """Attribute state of every listing seen so far."""
        urls = self.listing_urls()
        state = self.state.read()
        if state is None:
            state = self.spark.createDataFrame([], OBSERVATIONS)
        return state.join(urls, "item_url", "left_semi").select(attributes.STATE_COLUMNS)

    def detail_validation(self) -> DataFrame:
        """Validation of every detail snapshot seen so far (replays once)."""
        return details.detail_page_validation(details.detail_snapshots(self._parsed(), self.listing_urls()))

    def valid_cards(self) -> DataFrame:
        """Valid cards of the latest snapshot of every URL seen so far."""
        return cards.page_cards(self.latest_pages()).where(F.col("reason").isNull()).select(
            "url", "card_pos", "title", "price", "address", "href", "date"
        )
