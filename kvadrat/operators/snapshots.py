"""Snapshot-level operators: latest snapshot per URL, ingest validation and
the single parse of every saved page.

The crawl's page table is the largest input and its ``html`` column is most
of its bytes.  Operators here read ``html`` only where they must: the latest
snapshot keys and the ingest checks prune it at the scan, and the parse turns
it into compact fields exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .. import schemas
from ..functions.page_fields import extract_page
from ..layout import DEFAULT_LAYOUT, Layout
from ..session import cut_lineage, ship_package
from ..sources.tables import read_snapshots, table_path
from ..storage import source_fingerprint, stored
from .ordering import prior_max

#: Session setting: deal pages out over so many tasks before parsing.  Unset, they stay where they are read.
PARSE_PARTITIONS = "kvadrat.parse.partitions"
#: Pages whose fields a task holds in Python at once.
PAGES_AT_ONCE = 100
LATE_AFTER = "INTERVAL 24 HOURS"
# Empty or only Unicode whitespace; anchored, so a page body is scanned once.
BLANK = r"(?U)\A\s*\z"


def latest_fetches(snapshots: DataFrame) -> DataFrame:
    """Per URL: attempts (distinct snapshots), last_status and last_fetched_at.

    Reads no page body.  ``max`` of a struct and the distinct count both
    aggregate map-side, so a URL holding a large share of all rows is combined
    before the shuffle.
    """
    # Latest = greatest (fetched_at, snapshot_id); replayed copies tie exactly.
    latest = F.max(F.struct("fetched_at", "snapshot_id", "status")).alias("latest")
    return snapshots.groupBy("url").agg(latest, F.countDistinct("snapshot_id").alias("attempts")).select(
        "url", "attempts", F.col("latest.status").alias("last_status"), F.col("latest.fetched_at").alias("last_fetched_at"))


def _places(snapshots: DataFrame, *columns: str) -> DataFrame:
    """The columns with each stored row's place: its file and its number there.

    Replayed copies differ in nothing else, so the place is what picks one of
    them without comparing page bodies.  ``snapshots`` is read from Parquet.
    """
    return snapshots.select(
        *columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def latest_snapshot_per_url(snapshots: DataFrame) -> DataFrame:
    """One row per URL with its latest snapshot's columns and n_snapshots.

    One stored row per URL is chosen from the narrow columns alone.  The page
    bodies then meet the chosen places in a join, which Spark plans by the
    size of the stored key table, and pass no aggregation.
    """
    chosen = _places(snapshots, "url", "snapshot_id", "fetched_at").groupBy("url").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "file", "row")).alias("latest"),
        F.countDistinct("snapshot_id").alias("n_snapshots"),
    )
    keys = cut_lineage(chosen.select("latest.file", "latest.row", "n_snapshots"))
    rows = _places(snapshots, "url", "snapshot_id", "fetched_at", "status", "html")
    return rows.join(keys, ["file", "row"]).drop("file", "row")


def without_replays(snapshots: DataFrame, rows: F.Column | None = None) -> DataFrame:
    """The snapshots that ``rows`` keeps (a condition, default all), each snapshot_id once.

    Surplus copies are found from the ids and places alone and taken out by an
    anti-join, so no page body is grouped or sorted to compare copies.
    """
    ids = _places(snapshots, "snapshot_id")
    kept = ids.groupBy("snapshot_id").agg(F.min(F.struct("file", "row")).alias("first"), F.count("*").alias("n"))
    repeated = kept.where("n > 1").select(F.col("snapshot_id").alias("id"), "first")
    surplus = cut_lineage(ids.join(repeated, F.col("snapshot_id").eqNullSafe(F.col("id"))).where(
        F.struct("file", "row") != F.col("first")).select("file", "row"))
    columns = snapshots.columns
    wanted = snapshots if rows is None else snapshots.where(rows)
    return _places(wanted, *columns).join(surplus, ["file", "row"], "left_anti").select(*columns)


def usable_row() -> F.Column:
    """Row-level usability: html present, not blank, status below 400."""
    blank = F.col("html").rlike(BLANK)
    return F.col("html").isNotNull() & ~blank & F.coalesce(F.col("status") < 400, F.lit(True))


def snapshot_checks(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id with its usability reason and replay count.

    The html checks are evaluated before the aggregation so the page body is
    never shuffled.
    """
    flagged = snapshots.select(
        "snapshot_id", "url", "fetched_at", "status",
        F.col("html").isNull().alias("html_null"),
        F.coalesce(F.col("html").rlike(BLANK), F.lit(False)).alias("html_blank"),
    )
    per_id = flagged.groupBy("snapshot_id").agg(
        F.first("url").alias("url"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("status").alias("status"),
        F.first("html_null").alias("html_null"),
        F.first("html_blank").alias("html_blank"),
        (F.count(F.lit(1)) - 1).alias("replays"),
    )
    reason = (
        F.when(F.col("html_null"), "no_page")
        .when(F.col("html_blank"), "empty_page")
        .when(F.col("status") >= 400, "http_error")
    )
    return per_id.withColumn("reason", reason)


def snapshot_ingest_validation(snapshots: DataFrame) -> DataFrame:
    """Usability reason, replay count and lateness of every snapshot."""
    checked = snapshot_checks(snapshots)
    with_prior = prior_max(checked, "snapshot_id", "fetched_at", "prior_max_fetched")
    late = F.coalesce(F.col("prior_max_fetched") > F.col("fetched_at") + F.expr(LATE_AFTER), F.lit(False))
    return with_prior.select(
        "snapshot_id", "url", "fetched_at", "status", "reason",
        F.col("replays").cast("bigint").alias("replays"), late.alias("late"),
    )


def parsed_batches(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """The pages' fields, ``PAGES_AT_ONCE`` pages at a time: a batch can hold thousands, and fields take more room in Python."""
    arrow_out = to_arrow_schema(schemas.PARSED_SNAPSHOTS)
    fields_schema = to_arrow_schema(schemas.PAGE_FIELDS)
    n_pass = 4  # snapshot_id, url, fetched_at, status pass through unchanged
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            htmls = pages.column(4).to_pylist()
            parsed = [extract_page(h, layout) for h in htmls]
            fields = pa.RecordBatch.from_pylist(parsed, schema=fields_schema)
            html_null = pa.array([h is None for h in htmls], pa.bool_())
            html_blank = pa.array([h is not None and not h.strip() for h in htmls], pa.bool_())
            cols = [pages.column(i).cast(arrow_out.field(i).type) for i in range(n_pass)]
            cols += [html_null, html_blank] + list(fields.columns)
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_out)


def parse_snapshots(snapshots: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse every saved page once into the fields of ``schemas.PAGE_FIELDS``.

    Runs as ``mapInArrow``: each task parses its own pages in Arrow batches
    with no shuffle of the page bodies.  Replayed copies are identical and are
    kept here; consumers collapse them on the subsets they read (latest pages,
    detail pages), inside shuffles they need anyway, so the full parsed table
    is never shuffled.
    """
    spark = snapshots.sparkSession
    ship_package(spark)
    src = snapshots.select("snapshot_id", "url", "fetched_at", "status", "html")
    # Parsing is CPU-bound per page.  A large crawl is read in many splits; a
    # session over tables of one row group can ask for the pages to be dealt out.
    if parts := spark.conf.get(PARSE_PARTITIONS, None):
        src = src.repartition(int(parts))
    return src.mapInArrow(lambda batches: parsed_batches(batches, layout), schemas.PARSED_SNAPSHOTS)


def parsed_snapshots(spark: SparkSession, tables_dir: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The parsed page table for ``tables_dir``, parsed once and then reused.

    Stored in the shared work folder under a key made from the input files
    and the layout, so a changed crawl or layout is parsed afresh.
    """
    path = table_path(tables_dir, "page_snapshots")
    key = source_fingerprint(spark, path) + "-" + hashlib.sha256(repr(layout).encode()).hexdigest()[:12]
    return stored(spark, "parsed_snapshots", key, lambda: parse_snapshots(read_snapshots(spark, tables_dir), layout))
