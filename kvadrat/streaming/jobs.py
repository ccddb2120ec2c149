"""Streaming jobs: each takes (spark, tables_dir), reads its input table as a
stream to the end, and returns the final result table.

Each call works in a fresh folder of the shared work area (checkpoint and
stored tables).  ``run_*`` functions take explicit folders so that a stream
can be stopped and resumed from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import locations, snapshots, spatial
from ..plans.network import Network
from ..session import new_run_path
from ..sources.tables import read_saved_searches, table_path
from ..storage import exists
from .crawl_stream import CrawlStream, read_snapshot_stream, stream_source_path


def crawl_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                 source_path: str | None = None, max_files_per_trigger: int | None = None) -> CrawlStream:
    """Run (or resume) the incremental crawl job and return its handle."""
    work_dir = work_dir or new_run_path(spark, "crawl_stream")
    stream = CrawlStream(spark, work_dir, read_saved_searches(spark, tables_dir))
    stream.run(source_path or table_path(tables_dir, "page_snapshots"), max_files_per_trigger)
    return stream


def accumulate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing attribute state kept by the incremental crawl job."""
    return crawl_stream(spark, tables_dir).listing_state()


def card_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards of each URL's latest snapshot, kept up to date by the stream."""
    return crawl_stream(spark, tables_dir).valid_cards()


def detail_validation_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detail snapshot validation from the stream; valid rows go onward,
    rejects to quarantine."""
    stream = crawl_stream(spark, tables_dir)
    out_dir = out_dir or f"{stream.work_dir}/detail_validation"
    result = stream.detail_validation()
    result.write.mode("overwrite").parquet(f"{out_dir}/all")
    stored = spark.read.parquet(f"{out_dir}/all")
    stored.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out_dir}/valid")
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return stored


def run_crawl_health(spark: SparkSession, source_path: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly snapshot counts by usability reason, kept up to date by a stream.

    Each micro-batch appends its snapshots' ids, UTC hours of fetch time and
    reasons to a log under its batch id.  The log is counted when it is read:
    replayed deliveries count once, rows arriving days late land in their own
    hour, and the stream itself keeps no state.
    """
    stream = read_snapshot_stream(spark, source_path, max_files_per_trigger)
    flagged = stream.select(
        "snapshot_id", "fetched_at", "status",
        F.col("html").isNull().alias("html_null"),
        F.coalesce(F.col("html").rlike(snapshots.BLANK), F.lit(False)).alias("html_blank"),
    )
    reason = (
        F.when(F.col("html_null"), "no_page").when(F.col("html_blank"), "empty_page")
        .when(F.col("status") >= 400, "http_error")
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    log = f"{work_dir}/checked"
    query = (
        flagged.select("snapshot_id", hour.alias("hour"), reason.alias("reason")).writeStream
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{log}/batch={batch_id}"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    empty = spark.createDataFrame([], "snapshot_id long, hour timestamp, reason string")
    checked = spark.read.schema(empty.schema).parquet(log) if exists(spark, log) else empty
    return checked.dropDuplicates(["snapshot_id"]).groupBy("hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.count_if(F.col("reason") == "no_page").alias("no_page"),
        F.count_if(F.col("reason") == "empty_page").alias("empty_page"),
        F.count_if(F.col("reason") == "http_error").alias("http_error"),
    )


def crawl_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_crawl_health(spark, table_path(tables_dir, "page_snapshots"), new_run_path(spark, "crawl_health"))


def run_road_report_stream(spark: SparkSession, tables_dir: str, work_dir: str, source_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer location queries arriving as a stream against the stored network.

    Each micro-batch resolves its queries (coordinates or gazetteer) and
    writes its report rows under its batch id, so a replayed batch rewrites
    the same rows and no query is answered twice.
    """
    net = Network(spark, tables_dir)
    located = net.located_edges
    out = f"{work_dir}/report"

    def answer(batch: DataFrame, batch_id: int) -> None:
        parsed = locations.location_parsing(batch)
        points = locations.located_points(locations.location_points(parsed, net.gazetteer))
        report = spatial.box_report(points, located, "query_id")
        report.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    reader = spark.readStream.schema(schemas.LOCATION_QUERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = source_path or table_path(tables_dir, "location_queries")
    query = (
        reader.parquet(stream_source_path(spark, src)).writeStream.foreachBatch(answer)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not exists(spark, out):  # no query has arrived yet
        return spatial.box_report(spark.createDataFrame([], "query_id long, lat double, lon double"), located, "query_id")
    return spark.read.parquet(out).drop("batch")


def road_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_road_report_stream(spark, tables_dir, new_run_path(spark, "road_report_stream"))
