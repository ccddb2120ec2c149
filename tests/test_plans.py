"""Plan properties that matter at scale, read from the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kvadrat.operators import cards, details, locations
from kvadrat.plans import listing_jobs, road_jobs
from kvadrat.plans.crawl import Crawl


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_reports_do_not_read_page_bodies(spark, small_dir):
    for df in (listing_jobs.approx_daily_fetched_urls(spark, small_dir),
               Crawl(spark, small_dir).listing_cards):
        plan = plan_of(df)
        assert "FileScan" in plan
        assert "html:" not in plan


def test_card_reads_push_the_card_filter_to_the_scan(spark, small_dir):
    plan = plan_of(cards.card_validation(Crawl(spark, small_dir).parsed))
    assert "(n_cards" in plan and "> 0)" in plan


def test_street_jobs_use_equi_joins_only(spark, small_dir):
    for df in (road_jobs.nodes_near_points(spark, small_dir), road_jobs.edges_near_points(spark, small_dir)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.fixture
def small_partitions(spark):
    """Join partitions of a few kilobytes count as skewed, and nothing is broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_an_address_of_very_many_queries_is_split_over_tasks(spark, small_partitions):
    # Invented queries: every third asks for the same address.
    asked = F.when(F.col("id") % 3 == 0, "Main St 1").otherwise(F.concat(F.lit("Side St "), F.col("id").cast("string")))
    texts = spark.range(60_000).repartition(12).select(F.col("id").alias("query_id"), asked.alias("address"))
    gaz = spark.createDataFrame([("main st 1", 1.0, 2.0, 1)], "address string, lat double, lon double, rank int")
    rows = locations.geocode(texts, gaz).select("found", F.spark_partition_id().alias("task")).collect()
    assert sum(r["found"] for r in rows) == 20_000
    assert len({r["task"] for r in rows if r["found"]}) > 1


def test_a_listing_of_very_many_snapshots_is_split_over_tasks(spark, small_partitions):
    # Invented snapshots: every third is of the same listing.
    url = F.when(F.col("id") % 3 == 0, "https://s.example/1").otherwise(F.concat(F.lit("https://s.example/x"), F.col("id").cast("string")))
    parsed = spark.range(60_000).repartition(12).select(F.col("id").alias("snapshot_id"), url.alias("url"))
    listed = spark.createDataFrame([("https://s.example/1",), ("https://s.example/x1",)], "item_url string")
    found = details.detail_snapshots(parsed, listed)
    assert found.count() == 20_001
    found.collect()
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
