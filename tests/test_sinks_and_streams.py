"""CSV exports and the incremental jobs across stops and restarts."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, rows_of
from kvadrat.plans import listing_jobs
from kvadrat.sources import csv_sinks
from kvadrat.sources.csv_sinks import (read_listings_csv, read_roads_csv, write_listings_csv,
                                       write_roads_csv)
from kvadrat.streaming import jobs as stream_jobs


def _first_bytes(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    with open(parts[0], "rb") as fh:
        return fh.read(3)


def test_listings_csv_round_trip_with_bom(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # Invented values with commas, quotes, newlines, Cyrillic and a dotted key.
    df = spark.createDataFrame(
        [("u1", "Офис, \"центр\"\nвход", " 45 м² ", None), ("u2", "", "x", "y")],
        "item_url string, title string, `sq.m` string, `Этаж` string",
    )
    assert write_listings_csv(df, f"{out}/csv")
    assert _first_bytes(f"{out}/csv") == b"\xef\xbb\xbf"
    back = read_listings_csv(spark, f"{out}/csv", df.columns)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("u1", "Офис, \"центр\"\nвход", " 45 м² ", None), ("u2", "", "x", "y")]


def test_roads_csv_without_bom_and_empty_skipped(spark):
    out = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame(
        [(1, 10, 11, 0, "ул. Лесная;Main, \"A\"", 12.5, "primary")],
        "query_id bigint, u bigint, v bigint, edge_key int, name string, length double, highway string",
    )
    assert write_roads_csv(df, f"{out}/roads")
    assert _first_bytes(f"{out}/roads") != b"\xef\xbb\xbf"
    assert [tuple(r) for r in read_roads_csv(spark, f"{out}/roads").collect()] == [tuple(df.first())]
    assert write_roads_csv(df.union(df), f"{out}/one", single_file=True)
    assert len(glob.glob(f"{out}/one/part-*")) == 1
    assert not write_roads_csv(df.limit(0), f"{out}/none")
    assert not os.path.exists(f"{out}/none")


def test_csv_files_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(csv_sinks, "ROWS_PER_FILE", 10, raising=False)
    out = tempfile.mkdtemp(prefix="run-")
    df = spark.range(35).coalesce(1).selectExpr(
        "id query_id", "id u", "id v", "0 edge_key", "'a\\nb' name", "1.5D length", "'primary' highway")
    assert write_roads_csv(df, f"{out}/roads")
    assert len(glob.glob(f"{out}/roads/part-*")) == 4
    assert rows_of(read_roads_csv(spark, f"{out}/roads")) == rows_of(df)
    assert write_roads_csv(df, f"{out}/one", single_file=True)
    assert len(glob.glob(f"{out}/one/part-*")) == 1


def _split_table(src: str, out_dir: str, parts: int, reverse: bool = False) -> str:
    """Copy a table into several files (late rows first when reversed)."""
    table = pq.read_table(src)
    n = table.num_rows
    idx = list(range(n))
    if reverse:
        idx.reverse()
    table = table.take(idx)
    os.makedirs(out_dir, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")
    return out_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crawl_stream_resumes_and_equals_batch(spark, scale):
    small_dir = data_dir(scale)
    work = tempfile.mkdtemp(prefix="run-")
    source = tempfile.mkdtemp(prefix="run-")
    # Arrival order reversed, so detail pages arrive before their result pages.
    snaps = _split_table(f"{small_dir}/page_snapshots.parquet", f"{source}/snaps", 6, reverse=True)
    first = stream_jobs.crawl_stream(spark, small_dir, work_dir=work, source_path=snaps, max_files_per_trigger=2)
    # A stop here; the restarted job picks up from its checkpoint.
    first_versions = first.state.versions()
    resumed = stream_jobs.crawl_stream(spark, small_dir, work_dir=work, source_path=snaps, max_files_per_trigger=1)
    assert resumed.state.versions() == first_versions
    batch = listing_jobs.listing_attribute_state(spark, small_dir)
    assert_same_rows(rows_of(resumed.listing_state()), rows_of(batch))
    detail = listing_jobs.detail_page_validation(spark, small_dir)
    assert_same_rows(rows_of(resumed.detail_validation()), rows_of(detail))
    cards = listing_jobs.card_validation(spark, small_dir).where(F.col("reason").isNull()).drop("reason")
    assert_same_rows(rows_of(resumed.valid_cards()), rows_of(cards))


def test_crawl_stream_in_two_runs_with_new_files(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-")
    source = tempfile.mkdtemp(prefix="run-")
    staged = _split_table(f"{small_dir}/page_snapshots.parquet", f"{source}/staged", 4)
    live = f"{source}/live"
    os.makedirs(live)
    files = sorted(os.listdir(staged))
    for name in files[:2]:
        os.link(f"{staged}/{name}", f"{live}/{name}")
    stream_jobs.crawl_stream(spark, small_dir, work_dir=work, source_path=live)
    for name in files[2:]:
        os.link(f"{staged}/{name}", f"{live}/{name}")
    resumed = stream_jobs.crawl_stream(spark, small_dir, work_dir=work, source_path=live)
    batch = listing_jobs.listing_attribute_state(spark, small_dir)
    assert_same_rows(rows_of(resumed.listing_state()), rows_of(batch))


def test_crawl_stream_keeps_cards_off_the_driver(spark, small_dir):
    stream = stream_jobs.crawl_stream(spark, small_dir)
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        found = {r["item_url"] for r in stream.listing_urls().collect()}
    finally:
        spark.conf.unset(limit)
    assert found and found == {r["item_url"] for r in listing_jobs.listing_cards(spark, small_dir).collect()}


def test_crawl_health_counts_replays_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-")
    source = tempfile.mkdtemp(prefix="run-")
    snaps = _split_table(f"{small_dir}/page_snapshots.parquet", f"{source}/snaps", 3, reverse=True)
    hourly = stream_jobs.run_crawl_health(spark, snaps, work, max_files_per_trigger=1)
    checks = listing_jobs.snapshot_ingest_validation(spark, small_dir)
    assert hourly.agg(F.sum("snapshots")).first()[0] == checks.count()
    assert hourly.agg(F.sum("usable")).first()[0] == checks.where(F.col("reason").isNull()).count()


def test_profile_columns(spark):
    from kvadrat.operators.listings import profile_columns

    df = spark.createDataFrame([(1, None, "x"), (2, "a", None)], "n int, `a.b` string, c string")
    got = {r["column"]: (r["type"], r["non_null"], r["rows"]) for r in profile_columns(df).collect()}
    assert got == {"n": ("int", 2, 2), "a.b": ("string", 1, 2), "c": ("string", 1, 2)}


def test_snapshots_read_from_json_lines(spark, small_dir):
    from kvadrat.sources.tables import read_snapshots

    out = tempfile.mkdtemp(prefix="run-")
    parquet = read_snapshots(spark, small_dir)
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    parquet.write.options(**micros).json(f"{out}/page_snapshots.json")
    from_json = read_snapshots(spark, out, fmt="json", options=micros)
    assert from_json.schema == parquet.schema
    assert from_json.exceptAll(parquet).count() == 0 and parquet.exceptAll(from_json).count() == 0


def test_roads_csv_export_reads_back_the_report(spark, small_dir):
    from kvadrat.plans import road_jobs

    back = road_jobs.roads_csv_export(spark, small_dir)
    report = road_jobs.road_report(spark, small_dir)
    assert back.count() > 0
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0


def test_listings_csv_export_reads_back_the_wide_table(spark, small_dir):
    back = listing_jobs.listings_csv_export(spark, small_dir)
    wide = listing_jobs.listings_wide_all_keys(spark, small_dir)
    assert back.columns == wide.columns and back.count() == wide.count() > 0
    assert back.exceptAll(wide).count() == 0 and wide.exceptAll(back).count() == 0


def test_street_report_before_any_query_has_arrived(spark, small_dir, tmp_path):
    os.makedirs(f"{tmp_path}/queries")
    early = stream_jobs.run_road_report_stream(spark, small_dir, f"{tmp_path}/work", source_path=f"{tmp_path}/queries")
    assert early.count() == 0
    assert early.columns == stream_jobs.road_report_stream(spark, small_dir).columns
