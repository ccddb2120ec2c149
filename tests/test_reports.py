"""Reports for follow-up work, and street reports on a small hand-made town."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crawl_rules import CrawlRules
from helpers import _norm, assert_same_rows, data_dir, rows_of
from kvadrat.operators import snapshots
from kvadrat.plans import listing_jobs, road_jobs
from kvadrat.storage import stored
from kvadrat.streaming import jobs as stream_jobs
from kvadrat.streaming.crawl_stream import CrawlStream


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    tables = data_dir(request.param)
    return tables, CrawlRules(tables)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_crawl_fetch_queue(spark, case):
    tables, ref = case
    due = {}
    for base, _n, url, reason in ref.chain:
        if reason in ("missing_page", "no_cards"):
            due.setdefault((url, "result_page"), set()).add(base)
    valid = {url for url, reason, _bad in ref.validation.values() if reason is None}
    for card in ref.listing_cards:
        if card["item_url"] not in valid:
            due.setdefault((card["item_url"], "listing_page"), set()).add(card["base_url"])
    expected = []
    for (url, kind), bases in due.items():
        last = ref.snaps[ref.latest[url]] if url in ref.latest else {"status": None, "fetched_at": None}
        expected.append((url, kind, len(bases), len(ref.by_url.get(url, [])), last["status"], last["fetched_at"]))
    assert expected
    assert_same_rows(rows_of(listing_jobs.crawl_fetch_queue(spark, tables)), _sorted(expected))


def _number(text):
    text = "" if text is None else text.strip()
    return float(text.replace(",", ".")) if re.fullmatch(r"[0-9]+([.,][0-9]+)?", text) else None


def _points(ref):
    for row in ref.listing_table_rows():
        texts = [(row[8].get(k) or "").strip() for k in ("lat", "lon")]
        if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) for t in texts):
            lat, lon = map(float, texts)
            if abs(lat) <= 90 and abs(lon) <= 180:
                yield row, lat, lon


def test_listing_site_table(spark, case):
    tables, ref = case
    streets = {}
    for r in road_jobs.listing_nearby_roads(spark, tables).collect():
        n, length = streets.get(r["item_url"], (0, 0.0))
        streets[r["item_url"]] = (n + 1, length + r["length"])
    points = {row[0]: (lat, lon) for row, lat, lon in _points(ref)}
    expected = []
    for url, _b, _p, _c, title, price, address, _d, attrs in ref.listing_table_rows():
        near = streets.get(url, (0, 0.0)) if url in points else (None, None)
        expected.append((url, title, address, _number(price), _number((attrs.get("Общая площадь") or "").replace("м²", "")),
                         *points.get(url, (None, None)), *near))
    assert any(r[7] for r in expected)
    assert_same_rows(rows_of(road_jobs.listing_site_table(spark, tables)), _sorted(expected))


def test_listings_near_location(spark, case):
    tables, ref = case
    dlat = math.degrees(1000 / 6371009)
    expected = set()
    for q in road_jobs.location_points(spark, tables).where("status IN ('coordinates', 'geocoded')").collect():
        for row, lat, lon in _points(ref):
            if abs(lat - q["lat"]) <= dlat and abs(lon - q["lon"]) <= dlat / math.cos(math.radians(q["lat"])):
                a, b = math.radians(lat), math.radians(q["lat"])
                h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon - q["lon"]) / 2) ** 2
                expected.add((q["query_id"], row[0], round(2 * 6371009 * math.asin(math.sqrt(h)), 3), row[4], row[5], row[6]))
    got = [(r["query_id"], r["item_url"], round(r["distance"], 3), r["title"], r["price"], r["address"])
           for r in road_jobs.listings_near_location(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_wide_fixed_keys_preview_and_coordinates(spark, case):
    tables, ref = case
    table = ref.listing_table_rows()
    keys = ["Общая площадь", "Этаж", "Тип здания", "lat", "lon"]
    assert_same_rows(rows_of(listing_jobs.listings_wide_fixed_keys(spark, tables)),
                     _sorted((r[0], *[r[8].get(k) for k in keys]) for r in table))
    first = sorted(table, key=lambda r: (r[1].encode(), r[2], r[3]))[:5]
    assert [tuple(r) for r in listing_jobs.listings_preview(spark, tables).collect()] == [r[:8] for r in first]
    mapped = [(sid, url, ref.fields[sid]["map_lat"], ref.fields[sid]["map_lon"])
              for sid, (url, _r, _b) in ref.validation.items() if ref.fields[sid]["has_map"]]
    assert_same_rows(rows_of(listing_jobs.listing_coordinates(spark, tables)), _sorted(mapped))


def test_crawl_health_hour_by_hour(spark, case):
    tables, ref = case
    counts = Counter()
    for row in ref.snaps.values():
        reason = ("no_page" if row["html"] is None else "empty_page" if not row["html"].strip()
                  else "http_error" if (row["status"] or 0) >= 400 else "usable")
        hour = row["fetched_at"] and row["fetched_at"].replace(minute=0, second=0, microsecond=0)
        counts[hour, "snapshots"] += 1
        counts[hour, reason] += 1
    columns = ["snapshots", "usable", "no_page", "empty_page", "http_error"]
    expected = _sorted((hour, *[counts[hour, c] for c in columns]) for hour in {h for h, _ in counts})
    assert_same_rows(rows_of(stream_jobs.crawl_health_by_hour(spark, tables), ["hour", *columns]), expected)


# -- replayed snapshots ------------------------------------------------------
def test_replays_are_removed_without_grouping_page_bodies(spark):
    # Invented snapshots: 2 was delivered three times in two files, 4 twice without a page.
    at = datetime(2026, 3, 1)
    rows = [(1, "a", "<p>1", 200, at), (2, "a", "<p>2", 200, at), (2, "a", "<p>2", 200, at), (3, "b", "<p>3", 500, at),
            (4, "c", None, None, at), (4, "c", None, None, at)]
    path = tempfile.mkdtemp(prefix="run-") + "/snapshots"
    schema = "snapshot_id long, url string, html string, status int, fetched_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    spark.createDataFrame(rows[1:2], schema).coalesce(1).write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    assert sorted(r["snapshot_id"] for r in snapshots.without_replays(table).collect()) == [1, 2, 3, 4]
    usable = snapshots.without_replays(table, snapshots.usable_row())
    assert sorted(r["snapshot_id"] for r in usable.collect()) == [1, 2]
    latest = snapshots.latest_snapshot_per_url(table)
    assert {(r["url"], r["snapshot_id"], r["html"], r["n_snapshots"]) for r in latest.collect()} == {
        ("a", 2, "<p>2", 2), ("b", 3, "<p>3", 1), ("c", 4, None, 1)}
    for df in (usable, latest):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "html" in plan and "Aggregate" not in plan


def test_attribute_texts_are_cleaned_once(spark, small_dir):
    merged = listing_jobs.merged_detail_attributes(spark, small_dir)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("lambda x") and plan.count("regexp_replace") <= 6


def test_two_builds_of_a_stored_table_do_not_meet(spark):
    def inner():
        # Another session finishes the same table while this one builds it.
        stored(spark, "twice", "key", lambda: spark.range(3))
        return spark.range(3)

    assert stored(spark, "twice", "key", inner).count() == 3
    assert stored(spark, "twice", "key", lambda: 1 / 0).count() == 3


def test_stream_results_before_any_file_are_empty(spark):
    searches = spark.createDataFrame([("http://a/",)], "base_url string")
    stream = CrawlStream(spark, tempfile.mkdtemp(prefix="run-"), searches)
    assert stream.listing_state().count() == stream.valid_cards().count() == stream.detail_validation().count() == 0


# -- streets of a made-up town -----------------------------------------------
@pytest.fixture(scope="module")
def town(spark):
    """Main Street from node 1 over 2 to 3 and on to 5; its stretch 2-3 is called
    Old Road, and a nameless one-way street leads from 3 to 4."""
    path = tempfile.mkdtemp(prefix="run-")
    nodes = [(1, 50.0, 10.0), (2, 50.0001, 10.0), (3, 50.0002, 10.0), (4, 50.0002, 10.0001), (5, 50.0003, 10.0)]
    ways = [(1, [1, 2], {"highway": "residential", "name": "Main Street"}),
            (2, [2, 3], {"highway": "tertiary", "name": "Old Road"}),
            (3, [3, 4], {"highway": "unclassified", "oneway": "yes"}),
            (4, [3, 5], {"highway": "residential", "name": "Main Street"})]
    tables = {
        "osm_nodes": spark.createDataFrame(nodes, "node_id bigint, lat double, lon double"),
        "osm_ways": spark.createDataFrame(
            [(w, ids, [{"key": k, "value": v} for k, v in tags.items()]) for w, ids, tags in ways],
            "way_id bigint, node_ids array<bigint>, tags array<struct<key:string,value:string>>"),
        "gazetteer": spark.createDataFrame([("Town, Main Street 1", 50.0, 10.0, 1)], "address string, lat double, lon double, rank int"),
        "location_queries": spark.createDataFrame(
            [(1, "50.0,10.0"), (2, "town,  main street 1"), (3, "0,0"), (4, None)], "query_id bigint, query string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


STREETS = {
    (1, 3, "Main Street;Old Road", "residential;tertiary"), (3, 1, "Main Street;Old Road", "residential;tertiary"),
    (3, 4, None, "unclassified"), (3, 5, "Main Street", "residential"), (5, 3, "Main Street", "residential"),
}


def _streets(df, *key):
    return sorted((*[r[k] for k in key], r["u"], r["v"], r["name"] or "", r["highway"]) for r in df.collect())


def test_street_names_and_classes(spark, town):
    plain = sorted((u, v, name or "", highway) for u, v, name, highway in STREETS)
    assert _streets(road_jobs.road_edge_table(spark, town)) == plain
    first = [(1, *row) for row in plain]
    assert _streets(road_jobs.road_report(spark, town), "query_id") == first
    assert _streets(stream_jobs.road_report_stream(spark, town), "query_id") == first
    assert _streets(road_jobs.road_report_comma_addresses(spark, town), "query_id") == first + [(2, *row) for row in plain]


def test_street_summary(spark, town):
    rows = {r["query_id"]: r for r in road_jobs.roads_summary_per_query(spark, town).collect()}
    step = 6371009 * math.radians(0.0001)
    lane = step * math.cos(math.radians(50.0002))
    assert set(rows) == {1, 3}
    assert (rows[1]["n_edges"], rows[1]["n_names"]) == (5, 2)
    assert rows[1]["total_length"] == pytest.approx(6 * step + lane, rel=1e-4)
    assert (rows[3]["n_edges"], rows[3]["total_length"], rows[3]["n_names"]) == (0, 0.0, 0)


def test_stream_stopped_between_batches_goes_on(spark, small_dir):
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="run-")
    source, work = f"{folder}/source", f"{folder}/work"
    os.makedirs(source)
    table = pq.read_table(f"{small_dir}/page_snapshots.parquet")
    third = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * third, third), f"{source}/part-{i}.parquet")
    write, seen = CrawlStream.process_batch, []

    def stop_at_second(self, batch, batch_id):
        if batch_id == 1 and not seen:
            seen.append(batch_id)
            raise RuntimeError("stopped for the test")
        return write(self, batch, batch_id)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CrawlStream, "process_batch", stop_at_second)
        with pytest.raises(Exception, match="stopped for the test"):
            stream_jobs.crawl_stream(spark, small_dir, work, source, max_files_per_trigger=1)
        resumed = stream_jobs.crawl_stream(spark, small_dir, work, source, max_files_per_trigger=1)
    assert seen
    assert_same_rows(rows_of(resumed.listing_state()), rows_of(listing_jobs.listing_attribute_state(spark, small_dir)))
