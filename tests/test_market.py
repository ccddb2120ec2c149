"""Periods online, rent comparison and address suggestions against plain statements of their rules."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta

import pytest

from helpers import data_dir
from kvadrat.operators import market, suggestions
from kvadrat.plans import listing_jobs, road_jobs


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_periods_end_at_removals(spark):
    # Made-up events: a is seen, removed twice, seen again in the same hour and later; b only removed; c seen once.
    start = datetime(2026, 3, 1, 10)
    at = lambda minutes: start + timedelta(minutes=minutes)
    rows = [("a", 1, at(0), False), ("a", 2, at(5), False), ("a", 3, at(5), True), ("a", 4, at(6), True), ("a", 5, at(9), False),
            ("a", 6, at(200), False), ("a", 7, at(300), True), ("a", 8, at(400), False), ("b", 9, at(1), True), ("c", 10, at(2), False)]
    events = spark.createDataFrame(rows, "item_url string, snapshot_id long, fetched_at timestamp, removed boolean")
    assert sorted(map(tuple, market.online_periods(events).collect())) == [
        ("a", 1, at(0), at(5), 2, at(5)), ("a", 2, at(9), at(200), 2, at(300)), ("a", 3, at(400), at(400), 1, None),
        ("c", 1, at(2), at(2), 1, None)]
    assert market.online_periods(events.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_listing_was_online(spark, scale):
    tables = data_dir(scale)
    periods = listing_jobs.listing_online_periods(spark, tables).collect()
    shown = {r["item_url"] for r in listing_jobs.listing_cards(spark, tables).select("item_url").distinct().collect()}
    assert {r["item_url"] for r in periods} == shown
    assert all(r["online_from"] <= r["last_seen"] and (r["removed_at"] is None or r["removed_at"] >= r["last_seen"]) for r in periods)


def plain_rents(sites):
    sites = [(s["item_url"], s["price"] / s["area"], s["lat"], s["lon"]) for s in sites
             if s["price"] is not None and s["area"] and s["lat"] is not None]
    dlat = math.degrees(1000 / 6371009)
    for url, rent, lat, lon in sites:
        dlon = dlat / math.cos(math.radians(lat))
        near = [r for u, r, y, x in sites if u != url and abs(y - lat) <= dlat and abs(x - lon) <= dlon]
        median = statistics.median(near) if near else None
        yield url, (rent, len(near), median, rent / median if median else None)


def test_rents_against_all_pairs(spark):
    # Made-up listings: many at one point, equal rents, rents of zero, neighbours just inside and outside, one alone.
    rows = [(f"u{i}", float(i * 7 % 5 * 100), float(10 + i % 3), 50 + i % 4 * 0.004, 10 + i % 7 * 0.005) for i in range(60)]
    rows += [("alone", 500.0, 20.0, 0.0, 0.0), ("none", None, 20.0, 50.0, 10.0), ("flat", 5.0, 0.0, 50.0, 10.0), ("lost", 5.0, 1.0, None, None)]
    sites = spark.createDataFrame(rows, "item_url string, price double, area double, lat double, lon double")
    expected = dict(plain_rents([r.asDict() for r in sites.collect()]))
    got = {r[0]: tuple(r[1:]) for r in market.rent_comparison(sites).collect()}
    assert got.keys() == expected.keys() and got["alone"] == (25.0, 0, None, None)
    for url, row in expected.items():
        assert got[url] == pytest.approx(row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rents_of_the_crawl(spark, scale):
    tables = data_dir(scale)
    expected = dict(plain_rents(road_jobs.listing_site_table(spark, tables).collect()))
    got = {r[0]: tuple(r[1:]) for r in road_jobs.listing_rent_comparison(spark, tables).collect()}
    assert expected and got.keys() == expected.keys()
    for url, row in expected.items():
        assert got[url] == pytest.approx(row)


def test_suggestions_against_all_pairs(spark):
    # Made-up addresses and misspelt requests: swaps, other letters, one and two letters, repeated texts.
    known = ["main street 1", "main street 11", "main street 2", "ёлка 5", "елка 5", "a", "ab", "mall, 3", "nowhere"]
    gazetteer = spark.createDataFrame(
        [(a.upper(), None if a == "nowhere" else float(i), 1.0, 1) for i, a in enumerate(known)],
        "address string, lat double, lon double, rank int")
    texts = ["mian street 1", "main  street", "main street 3", "ёлка 55", "b", "abcd", "mall 3", "nowhere", "main street 3", None, "x" * 300]
    unknown = spark.createDataFrame(list(enumerate(texts)), "query_id long, address string")
    for limit, k in ((2, 5), (1, 1)):
        expected = set()
        for i, text in enumerate(texts):
            text = " ".join((text or "").split())
            near = sorted((d, a) for a in known[:-1] if text and (d := plain_distance(text, a)) <= limit)
            expected |= {(i, n, a, d, float(known.index(a)), 1.0) for n, (d, a) in enumerate(near[:k], 1)}
        got = suggestions.address_suggestions(unknown, gazetteer, limit, k).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_suggestions_for_unknown_queries(spark, mid_dir):
    found = {r["query_id"]: r["found"] for r in road_jobs.geocode_with_comma_addresses(spark, mid_dir).collect()}
    got = road_jobs.address_suggestions(spark, mid_dir).collect()
    assert got and all(not found[r["query_id"]] and 1 <= r["distance"] <= 2 for r in got)


def test_shortened_addresses_are_stored_before_a_join(spark):
    # Spark takes hundreds of forms for each address for a few rows unless they are stored, and sends them all to the driver.
    texts = spark.createDataFrame([("кагуволь улица песчаная 1",)], "address string")
    forms = suggestions._forms(texts, "address", 2)
    assert forms.inputFiles() and forms.count() > 250
