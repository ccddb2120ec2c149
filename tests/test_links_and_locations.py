"""Link resolution and location parsing rules."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kvadrat.functions.urls import resolve_links
from kvadrat.operators import locations


def resolved(spark, pairs):
    df = spark.createDataFrame(pairs, "base string, href string")
    return [r[0] for r in df.select(resolve_links(F.col("base"), F.col("href"))).collect()]


def test_fixture_links(spark):
    base = "https://m.example/r/s/list?p=3"
    hrefs = ["/a?x=1", "../c", "?p=4", "https://o.example/z#f", "//cdn.example/x", "d/e", "#top", "/a/./b/../c"]
    got = resolved(spark, [(base, h) for h in hrefs])
    assert got[:3] == ["https://m.example/a?x=1", "https://m.example/r/c", "https://m.example/r/s/list?p=4"]
    assert got == [urljoin(base, h) for h in hrefs]


_chars = st.sampled_from(list("ab/.?#=&;% :-_[]") + ["\t", "\n", "\xa0", "ё", "℀"])


def joined(base, href):
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def test_malformed_links_have_no_url(spark):
    base = "https://m.example/list"
    hrefs = ["//[bad/x", "https://[bad/x", "http://a]b/", "https://℀.example/", "/[fine"]
    assert resolved(spark, [(base, h) for h in hrefs]) == [None] * 4 + ["https://m.example/[fine"]
    assert resolved(spark, [("https://[bad", "/a"), ("https://[bad", "?p=2")]) == [None, None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(_chars, max_size=14) | st.text(_chars, max_size=8).map("https://".__add__), min_size=1, max_size=20))
def test_links_match_urljoin(spark, hrefs):
    bases = ["https://h.example/a/b?q=1", "http://h.example", "https://h.example/a/b/"]
    pairs = [(b, h) for b in bases for h in hrefs]
    assert resolved(spark, pairs) == [joined(b, h) for b, h in pairs]


def parse(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "query_id bigint, query string")
    return {r["query_id"]: r for r in locations.location_parsing(df).collect()}


@pytest.mark.parametrize("text, kind, point", [
    (" 55.7 , 49.1 ", "coordinates", (55.7, 49.1)),
    ("0,0", "coordinates", (0.0, 0.0)),
    ("-.5,+1e1", "coordinates", (-0.5, 10.0)),
    ("1,2,3", "bad_coordinates", None),
    ("1d,2", "bad_coordinates", None),
    ("0x1p3,2", "bad_coordinates", None),
    ("1_0,2", "bad_coordinates", None),
    ("nan,1", "bad_coordinates", None),
    ("inf,1", "bad_coordinates", None),
    ("91,0", "bad_coordinates", None),
    ("0,181", "bad_coordinates", None),
    ("Elm St, 4", "bad_coordinates", None),
    ("Elm St 4", "address", None),
    ("", "empty", None),
    (" \t\xa0", "empty", None),
    (None, "empty", None),
])
def test_location_parsing(spark, text, kind, point):
    r = parse(spark, [text])[0]
    assert r["kind"] == kind
    if point:
        assert (r["lat"], r["lon"]) == point
    else:
        assert r["lat"] is None and r["lon"] is None


def test_geocode_best_candidate(spark):
    # Invented gazetteer rows: a tie on rank 1, a null rank and an unplaced row.
    gaz = spark.createDataFrame([
        ("Town, Main St 1", 10.0, 20.0, 1), ("town,  main st 1", 9.0, 30.0, 1),
        ("TOWN, MAIN ST 1", 1.0, 1.0, None), ("Town, Main St 1", None, None, 0),
        ("Other 2", 5.0, 5.0, None),
    ], "address string, lat double, lon double, rank int")
    texts = spark.createDataFrame([(1, "  TOWN,\tMain  st 1 "), (2, "other 2"), (3, "nowhere")],
                                  "query_id bigint, address string")
    got = {r["query_id"]: (r["g_lat"], r["g_lon"], r["found"]) for r in locations.geocode(texts, gaz).collect()}
    assert got == {1: (9.0, 30.0, True), 2: (5.0, 5.0, True), 3: (None, None, False)}


def test_checked_point_number_forms(spark):
    from kvadrat.functions.text import PLAIN_DECIMAL

    texts = spark.createDataFrame(
        [("a", " 55.1\xa0", "49"), ("b", "1e1", "2"), ("c", "nan", "1"), ("d", None, "1"), ("e", "91", "0"), ("f", ".5", "1")],
        "item_url string, lat_text string, lon_text string",
    )
    loose = {r["item_url"]: (r["status"], r["lat"]) for r in locations.checked_point(texts).collect()}
    strict = {r["item_url"]: r["status"] for r in locations.checked_point(texts, PLAIN_DECIMAL).collect()}
    assert loose == {"a": ("ok", 55.1), "b": ("ok", 10.0), "c": ("bad", None), "d": ("missing", None),
                     "e": ("bad", None), "f": ("bad", None)}
    assert strict == {"a": "ok", "b": "bad", "c": "bad", "d": "missing", "e": "bad", "f": "bad"}
