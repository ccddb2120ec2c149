"""Listings of one search and the age of result pages against the whole crawl's tables."""

from datetime import timedelta

from pyspark.sql import functions as F

from kvadrat.plans import listing_jobs


def test_one_search_equals_its_part_of_all_cards(spark, small_dir):
    cards = listing_jobs.listing_cards(spark, small_dir)
    url = cards.agg(F.max("base_url")).first()[0]
    own = cards.where(F.col("base_url") == url)
    state = {}
    for r in listing_jobs.listing_attribute_state(spark, small_dir).collect():
        state.setdefault(r["item_url"], {})[r["key"]] = r["value"]
    first = {}
    for r in own.orderBy("page_no", "card_pos").collect():
        first.setdefault(r["item_url"], (r["page_no"], r["card_pos"]))
    got = {r["item_url"]: r for r in listing_jobs.listings_for_search(spark, small_dir, url).collect()}
    assert {u: (r["page_no"], r["card_pos"]) for u, r in got.items()} == {u: p for u, p in first.items() if u in state}
    assert all(r["attrs"] == state[u] for u, r in got.items()) and got
    assert listing_jobs.listings_for_search(spark, small_dir, "https://nowhere.example/").count() == 0


def test_page_ages_reach_back_from_the_last_fetch(spark, small_dir):
    snaps = spark.read.parquet(f"{small_dir}/page_snapshots.parquet").select("url", "fetched_at").collect()
    end, latest = max(r["fetched_at"] for r in snaps), {}
    for r in snaps:
        latest[r["url"]] = max(latest.get(r["url"], r["fetched_at"]), r["fetched_at"])
    rows = listing_jobs.search_page_freshness(spark, small_dir).collect()
    assert len(rows) == listing_jobs.pagination_chains(spark, small_dir).count()
    for r in rows:
        seen = latest.get(r["url"])
        assert r["age_seconds"] == (None if seen is None else (end - seen) // timedelta(seconds=1))
